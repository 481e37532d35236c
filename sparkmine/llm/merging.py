"""Fixed-size numpy arrays that tasks fill and Spark adds up, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmine.llm.words import text_blocks

SLICES = 64


def add_up(docs: DataFrame, make: Callable[[], np.ndarray], add: Callable[[np.ndarray, pa.RecordBatch, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum over all tasks of an array that ``add(array, rows, bytes, offsets)`` fills.

    The array's size is fixed by ``make`` and does not depend on the data, so what reaches the
    driver is bounded. Tasks send it in slices that are summed on the executors.
    """
    like = make()
    dtype, shape = like.dtype, like.shape

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = make()
        for batch in batches:
            for at, end, data, offsets in text_blocks(batch.column("text")):
                add(total, batch.slice(at, end - at), data, offsets)
        yield _rows(dict(enumerate(np.array_split(total.reshape(-1), SLICES))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(cells.as_buffer(), dtype)
                sums[k] = sums[k] + part if k in sums else part
        if sums:
            yield _rows(sums)

    schema = "slice int, cells binary"
    rows = docs.mapInArrow(fill, schema).repartition("slice").mapInArrow(merge, schema).collect()
    parts = {r.slice: np.frombuffer(bytes(r.cells), dtype) for r in rows}
    return np.concatenate([parts[k] for k in sorted(parts)]).reshape(shape) if parts else like


def _rows(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([v.tobytes() for v in slices.values()], pa.binary())
    return pa.record_batch([pa.array(list(slices), pa.int32()), cells], ["slice", "cells"])
