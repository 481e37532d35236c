"""Removal of word sequences that repeat within or across documents.

Every window of consecutive words is compared with every other, yet few travel: partitions fill
count-min sketches of anchors (the n-gram with the smallest code in a window), and the merged
sketch never underestimates how often a window occurs. Only windows estimated to repeat go to the
second pass, which groups them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.jaccard_join import whole_groups
from sparkmine.llm.merging import SLICES
from sparkmine.llm.words import Words, in_batches, mix, span_codes, split, text_blocks
from sparkmine.sources.tables import read_table

#: Words of an anchor, and log2 of the cells in each of the sketch's two rows.
ANCHOR_WORDS = 10
CELLS_LOG2 = 26
#: Windows of a run, whose repeats are bits of one number.
RUN_WINDOWS = 63
#: Occurrences from which an anchor counts as frequent, so that its windows are spread over tasks.
FREQUENT = 10_000


def remove_repeats(docs: DataFrame, window_words: int = 35, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs(doc_id, text)``.

    A word goes if a window of `window_words` consecutive words over it also starts anywhere
    else, in the same or another document; windows are judged on the input. ``kept_text`` joins
    the other words by one space. Words are split at ASCII white space and compared unchanged.
    Null and empty texts have no words; repeated rows repeat each other's windows. Other columns
    are ignored. Windows meet at their anchor, or at their own code if the anchor occurs `frequent`
    times or more, so a common phrase in ever new surroundings doesn't fill one task.
    """
    if window_words < ANCHOR_WORDS:
        raise ValueError(f"window_words must be at least {ANCHOR_WORDS}")
    texts = docs.select("doc_id", "text").withColumn("text_code", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs, window_words, frequent))

    runs = texts.mapInArrow(in_batches(_runs(sketch, window_words)), f"doc_id {kind}, text_code long, anchor long, start int, windows binary, repeated long")
    placed = runs.repartition("anchor").sortWithinPartitions("anchor")
    found = placed.mapInArrow(_repeated_windows, f"doc_id {kind}, text_code long, start int, repeated long")
    marks = found.groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("start", "repeated")).alias("marks"))
    marked = texts.join(marks, texts["doc_id"].eqNullSafe(marks["doc_id"]) & texts["text_code"].eqNullSafe(marks["text_code"]), "left")
    return marked.select(texts["doc_id"], "text", "marks").mapInArrow(in_batches(_remove(window_words)), f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def _anchored(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, and place and code of its anchor.

    Equal windows have equal anchors at equal distances, so a window occurs no more often than
    its anchor does.
    """
    n = len(words.code)
    if n < window_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(n - ANCHOR_WORDS + 1)
    code = span_codes(words.code, at, at + ANCHOR_WORDS)
    reach, best = 1, at
    span = window_words - ANCHOR_WORDS + 1

    def first(a, b):
        return np.where(code[a] <= code[b], a, b)

    while 2 * reach <= span:
        best, reach = first(best[: len(best) - reach], best[reach:]), 2 * reach
    if reach < span:
        best = first(best[: len(best) - (span - reach)], best[span - reach :])
    start = np.flatnonzero(words.row[window_words - 1 :] == words.row[: n - window_words + 1])
    return start, best[start], code[best[start]]


def _cells(code: np.ndarray, row: int) -> np.ndarray:
    return mix(code, 11 + row) >> np.uint64(64 - CELLS_LOG2)


def _repeated_cells(docs: DataFrame, window_words: int, frequent: int) -> np.ndarray:
    """Bits of the sketch's two rows: cells that count more than one anchor, then cells that count
    `frequent` or more."""
    part = (1 << CELLS_LOG2) // SLICES
    limit = min(max(frequent, 2), np.iinfo(np.uint16).max)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.empty(0, np.uint64)]
            for _, _, data, offsets in text_blocks(batch.column("text")):
                _, place, code = _anchored(split(data, offsets), window_words)
                codes.append(code[np.unique(place, return_index=True)[1]])
            code = np.concatenate(codes)
            for row in range(2):
                cell = np.sort(_cells(code, row))
                cut = np.searchsorted(cell, np.arange(SLICES + 1, dtype=np.uint64) * np.uint64(part))
                inside = (cell % np.uint64(part)).astype(np.uint32)
                yield pa.record_batch([pa.array(np.arange(SLICES) + row * SLICES, pa.int32()), pa.array([inside[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cell, count = np.unique(np.frombuffer(cells.as_buffer(), np.uint32), return_counts=True)
                held = total.setdefault(k, np.zeros(part, np.uint16))
                held[cell] = np.minimum(held[cell] + count, limit)
        if total:
            bits = [np.packbits([x > 1, x >= limit]).tobytes() for x in total.values()]
            yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(bits, pa.binary())], ["slice", "cells"])

    schema = "slice int, cells binary"
    bits = np.zeros((2, 2 * SLICES, part // 8), np.uint8)
    for r in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema).collect():
        bits[:, r.slice] = np.frombuffer(bytes(r.cells), np.uint8).reshape(2, -1)
    return bits.reshape(2, 2, -1)


def _counted(bits: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether both cells of each anchor are marked."""
    marked = np.ones(len(code), bool)
    for row in range(2):
        cell = _cells(code, row)
        marked &= (bits[row, cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 > 0
    return marked


def _runs(sketch, window_words: int):
    """Runs of windows that share an anchor and may repeat.

    A run that occurs again in the same block is known to repeat; only its first occurrence
    carries its windows on, so a passage that many documents share stays small.
    """

    def block(rows: pa.RecordBatch, data, offsets):
        words = split(data, offsets)
        start, place, code = _anchored(words, window_words)
        repeated, often = sketch.value
        maybe = _counted(repeated, code)
        start, place, code = start[maybe], place[maybe], code[maybe]
        if not len(start):
            return None
        window = span_codes(words.code, start, start + window_words, 1)
        new = np.ones(len(start), bool)
        new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
        if window_words - ANCHOR_WORDS >= RUN_WINDOWS:  # longer runs don't fit the bits
            at = np.arange(len(new))
            new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % RUN_WINDOWS == 0
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(start)))
        whole = span_codes(window, first, first + size, 2)
        _, at, group, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        again = count[group] > 1
        carries = at[group] == np.arange(len(first))
        # Runs of frequent anchors go window by window, each to where its equals go.
        apart = carries & _counted(often, code[first])
        rows_each = np.where(apart, size, 1)
        run = np.repeat(np.arange(len(first)), rows_each)
        first = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(rows_each) - rows_each, rows_each)
        apart, carries, again = apart[run], carries[run], again[run]
        size = np.where(apart, 1, size[run])
        row = words.row[start[first]]
        every = (np.int64(1) << size) - 1
        # Runs that carry nothing need no grouping, so they are spread by their own code.
        meeting = np.where(apart, mix(window[first], 10), code[first])
        anchor = np.where(carries, meeting, mix(start[first].astype(np.uint64) + rows.num_rows, 9)).view(np.int64)
        return pa.record_batch([
            rows.column("doc_id").take(pa.array(row)), rows.column("text_code").take(pa.array(row)), pa.array(anchor),
            pa.array((start[first] - words.bounds[row]).astype(np.int32)),
            pa.array([window[f : f + s].tobytes() if c else b"" for f, s, c in zip(first, size, carries)], pa.binary()),
            pa.array(np.where(again, every, 0))], ["doc_id", "text_code", "anchor", "start", "windows", "repeated"])

    return block


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which windows of each run occur elsewhere, as bits from the run's start."""
    for group in whole_groups(batches, ["anchor"]):
        held = group.column("windows").to_pylist()
        size = np.array([len(x) // 8 for x in held])
        known = group.column("repeated").to_numpy()
        run = np.repeat(np.arange(len(size)), size)
        bit = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
        window = np.frombuffer(b"".join(held), np.uint64)
        anchor = group.column("anchor").to_numpy()[run]
        order = np.lexsort((window, anchor))
        same = (window[order][1:] == window[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
        twice = np.zeros(len(run), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        found = known.copy()
        np.bitwise_or.at(found, run[twice], np.int64(1) << bit[twice])
        some = pa.array(np.flatnonzero(found))
        if len(some):
            out = group.append_column("found", pa.array(found)).take(some)
            yield from out.select(["doc_id", "text_code", "start", "found"]).rename_columns(["doc_id", "text_code", "start", "repeated"]).to_batches()


def _remove(window_words: int):
    def block(rows: pa.RecordBatch, data, offsets):
        words = split(data, offsets)
        change = np.zeros(len(words.code) + 1, np.int64)
        marks = rows.column("marks")
        runs = marks.flatten()
        if len(runs):
            size = np.diff(marks.offsets.to_numpy())
            base = np.repeat(words.bounds[:-1], np.where(marks.is_valid().to_numpy(zero_copy_only=False), size, 0))
            start, repeated = runs.field("start").to_numpy() + base, runs.field("repeated").to_numpy()
            for bit in range(window_words - ANCHOR_WORDS + 1):
                at = start[(repeated >> bit) & 1 > 0] + bit
                np.add.at(change, at, 1)
                np.add.at(change, at + window_words, -1)
        removed = np.cumsum(change[:-1]) > 0
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.first[~removed]] = 1
        np.add.at(inside, words.last[~removed], -1)
        keep = np.cumsum(inside[:-1]).astype(bool)
        space = words.last[~removed]
        space = space[~np.isin(space, offsets)]
        out = data.copy()
        out[space] = 0x20
        keep[space] = True
        kept_bytes = np.concatenate([[0], np.cumsum(keep)])[offsets]
        flat = out[keep].tobytes()
        texts = [flat[a:b].removesuffix(b" ").decode() for a, b in zip(kept_bytes[:-1], kept_bytes[1:])]
        gone = np.bincount(words.row[removed], minlength=words.n_docs)
        return pa.record_batch([rows.column("doc_id"), pa.array(words.count().astype(np.int64)), pa.array(gone.astype(np.int64)), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return block


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats in runs of 35 words, and a digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
