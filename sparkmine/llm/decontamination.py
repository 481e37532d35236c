"""Benchmark passages in training documents, by Wu-Manber multi-pattern search.

Patterns are runs of consecutive benchmark words. A table of shifts, indexed by a code of the two
words that end at a position, says how far the search may skip; where it can't skip, the bucket of
that suffix gives the patterns to compare word by word. Documents are scanned in many lanes at
once, so each step of the search is a numpy operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import NOT_ALPHANUMERIC, Words, in_batches, mix, split, text_blocks
from sparkmine.sources.tables import read_table

#: Cells of the shift table for each word of a pattern, so that most stay empty and allow a skip.
CELLS_A_WORD = 8
LANE_WORDS = 128
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 16 << 20


class Patterns:
    """Runs of `size` words with the rows of the benchmark items that hold them."""

    def __init__(self, words: np.ndarray, item: np.ndarray):
        self.size = words.shape[1]
        order = np.argsort(_suffix(words[:, -2:]) if self.size > 1 else words[:, 0], kind="stable")
        self.words, self.item = words[order], item[order]
        self.suffix = _suffix(self.words[:, -2:]) if self.size > 1 else self.words[:, 0]
        width = min(2, self.size)
        # Neighbouring patterns share all words but one.
        bits = int(np.clip(np.ceil(np.log2(CELLS_A_WORD * (len(words) + self.size))), 16, 28))
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.size - width + 1, np.int32)
        for at in range(self.size - width + 1):
            code = _suffix(self.words[:, at : at + 2]) if self.size > 1 else self.words[:, 0]
            np.minimum.at(self.shift, self.cell(code), self.size - width - at)

    def cell(self, code: np.ndarray) -> np.ndarray:
        return (code >> self.drop).astype(np.int64)

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence."""
        n = len(text.code)
        start, item = np.empty(0, np.int64), np.empty(0, np.int64)
        if n < self.size:
            return start, item
        code = text.code
        if self.size > 1:
            code = np.concatenate([code[:1], _suffix(np.stack([code[:-1], code[1:]], 1))])
        skip = self.shift[self.cell(code)]
        begin = np.arange(0, n, LANE_WORDS)
        at, end = np.maximum(begin, self.size - 1), np.minimum(begin + LANE_WORDS, n)
        stops = []
        while True:
            open_ = at < end
            at, end = at[open_], end[open_]
            if not len(at):
                break
            step = skip[at]
            stops.append(at[step == 0])
            at = at + np.maximum(step, 1)
        stop = np.concatenate(stops)
        stop = stop[text.row[stop] == text.row[stop - self.size + 1]]
        low, high = np.searchsorted(self.suffix, code[stop]), np.searchsorted(self.suffix, code[stop], "right")
        many = high - low
        stop, pattern = np.repeat(stop, many), np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        same = np.ones(len(stop), bool)
        for k in range(self.size):
            same[same] = text.code[stop[same] - k] == self.words[pattern[same], self.size - 1 - k]
        return stop[same] - self.size + 1, pattern[same]


def _suffix(pair: np.ndarray) -> np.ndarray:
    return mix(pair[:, 0], 1) ^ mix(pair[:, 1], 2)


def build_patterns(texts: pa.Array, window_words: int) -> list[Patterns]:
    """The windows of all texts, by length; a text with fewer words is one shorter window."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for at, _, data, offsets in text_blocks(texts):
        words = split(data, offsets, NOT_ALPHANUMERIC, lower=True)
        count = words.count()
        for i in np.flatnonzero(count):
            code = words.code[words.bounds[i] : words.bounds[i + 1]]
            windows = np.lib.stride_tricks.sliding_window_view(code, min(window_words, len(code)))
            found.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), at + i)))
    return [Patterns(np.concatenate([w for w, _ in x]), np.concatenate([i for _, i in x])) for _, x in sorted(found.items())]


def _parts(benchmark: DataFrame, window_words: int) -> Iterator[tuple[tuple[list[Patterns], pa.Array], bool]]:
    """Patterns and ids of the benchmark, in parts small enough for a task's memory, and whether
    a part is the last. The driver builds one part at a time."""
    items = benchmark.select("item_id", "text")
    n = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).toArrow()
        yield (build_patterns(part.column("text"), window_words), part.column("item_id").combine_chunks()), k == n - 1


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``doc_id, n_words, hits, items`` for each row of ``docs(doc_id, text)``.

    ``hits`` are the ranges of words (``first``, ``last`` exclusive) inside any occurrence of a
    window of `window_words` consecutive words of a benchmark text; ``items`` are the distinct
    non-null ids of those texts. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z in lower case. Null and empty texts have no words, on either side; an
    empty benchmark hits nothing. Repeated rows each keep a row; other columns are ignored.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    ranges = "array<struct<first:int,last:int>>"
    schema = f"doc_id {kind}, text string, n_words long, hits {ranges}, items array<{item_kind}>"
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(ranges).alias("hits"), F.array().cast(f"array<{item_kind}>").alias("items"))
    for part, last in _parts(benchmark, window_words):
        held = docs.sparkSession.sparkContext.broadcast(part)
        out = out.mapInArrow(in_batches(_marker(held, last)), schema)
    return out.drop("text")


def _occurrences(words: Words, patterns: list[Patterns]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Changes of the number of windows over each word; document and item of each occurrence."""
    change = np.zeros(len(words.code) + 1, np.int64)
    rows, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for group in patterns:
        start, pattern = group.search(words)
        np.add.at(change, start, 1)
        np.add.at(change, start + group.size, -1)
        rows.append(words.row[start])
        items.append(group.item[pattern])
    return change, np.concatenate(rows), np.concatenate(items)


def _marker(held, last: bool):
    def mark(rows: pa.RecordBatch, data, offsets):
        patterns, ids = held.value
        words = split(data, offsets, NOT_ALPHANUMERIC, lower=True)
        change, row, item = _occurrences(words, patterns)
        found: dict[int, set] = {i: set(x) for i, x in enumerate(rows.column("items").to_pylist()) if x}
        for i, k in np.unique(np.stack([row, item], 1), axis=0):
            if ids[k].is_valid:
                found.setdefault(int(i), set()).add(ids[k].as_py())
        for i, spans in enumerate(rows.column("hits").to_pylist()):
            for x in spans:
                change[words.bounds[i] + x["first"]] += 1
                change[words.bounds[i] + x["last"]] -= 1
        hit = np.cumsum(change[:-1]) > 0
        same = words.row[1:] == words.row[:-1]
        first = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & same])[: len(hit)])
        end = np.flatnonzero(hit & ~np.concatenate([hit[1:] & same, [False]])[: len(hit)]) + 1
        spans = pa.StructArray.from_arrays([pa.array((x - words.bounds[words.row[first]]).astype(np.int32)) for x in (first, end)], ["first", "last"])
        ends = np.searchsorted(words.row[first], np.arange(words.n_docs + 1))
        kind = rows.schema.field("items").type
        return pa.record_batch([
            rows.column("doc_id"), pa.nulls(rows.num_rows, pa.string()) if last else rows.column("text").cast(pa.string()), pa.array(words.count().astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans), pa.array([sorted(found.get(i, ())) for i in range(rows.num_rows)], kind)],
            ["doc_id", "text", "n_words", "hits", "items"])

    return mark


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of `docs`, all columns kept, whose text holds no window of a benchmark text."""
    for part, _ in _parts(benchmark, window_words):
        held = docs.sparkSession.sparkContext.broadcast(part)

        def clean(rows: pa.RecordBatch, data, offsets, held=held):
            _, row, _ = _occurrences(split(data, offsets, NOT_ALPHANUMERIC, lower=True), held.value[0])
            return rows.filter(pa.array(np.bincount(row, minlength=rows.num_rows) == 0))

        docs = docs.mapInArrow(in_batches(clean), docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item, with how much they repeat."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits", "items")
