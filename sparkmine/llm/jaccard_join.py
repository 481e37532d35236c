"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is a T-occurrence search: a document similar to a query shares at least T of the
query's n-grams, so it appears in at least T of their inverted lists. Short lists are merged and
long ones only probed for the documents that the short ones leave (DivideSkip).

On Spark the search runs in two steps. Documents first meet in the inverted lists of their rarest
n-grams, where sizes and parity bitmaps rule out nearly all pairs; what remains joins documents
into blocks that hold every similar pair. Each block is then searched exactly. Lists and blocks
that are too large for a task are cut into parts and every pair of parts is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import merging
from sparkmine.llm.components import connected_components
from sparkmine.llm.membership import mark_possible
from sparkmine.llm.words import Words, in_batches, mix, split
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

#: Counters that estimate how common an n-gram is.
COUNTERS_LOG2 = 20
#: Log2 of the least and most bits in the parity bitmap of a document's n-grams.
BITMAP_LEVELS = (7, 15)
#: Largest inverted list and number of n-grams that one task takes at once.
LIST_ROWS = 4096
BLOCK_SHINGLES = 1_000_000


def near_duplicates(docs: DataFrame, percent: int = 90, shingle_words: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of `shingle_words`-grams (A-Z in lower case, words
    split at ASCII white space) have a Jaccard similarity of at least `percent` / 100.
    ``component_id`` is the smallest doc_id that links lead to. A document with fewer words is
    one n-gram; null, empty and blank texts have no n-gram and no links. Repeated rows and
    repeated ids each keep a row; a null doc_id counts as larger than any other. Other columns
    are ignored. N-grams are compared by 64-bit codes.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, shingle_words))
    rows = persist_result(_signatures(docs, common, percent, shingle_words), "shingles")
    sets = persist_result(rows.where("n_shingles > 0").dropDuplicates(["set_code"]), "shingle-sets")
    blocks = connected_components(_plausible_links(sets, percent))
    links = _search_blocks(docs, rows, blocks, percent, shingle_words)
    root = connected_components(links).withColumnRenamed("node", "set_code")

    first = rows.where("n_shingles > 0").groupBy("set_code").agg(F.min("doc_id").alias("first_id"))
    first = first.join(root, "set_code", "left").withColumn("root", F.coalesce("root", "set_code"))
    least = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = first.join(least, "root").select("set_code", "component_id")
    return rows.join(member, "set_code", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document index and code of the distinct n-grams of a block, sorted by both."""
    start, code = words.windows(size)
    row = words.row[start]
    for i in np.flatnonzero((words.count() > 0) & (words.count() < size)):
        _, whole = Words(words.data, words.offsets, *[x[words.bounds[i] : words.bounds[i + 1]] for x in (words.first, words.last, words.row)],
                         words.bounds, words.code[words.bounds[i] : words.bounds[i + 1]]).windows(int(words.count()[i]))
        row, code = np.append(row, np.int32(i)), np.append(code, whole)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def _cells(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Estimated document counts of n-grams, in an array of fixed size."""

    def add(total, _, data, offsets):
        _, code = _shingle_sets(split(data, offsets, lower=True), size)
        total += np.bincount(_cells(code), minlength=len(total)).astype(total.dtype)

    return merging.add_up(docs.select("text"), lambda: np.zeros(1 << COUNTERS_LOG2, np.int64), add)


def _set_codes(row: np.ndarray, code: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One code for each document's set of n-grams."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(code, 3))])
    end = np.cumsum(n)
    return mix(total[end] - total[end - n] + n.astype(np.uint64), 4).view(np.int64)


def _level(n: np.ndarray, percent: int) -> np.ndarray:
    """Log2 of the bits for a set of n members, within the limits.

    The less similar sets may be, the more bits it takes to tell them from unrelated ones: over
    n / 2 at 90 percent and over n at 80.
    """
    return np.clip(np.frexp(np.maximum(n * (100 - percent) // 20, 1))[1], *BITMAP_LEVELS)


def _signatures(docs: DataFrame, common, percent: int, size: int) -> DataFrame:
    """Each document's set code, parity bitmap and rarest n-grams.

    Bitmaps grow with the sets. A document takes part at the level of its size and, near the next
    one, at both, so similar sets meet at the larger one's level; ``bitmap`` is of level ``high``.
    Two similar sets share one of their ``n - ceil(n * percent / 100) + 1`` rarest n-grams.
    """

    def block(rows, data, offsets):
        words = split(data, offsets, lower=True)
        row, code = _shingle_sets(words, size)
        n = np.bincount(row, minlength=words.n_docs)
        low, high = _level(n, percent), _level(n * 100 // percent, percent)
        bits = 1 << high
        ends = np.cumsum(bits)
        cell = (ends - bits)[row] + (mix(code, 5) % bits[row].astype(np.uint64)).astype(np.int64)
        packed = np.packbits((np.bincount(cell, minlength=ends[-1]) & 1).astype(np.uint8)).tobytes()
        bitmaps = [packed[(e - b) // 8 : e // 8] for e, b in zip(ends.tolist(), bits.tolist())]
        rarity = common.value[_cells(code)]
        order = np.lexsort((code, rarity, row))
        kept = n + (-n * percent // 100) + 1
        place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
        chosen = code[order][place < kept[row]]
        ends = np.concatenate([[0], np.cumsum(np.where(n > 0, kept, 0))])
        return pa.record_batch([
            rows.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(_set_codes(row, code, n)),
            pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(bitmaps, pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(chosen.view(np.int64)))],
            ["doc_id", "n_shingles", "set_code", "low", "high", "bitmap", "rarest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(in_batches(block), f"doc_id {kind}, n_shingles long, set_code long, low int, high int, bitmap binary, rarest array<long>")


def _in_parts(df: DataFrame, parts: F.Column, code: str) -> DataFrame:
    """Copy each row to every pair of parts (i <= j) that holds the row's own part."""
    own = F.pmod(F.xxhash64(code), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    df = df.withColumn("own", own).withColumn("other", other)
    return df.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other")


def _plausible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a rare n-gram and may be similar; no similar pair is lost."""
    levels = sets.select("set_code", "rarest", F.explode(F.sequence("low", "high")).alias("level"))
    lists = levels.select("set_code", "level", F.explode("rarest").alias("shingle"))
    long_enough = lists.groupBy("shingle", "level").count().where("count > 1")
    shared = lists.join(long_enough, ["shingle", "level"]).join(sets.select("set_code", "n_shingles", "bitmap"), "set_code")
    shared = _in_parts(shared, F.ceil(F.col("count") / LIST_ROWS), "set_code")
    key = ["level", "shingle", "i", "j"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (part for rows in whole_groups(batches, key) for part in _by_level(rows)):
            sizes, codes = (group.column(c).to_numpy() for c in ("n_shingles", "set_code"))
            bitmap = _bitmaps(group.column("bitmap"), 1 << group.column("level")[0].as_py())
            new = np.zeros(len(codes), bool)
            new[0] = True
            for c in key:
                values = group.column(c).to_numpy()
                new[1:] |= values[1:] != values[:-1]
            a, b = _similar_in_lists(np.append(np.flatnonzero(new), len(codes)), sizes, bitmap, percent)
            pairs = np.unique(np.stack([np.maximum(codes[a], codes[b]), np.minimum(codes[a], codes[b])], 1), axis=0)
            if len(pairs):
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    placed = shared.repartition(*key).sortWithinPartitions(*key).select(*key, "set_code", "n_shingles", "bitmap")
    return placed.mapInArrow(search, "a long, b long")


def _by_level(rows: pa.Table) -> Iterator[pa.Table]:
    """Runs of rows of one level, which come sorted by it."""
    level = rows.column("level").to_numpy()
    cuts = np.concatenate([[0], np.flatnonzero(level[1:] != level[:-1]) + 1, [len(level)]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield rows.slice(a, b - a)


def _bitmaps(column: pa.ChunkedArray, bits: int) -> np.ndarray:
    """A row of 64-bit words for each bitmap; those of the next level are folded in two."""
    out = np.zeros((len(column), bits // 64), np.uint64)
    for i, x in enumerate(column.to_pylist()):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, bits // 64), axis=0)
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only between groups of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for c in key:
            values = batch.column(c).to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut or (held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in key)):
            before = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if before.num_rows:
                yield before
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _may_be_similar(a, b, sizes, bitmap, percent) -> np.ndarray:
    """Whether sizes and bitmaps allow the similarity.

    Similar sets differ in at most (100 - percent) / (100 + percent) of their summed sizes, and
    bitmaps differ in no more bits than the sets in members.
    """
    small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    most = (100 - percent) * (small + large) // (100 + percent)
    return (100 * small >= percent * large) & (np.bitwise_count(bitmap[a] ^ bitmap[b]).sum(1) <= most)


def _similar_in_lists(edges: np.ndarray, sizes, bitmap, percent, few: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect what may be similar inside each list ``edges[k]:edges[k + 1]``."""
    length = np.diff(edges)
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at = np.repeat(np.where(length <= few, edges[1:], 0), length)
    for step in range(1, few):
        a = np.flatnonzero(np.arange(len(sizes)) + step < at)
        ok = _may_be_similar(a, a + step, sizes, bitmap, percent)
        found_a.append(a[ok])
        found_b.append(a[ok] + step)
    for k in np.flatnonzero(length > few):
        rest = np.arange(edges[k], edges[k + 1])
        reached: list[int] = []
        while len(rest):
            if reached:
                at_hand = reached.pop()
            else:
                at_hand, rest = int(rest[0]), rest[1:]
            ok = _may_be_similar(at_hand, rest, sizes, bitmap, percent)
            near, rest = rest[ok], rest[~ok]
            found_a.append(np.full(len(near), at_hand))
            found_b.append(near)
            reached.extend(near.tolist())
    return np.concatenate(found_a), np.concatenate(found_b)


def _search_blocks(docs: DataFrame, rows: DataFrame, blocks: DataFrame, percent: int, size: int) -> DataFrame:
    """Links between similar sets of the same block that connect all of them."""
    known = rows.where("n_shingles > 0").groupBy("set_code").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    wanted = blocks.withColumnRenamed("node", "set_code").join(known, "set_code")
    parts = wanted.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    wanted = persist_result(wanted.join(parts, "root"), "blocks")

    def sets(rows, data, offsets):
        words = split(data, offsets, lower=True)
        row, code = _shingle_sets(words, size)
        n = np.bincount(row, minlength=words.n_docs)
        kept = np.flatnonzero(n)
        ends = np.cumsum(n)
        codes = _set_codes(row, code, n)
        return pa.record_batch([pa.array(codes[kept]), pa.array([code[ends[i] - n[i] : ends[i]].tobytes() for i in kept], pa.binary())], ["set_code", "shingles"])

    ids = wanted.select("doc_id").distinct()
    maybe = mark_possible(docs, ids, "doc_id").where("possible")
    texts = maybe.join(ids, maybe["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    full = texts.select("text").mapInArrow(in_batches(sets), "set_code long, shingles binary")
    placed = _in_parts(full.join(wanted.select("set_code", "root", "parts"), "set_code"), F.col("parts"), "set_code")

    def search(group: pa.Table) -> pa.Table:
        codes, first = np.unique(group.column("set_code").to_numpy(), return_index=True)
        held = group.column("shingles")
        a, b = linked_sets([np.frombuffer(held[int(i)].as_buffer(), np.uint64) for i in first], percent)
        return pa.table({"a": codes[a], "b": codes[b]})

    return placed.select("root", "i", "j", "set_code", "shingles").groupBy("root", "i", "j").applyInArrow(search, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets, as positions, that connect all similar sets.

    Queries go from the smallest set to the largest, each against the sets after it. A pair that
    links already connect is not tested.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    m = len(sets)
    tokens, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    document = np.repeat(np.arange(m), sizes)
    postings = np.sort(token * m + document)  # all inverted lists, one after the other
    start = np.searchsorted(postings, np.arange(len(tokens) + 1) * m)
    length = np.diff(start)
    ends = np.cumsum(sizes)
    group = np.arange(m)
    links: list[tuple[int, int]] = []
    for q in range(m - 1):
        after = int(np.searchsorted(sizes, sizes[q] * 100 // percent, "right"))
        if after <= q + 1 or (group[q + 1 : after] == group[q]).all():
            continue
        own = token[ends[q] - sizes[q] : ends[q]]
        own = own[np.argsort(length[own], kind="stable")]
        need = math.ceil(2 * percent * sizes[q] / (100 + percent))
        n_long = need - max(1, need // 10)
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        reach = length[short]
        merged = postings[np.repeat(start[short] - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())] % m
        count = np.bincount(merged, minlength=m)
        found = np.flatnonzero(count[q + 1 : after] >= need - n_long) + q + 1
        found = found[group[found] != group[q]]
        for some in np.array_split(found, max(1, len(found) * len(long) // 1_000_000)):
            probe = long[:, None] * m + some[None, :]
            at = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
            overlap = count[some] + (postings[at] == probe).sum(0)
            for s in some[100 * overlap >= percent * (sizes[q] + sizes[some] - overlap)]:
                if group[s] != group[q]:
                    group[group == group[s]] = group[q]
                    links.append((q, int(s)))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to at least 90 percent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
