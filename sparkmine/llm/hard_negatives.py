"""Hard negatives by exact inner products: rows almost as near to an anchor as its positives.

Candidates are indexed in blocks, each a cover tree. One more component brings all of a block's
vectors to the same norm, so that the nearest vectors are those with the largest inner products,
and the distance to a node's centre and the radius that covers its rows bound their products with
an anchor. A search opens the most promising nodes first, skips those outside the wanted windows
of scores, and computes the products of the rows in the leaves exactly.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

TREE_ROWS = 8192
#: Anchors that search a tree together.
ANCHOR_ROWS = 1024
#: A node with no more rows than this has no children.
LEAF_ROWS = 16
#: Nodes opened at once.
OPENED = 64


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    flat, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    return out


class CoverTree:
    """A cover tree over integer vectors. ``order`` lists the rows so that each node's stand together.

    Node i covers the rows ``order[first[i]:last[i]]`` within ``radius[i]`` of row ``centre[i]``,
    and has the children ``child[i]:child[i] + children[i]``, whose radii are at most half as long.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        points = vectors.astype(float)
        square = (points**2).sum(1)
        self.norm = square.max(initial=0)
        self.points = points
        # With the last component, all rows have the square norm `norm`.
        raised = np.column_stack([points, np.sqrt(np.maximum(0, self.norm - square))])
        self.order = np.arange(len(ids))
        far = self._distance(raised, np.zeros(1, np.int64), self.order)[0]
        nodes = [[0, far.max(), 0, len(ids), 0, 0]]
        for node in nodes:  # grows while it is read
            _, radius, first, last, _, _ = node
            if last - first <= LEAF_ROWS or radius == 0:
                continue
            node[4] = len(nodes)
            rest, place = self.order[first:last].copy(), first
            while len(rest):
                # The next rows become centres unless an earlier one covers them.
                near = self._distance(raised, rest[:OPENED], rest)
                free = np.ones(len(rest), bool)
                for i in range(len(near)):
                    if free[i]:
                        covered = free & (near[i] <= radius / 2)
                        covered[i] = True
                        free &= ~covered
                        rows = rest[covered]
                        self.order[place : place + len(rows)] = rows
                        nodes.append([rest[i], near[i][covered].max(), place, place + len(rows), 0, 0])
                        place += len(rows)
                rest = rest[free]
            node[5] = len(nodes) - node[4]
        held = np.array(nodes)
        self.radius = held[:, 1]
        self.centre, self.first, self.last, self.child, self.children = held[:, [0, 2, 3, 4, 5]].astype(np.int64).T
        self.middle = points[self.centre]

    def _distance(self, raised: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        apart = 2 * (self.norm - raised[some] @ raised[others].T)
        apart[apart < 1e-9 * self.norm] = 0  # equal but for rounding
        return np.sqrt(apart)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``low:high`` of scores (both included), the `k` best rows among the `wanted`.

        Gives rows and scores; higher scores come first, ties by smaller id.
        """
        width = min(len(anchor), self.vectors.shape[1])
        q = np.zeros(self.vectors.shape[1], np.int64)
        q[:width] = anchor[:width]
        q_float = q.astype(float)
        level = q_float @ q_float + self.norm
        slack = 1e-9 * level + 1e-6
        exact = level < 2.0**52  # then no product or sum of products loses a bit as a float
        floor = low.astype(float)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]

        def bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            run = len(nodes) == nodes[-1] - nodes[0] + 1  # children of one node stand together and need no copy
            middle = self.middle[nodes[0] : nodes[-1] + 1] if run else self.middle[nodes]
            apart = np.sqrt(np.maximum(0, level - 2 * (middle @ q_float)))
            return (level - np.maximum(0, apart - self.radius[nodes]) ** 2) / 2 + slack, (level - (apart + self.radius[nodes]) ** 2) / 2 - slack

        start = np.zeros(1, np.int64)
        heap = [(-np.inf, 0, start, *bounds(start))]
        made = 1
        while heap:
            _, _, nodes, upper, lower = heapq.heappop(heap)
            needed = ((upper >= floor[:, None]) & (lower <= high[:, None])).any(0)
            nodes, upper, lower = nodes[needed], upper[needed], lower[needed]
            if len(nodes) > OPENED:
                split = np.argpartition(-upper, OPENED)
                rest = split[OPENED:]
                heapq.heappush(heap, (-upper[rest].max(), made, nodes[rest], upper[rest], lower[rest]))
                made += 1
                nodes = nodes[split[:OPENED]]
            inner = nodes[self.children[nodes] > 0]
            if len(inner):
                below = _ranges(self.child[inner], self.children[inner])
                upper, lower = bounds(below)
                heapq.heappush(heap, (-upper.max(), made, below, upper, lower))
                made += 1
            leaves = nodes[self.children[nodes] == 0]
            rows = self.order[_ranges(self.first[leaves], self.last[leaves] - self.first[leaves])]
            rows = rows[wanted[rows]]
            if not len(rows):
                continue
            score = (self.points[rows] @ q_float).astype(np.int64) if exact else self.vectors[rows] @ q
            for i, (held, held_score) in enumerate(best):
                fits = (score >= floor[i]) & (score <= high[i])
                if fits.any():
                    held, held_score = np.append(held, rows[fits]), np.append(held_score, score[fits])
                    first = np.lexsort((self.ids[held], -held_score))[:k]
                    best[i] = held[first], held_score[first]
                    if len(first) == k:
                        floor[i] = held_score[first[-1]]
        return best


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(size.sum())


def plant_trees(rows: DataFrame, n_trees: int) -> DataFrame:
    """``tree, ids, labels, vectors``: `rows` dealt to blocks by id, one row for each block."""

    def gathered(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cells = [rows.column(c).to_numpy().tobytes() for c in ("vec_id", "label")]
        return pa.table([pa.array([key[0].as_py()], pa.int32()), *(pa.array([x], pa.binary()) for x in (*cells, as_matrix(rows.column("vector")).tobytes()))], ["tree", "ids", "labels", "vectors"])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_trees)).cast("int")
    return rows.withColumn("tree", block).groupBy("tree").applyInArrow(gathered, "tree int, ids binary, labels binary, vectors binary")


def search_trees(trees: DataFrame, n_trees: int, anchors: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, slot, found_id, score``: the `k` best rows of each tree for each window.

    ``anchors(vec_id, label, vector, low, high)`` hold arrays of windows, numbered by ``slot``.
    Each block of anchors meets each tree in a group of its own, whatever the tables' sizes.
    """

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 4]
        if held.num_rows and asked.num_rows:
            ids, labels = (np.frombuffer(held.column(c)[0].as_buffer(), np.int64) for c in ("ids", "labels"))
            tree = CoverTree(ids, labels, np.frombuffer(held.column("vectors")[0].as_buffer(), np.int64).reshape(len(ids), -1))
            columns = [asked.column(c).to_numpy() for c in ("vec_id", "label")]
            windows = zip(*(asked.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("low", "high")))
            for anchor, label, vector, (low, high) in zip(*columns, as_matrix(asked.column("vector")), windows):
                wanted = (labels == label) == same_label
                wanted &= ids != anchor
                for slot, (rows, score) in enumerate(tree.search(vector, wanted, low, high, k)):
                    out.append((np.full(len(rows), anchor), np.full(len(rows), slot), ids[rows], score))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["anchor_id", "slot", "found_id", "score"])

    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int")
    asked = anchors.withColumn("to_block", block).withColumn("to_tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    pairs = trees.groupBy("tree", "block").cogroup(asked.groupBy("to_tree", "to_block"))
    return pairs.applyInArrow(search, "anchor_id long, slot long, found_id long, score long")


def best_found(found: DataFrame, k: int) -> DataFrame:
    """The `k` best of all trees for each anchor and slot, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, low_percent: int = 80,
                        tree_rows: int = TREE_ROWS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows(vec_id long, label long, vector array<long>)`` are scored by their inner product with
    each row for which `anchor` holds; scores must fit 64-bit integers. An anchor's positives are
    its `n_positives` best other rows of the same label. Each gets the `n_negatives` best rows of
    other labels that score no more than the positive and at least `low_percent` of it, ranked
    from 1. Equal scores go by smaller id. An anchor without positives, or a positive without such
    rows, gives none.

    Rows with a null id, label, vector or component are left out. Of rows that repeat an id, the
    one with the least label and vector counts. Shorter vectors end in zeros. Every row is
    searched; other columns are ignored.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    distinct = rows.where(whole).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("vec_id", "row.*")
    rows = persist_result(distinct, "embedding-rows")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(anchor)).first()
    n_trees, n_blocks = max(1, ceil(n_rows / tree_rows)), max(1, ceil(n_anchors / anchor_rows))
    trees = persist_result(plant_trees(rows, n_trees), "embedding-trees")
    anchors = rows.where(anchor)

    every = (F.array(F.lit(-(2**62))), F.array(F.lit(2**62)))
    found = search_trees(trees, n_trees, anchors.withColumns(dict(zip(("low", "high"), every))), n_blocks, n_positives, True)
    positives = best_found(found, n_positives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives"))
    positives = persist_result(positives, "anchor-positives")

    low = F.transform("positives.score", lambda x: -F.floor(-x * low_percent / F.lit(100)))
    asked = anchors.join(positives, anchors.vec_id == positives.anchor_id).select("vec_id", "label", "vector", low.alias("low"), F.col("positives.score").alias("high"))
    negatives = best_found(search_trees(trees, n_trees, asked, n_blocks, n_negatives, False), n_negatives)
    positive = F.get("positives", F.col("slot").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id", positive["found_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, from all embeddings.

    Components are scored as whole 256ths. The labels of every seventh row are moved on by one,
    so that near copies of an anchor can also be negatives.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    value = lambda x: x.cast("double")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(value(x)) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(value(x) * 256))
    return mine_hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 100 == 0)
