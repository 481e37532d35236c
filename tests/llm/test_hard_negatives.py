import random

import pytest
from pyspark.sql import functions as F

from sparkmine.llm.hard_negatives import mine_hard_negatives, mined_negatives


def _brute_force(rows, is_anchor, k=5, low=80):
    """All negatives by sorting every row for every anchor. `rows` maps ids to (label, vector)."""
    out = []
    for anchor in filter(is_anchor, rows):
        label, vector = rows[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for positive, i, _ in [x for x in ranked if x[2] == label][:k]:
            fits = [(-s, j) for s, j, other in ranked if other != label and low * -positive <= 100 * -s <= 100 * -positive]
            out += [(anchor, i, n + 1, j, -positive, s) for n, (s, j) in enumerate(fits[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def odd_vectors():
    """Invented rows: clusters, ties, copies, zero and opposite vectors, nulls and vectors of other lengths."""
    draw = random.Random(4)
    rows = []
    for i in range(600):
        middle = [100 * (i % 5 == k) for k in range(6)]
        rows.append((i, draw.randrange(3), [x + draw.randrange(-3, 4) for x in middle]))
    rows += [(600 + i, i % 3, [7, 7, 0, 0, 0, 0]) for i in range(80)]
    rows += [(700, 1, [0] * 6), (710, 1, []), (720, 2, [5, 5]), (730, 0, [-90, 0, 0, 0, 0, 0]), (740, 9, [1] * 6), (750, 0, [1, 2, 3, 4, 5, 6, 7])]
    return rows


@pytest.mark.parametrize("tree_rows,anchor_rows", [(10_000, 1000), (60, 7)])
def test_negatives_equal_brute_force(spark, odd_vectors, tree_rows, anchor_rows):
    left_out = [(None, 1, [1]), (900, None, [1]), (910, 1, None), (920, 1, [1, None])]
    repeated = [odd_vectors[0], (odd_vectors[10][0], 99, [1])]
    table = spark.createDataFrame(odd_vectors + left_out + repeated, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x"))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, tree_rows=tree_rows, anchor_rows=anchor_rows)
    assert sorted(map(tuple, got.collect())) == _brute_force({i: (y, v) for i, y, v in odd_vectors}, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark, odd_vectors):
    table = spark.createDataFrame(odd_vectors, "vec_id long, label int, vector array<long>")
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_table(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    bad = lambda v: v is None or any(x is None or x != x or abs(x) == float("inf") for x in v)
    rows = {r.vec_id: ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [int(256 * x // 1) for x in r.embedding]) for r in table if r.label is not None and not bad(r.embedding)}
    got = sorted(map(tuple, mined_negatives(spark, f"{data_root}/{folder}").collect()))
    assert got == _brute_force(rows, lambda i: i % 100 == 0) and got
