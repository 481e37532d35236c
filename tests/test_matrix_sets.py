import random

from sparkmine.operators.matrix import (block_matmul, dense_gram, labelled_product, matmul,
                                        product_blocks, to_sparse)
from sparkmine.operators.relational import set_difference


def dense(spark, rows, label):
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)],
                               "row_id bigint, vals array<double>")
    return to_sparse(df, "row_id", "vals", label)


def product(spark, a, b):
    return {(r["i"], r["j"]): r["v"] for r in matmul(dense(spark, a, "A"),
                                                     dense(spark, b, "B")).collect()}


def test_matmul_fixtures(spark):
    assert product(spark, [[1, 0, 2], [0, 3, 4]], [[5, 0], [6, 7], [8, 9]]) == {
        (0, 0): 21.0, (0, 1): 18.0, (1, 0): 50.0, (1, 1): 57.0}
    assert product(spark, [[1, 0]], [[2], [3]]) == {(0, 0): 2.0}
    assert product(spark, [[1, 0]], [[0], [3]]) == {}


def test_matmul_repeated_coordinates_add(spark):
    cells = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0), (0, 1, 0.0)], "i long, j long, v double")
    b = spark.createDataFrame([(0, 5, 2.0), (1, 5, 7.0)], "i long, j long, v double")
    assert [(r["i"], r["j"], r["v"]) for r in matmul(cells, b).collect()] == [(0, 5, 6.0)]


def shuffled_rows(df):
    """Rows that all shuffles of the executed plan of ``df`` wrote."""
    df.collect()

    def total(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().get("shuffleRecordsWritten") if kind == "ShuffleExchangeExec" else None
        children = node.children()
        return (own.get().value() if own is not None else 0) + sum(
            total(children.apply(k)) for k in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())


def cells(df):
    return {(r["i"], r["j"]): r["v"] for r in df.collect()}


def test_block_product_of_heavy_inner_indexes(spark):
    rng = random.Random(5)
    heavy = [(x, m, float(rng.choice([-3, -1, 2]))) for m in range(12) for x in range(150)]
    light = [(rng.randrange(150), rng.randrange(12, 900), 1.0) for _ in range(500)]
    odd = [(7, 3, 2.0), (7, 3, -2.0), (None, 4, 1.0), (5, None, 1.0), (6, 6, None)]
    a = spark.createDataFrame(heavy + light + odd, "i long, j long, v double")
    b = a.selectExpr("j AS i", "i + 1000 AS j", "v * 2 AS v")
    blocks = product_blocks(a, b, 8)
    assert blocks is not None and blocks[0] * blocks[1] >= 8
    product, joined = block_matmul(a, b, *blocks), matmul(a, b)
    assert cells(product) == cells(joined)
    assert shuffled_rows(product) < shuffled_rows(joined)
    # A short list limit cuts the heavy indexes into more blocks, with the same cells.
    more = product_blocks(a, b, 8, list_rows=20)
    assert min(more) * 20 >= 150
    assert cells(block_matmul(a, b, *more)) == cells(joined)


def test_labelled_product_picks_either_way(spark):
    thin = spark.createDataFrame([("A", 0, 1, 2.0), ("B", 1, 5, 3.0), ("B", 2, 5, 3.0)],
                                 "label string, i long, j long, v double")
    assert cells(labelled_product(thin)) == {(0, 5): 6.0}
    assert cells(labelled_product(thin.where("label = 'A'"))) == {}
    full = spark.range(1600).selectExpr("explode(array('A', 'B')) AS label", "id % 40 AS i",
                                        "id DIV 40 AS j", "1.0D AS v")
    assert cells(labelled_product(full)) == {(i, j): 40.0 for i in range(40) for j in range(40)}


def test_a_small_right_matrix_leaves_products_unshuffled(spark):
    full = spark.range(40_000).selectExpr("id % 1000 AS i", "id DIV 1000 AS j", "1.0D AS v")
    cells_ = full.selectExpr("'A' AS label", "*").unionByName(full.where("i < 40").selectExpr("'B' AS label", "*"))
    product = labelled_product(cells_)
    assert cells(product) == {(i, j): 40.0 for i in range(1000) for j in range(40)}
    assert shuffled_rows(product) == 40_000


def test_sparse_encoding_skips_nulls_and_zeros(spark):
    df = spark.createDataFrame([(1, [0.0, 2.5, None, -1.0]), (2, None), (3, [])],
                               "row_id bigint, vals array<double>")
    got = sorted((r["label"], r["i"], r["j"], r["v"]) for r in to_sparse(df, label="X").collect())
    assert got == [("X", 1, 1, 2.5), ("X", 1, 3, -1.0)]


def test_dense_gram_symmetric(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 0.0]), (1, [0.0, 3.0, None]), (2, None)],
                               "row_id bigint, vals array<double>")
    got = {(r["a"], r["b"]): r["v"] for r in dense_gram(df).collect()}
    assert got == {(0, 0): 1.0, (0, 1): 2.0, (1, 0): 2.0, (1, 1): 13.0}


def test_set_difference_rules(spark):
    rows = [("R", "0"), ("R", "1"), ("R", "2"), ("R", "2"), ("R", "3"), ("S", "3"), ("S", "4"),
            ("R", ""), ("R", " 17"), ("T", "17"), ("R", None), ("R", "5"), ("T", "5")]
    df = spark.createDataFrame(rows, "label string, element string")
    once = {r["element"] for r in set_difference(df).collect()}
    distinct = {r["element"] for r in set_difference(df, unique_only=False).collect()}
    assert once == {"0", "1", "", " 17", None}
    assert distinct == once | {"2"}
