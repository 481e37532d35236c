"""Sparse matrices as coordinate tables ``(i, j, v)``: encoding dense rows, products and Gram
matrices. Absent entries are zero and repeated coordinates add."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.joins import SHARED_ROWS, join_in_place, task_count


def to_sparse(df: DataFrame, row_id: str = "row_id", values: str = "vals",
              label: str = "X") -> DataFrame:
    """Non-null, non-zero elements of dense array rows as ``label, i, j, v`` (narrow)."""
    entries = df.select(F.col(row_id).alias("i"), F.posexplode(values).alias("j", "v"))
    return entries.where(F.col("v").isNotNull() & (F.col("v") != 0.0)).select(
        F.lit(label).alias("label"), F.col("i").cast("bigint").alias("i"),
        F.col("j").cast("bigint").alias("j"), F.col("v").cast("double").alias("v"))


def matmul(a: DataFrame, b: DataFrame, by_row: bool = False) -> DataFrame:
    """Product of two coordinate matrices ``(i, j, v)``: one row per output cell with at least
    one shared inner index, ``i, j, v``.

    Zero entries are dropped before the join. Repeated coordinates need no pre-aggregation:
    the product is bilinear, so summing products of raw entries gives the same cells. The
    join on the inner index is skew-split by adaptive execution when an index is hot. With
    ``by_row``, for a small ``b``, each output row is summed in one task instead, and only entries
    of ``a`` are shuffled.
    """
    left = a.where(F.col("v") != 0.0).select("i", F.col("j").alias("_m"), F.col("v").alias("_a"))
    right = b.where(F.col("v") != 0.0).select(F.col("i").alias("_m"), F.col("j").alias("_j"),
                                               F.col("v").alias("_b"))
    parts = join_in_place(left, right, "_m", "i", "_j") if by_row else [left.join(right, "_m")]
    return reduce(DataFrame.unionByName, [
        part.groupBy("i", F.col("_j").alias("j")).agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
        for part in parts])


def block_matmul(a: DataFrame, b: DataFrame, row_blocks: int, column_blocks: int) -> DataFrame:
    """The cells of ``matmul(a, b)``, computed in blocks of output rows and columns.

    Entries travel, products don't: each entry of ``a`` goes to all blocks of its output row, each
    entry of ``b`` to all blocks of its output column, and every term of a cell meets in one task,
    which adds them up. An inner index shared by x entries of ``a`` and y of ``b`` so costs
    ``x * column_blocks + y * row_blocks`` shuffled rows instead of up to ``x * y``.
    """
    def copies(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(index: str, n: int):
        return F.pmod(F.xxhash64(index), F.lit(n)).cast("int")

    left = a.where((F.col("v") != 0.0) & F.col("j").isNotNull()).select(
        block("i", row_blocks).alias("_p"), copies(column_blocks).alias("_q"),
        F.col("j").alias("_m"), F.lit(True).alias("_left"), F.col("i").alias("_x"), "v")
    right = b.where((F.col("v") != 0.0) & F.col("i").isNotNull()).select(
        copies(row_blocks).alias("_p"), block("j", column_blocks).alias("_q"),
        F.col("i").alias("_m"), F.lit(False).alias("_left"), F.col("j").alias("_x"), "v")

    # Every later grouping contains the block, so this is the only shuffle.
    dealt = left.unionByName(right).repartition(row_blocks * column_blocks, "_p", "_q")
    entries = dealt.groupBy("_p", "_q", "_m", "_left", "_x").agg(F.sum("v").alias("v"))
    entry = F.struct("_x", "v")
    met = entries.groupBy("_p", "_q", "_m").agg(
        F.collect_list(F.when(F.col("_left"), entry)).alias("_a"),
        F.collect_list(F.when(~F.col("_left"), entry)).alias("_b"))
    products = met.select("_p", "_q", F.explode("_a").alias("_a"), "_b").select(
        "_p", "_q", "_a", F.explode("_b").alias("_b"))
    cells = products.groupBy("_p", "_q", F.col("_a._x").alias("i"), F.col("_b._x").alias("j")).agg(
        F.sum(F.col("_a.v") * F.col("_b.v")).alias("v"))
    return cells.select("i", "j", "v")


def product_blocks(a: DataFrame, b: DataFrame, tasks: int,
                   list_rows: int = 100_000) -> tuple[int, int] | None:
    """Row and column blocks with which ``block_matmul`` moves fewer rows than ``matmul``, or None.

    One pass counts the entries of each inner index. There are at least ``tasks`` blocks, cut so
    that the fewest copies travel, and more if an inner index would otherwise bring over
    ``list_rows`` entries of one side to a block.
    """
    def counts(side: DataFrame, index: str, name: str) -> DataFrame:
        return side.where(F.col("v") != 0.0).groupBy(F.col(index).alias("_m")).agg(
            F.count("*").cast("double").alias(name))

    sizes = counts(a, "j", "_a").join(counts(b, "i", "_b"), "_m").agg(
        F.sum("_a").alias("a"), F.sum("_b").alias("b"), F.max("_a").alias("most_a"),
        F.max("_b").alias("most_b"), F.sum(F.col("_a") * F.col("_b")).alias("products")).first()
    if not sizes["products"]:
        return None
    tasks = max(tasks, task_count(a, sizes["products"]))
    rows = min(tasks, max(1, round(math.sqrt(tasks * sizes["a"] / sizes["b"]))))
    rows = max(rows, math.ceil(sizes["most_a"] / list_rows))
    columns = max(math.ceil(tasks / rows), math.ceil(sizes["most_b"] / list_rows))
    moved = sizes["a"] * columns + sizes["b"] * rows
    return (rows, columns) if moved < sizes["products"] else None


def labelled_product(cells: DataFrame, left: str = "A", right: str = "B") -> DataFrame:
    """``left x right`` from one table of labelled coordinate entries. If `right` is large, in blocks
    where heavy inner indexes make that the smaller shuffle."""
    a, b = cells.where(F.col("label") == left), cells.where(F.col("label") == right)
    small = b.where(F.col("v") != 0.0).count() <= SHARED_ROWS
    blocks = None if small else product_blocks(a, b, task_count(cells, 0))
    return matmul(a, b, by_row=small) if blocks is None else block_matmul(a, b, *blocks)


def dense_gram(df: DataFrame, values: str = "vals") -> DataFrame:
    """Gram matrix (transpose times itself) of dense array rows as cells ``a, b, v``.

    Pairs of non-zero elements are formed inside each row, so no join shuffles the rows; the
    only shuffle carries partial sums per column pair, at most (columns^2) rows per task.
    """
    nz = F.filter(F.transform(values, lambda x, i: F.struct(i.alias("j"), x.alias("v"))),
                  lambda e: e["v"].isNotNull() & (e["v"] != 0.0))
    pairs = F.flatten(F.transform(nz, lambda x: F.transform(
        nz, lambda y: F.struct(x["j"].alias("a"), y["j"].alias("b"),
                               (x["v"] * y["v"]).alias("p")))))
    cells = df.where(F.col(values).isNotNull()).select(F.inline(pairs))
    return cells.groupBy("a", "b").agg(F.sum("p").alias("v")).select(
        F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b"), "v")
