"""Relational building blocks: required fields, key filters, support thresholds, latest record
per key, mean centring, set difference and iterated support filtering (k-core)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.joins import join_group_values

#: Rounds of `kcore` whose findings stay in files of their own before they are put together.
KCORE_PARTS = 10


def require_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null, projected to exactly those columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.select(*cols).where(cond)


def filter_keys(df: DataFrame, key: str, keys: DataFrame | Sequence) -> DataFrame:
    """Rows whose key equals one of ``keys`` exactly. A DataFrame of keys gives a semi join,
    so a key listed twice never doubles rows and NULL never matches."""
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
        return df.join(wanted, key, "left_semi")
    return df.where(F.col(key).isin(list(keys)))


def filter_min_support(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """All rows of the groups of ``key`` with at least ``min_count`` rows.

    Counts come from a partially aggregated group-by (a hot key costs one row per map task),
    and the rows of a hot key are spread over several tasks when the counts are joined to them.
    """
    supported = df.groupBy(key).count().where(F.col("count") >= min_count).select(key)
    return join_group_values(df, supported, [key]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, compared left to right.

    Rows are shuffled once by key and ranked. Rows tied on ``order`` resolve by the remaining
    columns, greatest first, so the result doesn't depend on the order of arrival.
    """
    keys, order = list(keys), list(order)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    rest = [c for c in cols if c not in order]
    latest_first = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order + rest])
    ranked = df.select(*keys, *cols).withColumn("_place", F.row_number().over(latest_first))
    return ranked.where(F.col("_place") == 1).drop("_place")


def mean_center(df: DataFrame, value: str, by: Sequence[str], out: str = "centered") -> DataFrame:
    """Add ``value - mean(value)`` within each group of ``by``."""
    by = list(by)
    means = df.groupBy(*by).agg(F.avg(value).alias("_mean"))
    joined = join_group_values(df, means, by)
    return joined.withColumn(out, F.col(value) - F.col("_mean")).drop("_mean")


def set_difference(members: DataFrame, label: str = "label", element: str = "element",
                   minuend: str = "R", unique_only: bool = True) -> DataFrame:
    """Elements of set ``minuend`` that occur in no other set.

    With ``unique_only`` an element must also occur exactly once in the minuend. One
    aggregation counts each element's rows inside and outside the minuend, so the job is a
    single partially aggregated shuffle instead of a join. NULL is a value equal to NULL.
    """
    in_r = F.when(F.col(label) == minuend, 1).otherwise(0)
    counts = members.groupBy(element).agg(F.sum(in_r).alias("_r"),
                                          F.sum(F.lit(1) - in_r).alias("_other"))
    keep = (F.col("_r") == 1) if unique_only else (F.col("_r") >= 1)
    return counts.where(keep & (F.col("_other") == 0)).select(element)


def support_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(name))


def kcore(df: DataFrame, item: str, user: str, min_item: int, min_user: int) -> DataFrame:
    """Largest subset of rows where every item has ``min_item`` rows and every user
    ``min_user`` rows, found by removing failing items and users until nothing changes.

    All rows are counted once. Each later round takes the rows that the last one removed off the
    counts of their items and users, and looks for failing keys among those only. What a round
    finds is checkpointed to the shared checkpoint folder. Rows with a null key are dropped.
    """
    from sparkmine.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    rows = df.where(F.col(item).isNotNull() & F.col(user).isNotNull()).checkpoint()
    least = {item: min_item, user: min_user}
    counts = {k: support_counts(rows, k, "_n").checkpoint() for k in least}
    failing = {k: counts[k].where(F.col("_n") < n).select(k).checkpoint() for k, n in least.items()}
    gone = {k: failing[k].limit(0) for k in least}
    removed = rows.select(item, user).limit(0)
    for number in itertools.count(1):
        if all(keys.isEmpty() for keys in failing.values()):
            break
        by_item = rows.join(failing[item], item, "left_semi").join(gone[user], user, "left_anti")
        by_user = rows.join(failing[user], user, "left_semi").join(gone[item].union(failing[item]), item, "left_anti")
        lost = by_item.unionByName(by_user).select(item, user).checkpoint()
        removed = removed.unionByName(lost)
        gone = {k: gone[k].union(failing[k]) for k in least}
        if number % KCORE_PARTS == 0:
            removed, gone = removed.checkpoint(), {k: keys.checkpoint() for k, keys in gone.items()}
        for k, n in least.items():
            less = support_counts(removed.join(lost.select(k), k, "left_semi"), k, "_less")
            now = counts[k].join(less, k).where(F.col("_n") - F.col("_less") < n)
            failing[k] = now.join(gone[k], k, "left_anti").select(k).checkpoint()
    return rows.join(gone[item], item, "left_anti").join(gone[user], user, "left_anti").select(*df.columns)
