"""Moment statistics and standardisation with population semantics.

Standard deviations divide by n (``stddev_pop``). Spark's partial aggregation keeps a fixed
-size buffer (count, mean, M2) per group and merges buffers after the shuffle, so a hot group
never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.joins import join_group_values


def moment_columns(value: Column | str) -> list[Column]:
    """Aggregate expressions n, total, sum_sq, mean, stddev over non-null values."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.sum(v * v).alias("sum_sq"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stddev"),
    ]


def moment_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, sum, sum of squares, mean and population standard deviation of ``value``.

    Without ``by`` this is one row; with no rows n is 0 and the other columns are NULL.
    """
    return df.groupBy(*by).agg(*moment_columns(value))


def zscore(df: DataFrame, value: str, by: Sequence[str], out: str = "z") -> DataFrame:
    """Add ``(value - group mean) / group population stddev``; NULL when the stddev is 0.

    Group statistics are aggregated with a map-side step and joined back so that the rows of a
    hot group are spread over several tasks.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"))
    joined = join_group_values(df, stats, by) if by else df.join(stats)
    z = F.when(F.col("_sd") > 0, (F.col(value) - F.col("_mean")) / F.col("_sd"))
    return joined.withColumn(out, z).drop("_mean", "_sd")
