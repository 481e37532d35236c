"""A review table in buckets, so that a merge reads and rewrites only what the updates touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.merge import MERGE_KEYS, upsert_latest
from sparkmine.plans.io import persist_result
from sparkmine.sources.reviews import REVIEW_COLUMNS

N_BUCKETS = 256


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*MERGE_KEYS), F.lit(n_buckets)).cast("int")


def _replace_buckets(reviews: DataFrame, path: str, n_buckets: int) -> None:
    placed = reviews.withColumn("bucket", _bucket(n_buckets)).hint("rebalance", F.col("bucket"))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def write_bucketed_reviews(reviews: DataFrame, path: str, n_buckets: int = N_BUCKETS) -> None:
    """Write the latest review of each product and reviewer, in buckets by a hash of both."""
    _replace_buckets(upsert_latest(reviews, reviews.limit(0)), path, n_buckets)


def merge_into_buckets(updates: DataFrame, path: str, n_buckets: int = N_BUCKETS) -> list[int]:
    """Merge ``updates`` into the table at ``path`` and return the buckets that were rewritten.

    The table then equals ``upsert_latest`` of all its reviews and the updates, and merging the
    same updates again changes nothing. ``n_buckets`` must be the number it was written with. The
    new buckets are complete in the shared checkpoint folder before they replace the old ones,
    and stay there, so a replacement that breaks off can be repeated from them.
    """
    spark = updates.sparkSession
    usable = updates.select(*REVIEW_COLUMNS).where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
    usable = persist_result(usable.withColumn("bucket", _bucket(n_buckets)), "review-updates")
    touched = sorted(r["bucket"] for r in usable.select("bucket").distinct().collect())
    if touched:
        held = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        _replace_buckets(persist_result(upsert_latest(held, usable), "merged-buckets"), path, n_buckets)
    return touched
