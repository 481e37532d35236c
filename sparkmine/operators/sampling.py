"""Key-level sampling: every row of a sampled key is kept, or none.

Two samplers share one seeded key hash ``h`` (see ``sparkmine.functions.hashing``):

- hash sampling keeps keys with ``h < floor(fraction * 2^32)``; each row is decided alone, so
  it streams, needs no state and is nested across fractions;
- exact sampling takes exactly ``floor(fraction * distinct keys)`` keys, the smallest by
  ``(h, key)``. Instead of a global sort (which would send every key to one task) the keys are
  counted per hash bucket (the top bits of ``h``); whole buckets below the cut are taken and
  only the single boundary bucket is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.hashing import hash_threshold, in_hash_sample, key_hash


def sample_keys_hash(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42,
                     hash_col: str | None = "h") -> DataFrame:
    """Rows whose key falls in the seeded hash sample, optionally with the hash as a column."""
    sampled = df.where(in_hash_sample(key, fraction, seed))
    return sampled.withColumn(hash_col, key_hash(key, seed)) if hash_col else sampled


def ranked_keys(df: DataFrame, key: str, max_fraction: float, seed: int = 42,
                bucket_bits: int = 16) -> DataFrame:
    """Distinct keys with their hash ``h``, the number of distinct keys ``total`` and, for the
    keys that can fall within the first ``floor(max_fraction * total)``, their 1-based rank by
    ``(h, key)`` (NULL for the rest).

    A key's rank is the number of keys in lower hash buckets plus its rank inside its own
    bucket. Bucket counts (at most ``2^bucket_bits`` rows) are prefix-summed in one task and
    broadcast; only buckets below the cut are ranked, each in its own window partition of
    about ``total / 2^bucket_bits`` keys, so no task ever sorts all keys.
    """
    if not 0.0 <= max_fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    keys = (df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
            .withColumn("_h", key_hash("_key", seed))
            .withColumn("_b", F.shiftright("_h", 32 - bucket_bits)))
    everything = Window.partitionBy()
    buckets = (keys.groupBy("_b").agg(F.count("*").alias("_cnt"))
               .withColumn("_before", F.coalesce(F.sum("_cnt").over(
                   Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_total", F.sum("_cnt").over(everything)))
    k_max = F.floor(F.lit(float(max_fraction)) * F.col("_total"))
    info = F.broadcast(buckets.select("_b", "_before", "_total",
                                      (F.col("_before") < k_max).alias("_rank_it")))
    joined = keys.join(info, "_b")
    in_bucket = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_key"))
    to_rank = joined.where("_rank_it").withColumn("_rank", F.col("_before") + in_bucket)
    rest = joined.where(~F.col("_rank_it")).withColumn("_rank", F.lit(None).cast("bigint"))
    ranked = to_rank.unionByName(rest)
    return ranked.select(F.col("_key").alias(key), F.col("_h").alias("h"),
                         F.col("_total").alias("total"), F.col("_rank").cast("bigint").alias("rank"))


def exact_sample_keys(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42,
                      bucket_bits: int = 16) -> DataFrame:
    """The ``floor(fraction * distinct keys)`` keys with smallest ``(h, key)``: columns key, h."""
    ranked = ranked_keys(df, key, fraction, seed, bucket_bits)
    k = F.floor(F.lit(float(fraction)) * F.col("total"))
    return ranked.where(F.col("rank") <= k).select(key, "h")


def sample_keys_exact(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42,
                      hash_col: str | None = "h") -> DataFrame:
    """All rows of the exact-size key sample, optionally with the key hash as a column.

    The sample is every key up to the last sampled ``(h, key)``, one pair that all tasks compare
    their rows with, so the rows themselves are not shuffled."""
    chosen = exact_sample_keys(df, key, fraction, seed)
    last = chosen.agg(F.max(F.struct("h", key)).alias("_last"))
    h = hash_col or "_h"
    rows = df.withColumn(h, key_hash(key, seed)).crossJoin(F.broadcast(last))
    within = (F.col(h) < F.col("_last.h")) | ((F.col(h) == F.col("_last.h"))
                                              & (F.col(key) <= F.col(f"_last.{key}")))
    return rows.where(within).drop("_last", *([] if hash_col else [h]))


def sample_stats(sampled: DataFrame, key: str, value: str) -> DataFrame:
    """One row over a key sample: keys, n, mean, population stddev (NULL when n = 0)."""
    return sampled.agg(F.count_distinct(key).alias("keys"), F.count(value).alias("n"),
                       F.avg(value).alias("mean"), F.stddev_pop(value).alias("stddev"))


def sampled_stats_hash(df: DataFrame, key: str, value: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """n, mean and population stddev of ``value`` over the hash sample of keys."""
    return sample_stats(sample_keys_hash(df, key, fraction, seed, None), key, value).drop("keys")


def sampled_stats_exact(df: DataFrame, key: str, value: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """n, mean and population stddev of ``value`` over the exact-size sample of keys."""
    return sample_stats(sample_keys_exact(df, key, fraction, seed, None), key, value).drop("keys")


def compare_samplers(df: DataFrame, key: str, value: str, fractions: Sequence[float],
                     seed: int = 42) -> DataFrame:
    """Both samplers at every fraction: sampler, fraction, keys, n, mean, population stddev.

    The keys are ranked once, which gives each sample's size and bound. One more pass over the
    rows then adds up all samples, whatever their number."""
    bounds = [F.lit(hash_threshold(f)).cast("bigint") for f in fractions]
    ranked = ranked_keys(df, key, max(fractions), seed)
    limits = []
    for i, (f, bound) in enumerate(zip(fractions, bounds)):
        chosen = F.col("rank") <= F.floor(F.lit(float(f)) * F.col("total"))
        limits += [F.max(F.when(chosen, F.struct("h", F.col(key).alias("key")))).alias(f"_last{i}"),
                   F.count_if(chosen).alias(f"_exact{i}"), F.count_if(F.col("h") < bound).alias(f"_hash{i}")]
    rows = df.select(key_hash(key, seed).alias("_h"), F.col(key).alias("_key"), F.col(value).alias("_value"))
    rows = rows.crossJoin(F.broadcast(ranked.agg(*limits)))
    summaries, samples = [], []
    for i, (f, bound) in enumerate(zip(fractions, bounds)):
        within = F.struct(F.col("_h").alias("h"), F.col("_key").alias("key")) <= F.col(f"_last{i}")
        for name, drawn in (("exact", within), ("hash", F.col("_h") < bound)):
            kept, c = F.when(drawn, F.col("_value")), f"_{name}{i}"
            summaries += [F.max(c).alias(c), F.count(kept).alias(f"{c}_n"), F.avg(kept).alias(f"{c}_mean"),
                          F.stddev_pop(kept).alias(f"{c}_stddev")]
            samples.append(F.struct(
                F.lit(name).alias("sampler"), F.lit(float(f)).alias("fraction"),
                F.coalesce(c, F.lit(0).cast("bigint")).alias("keys"), F.col(f"{c}_n").alias("n"),
                F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_stddev").alias("stddev")))
    return rows.agg(*summaries).select(F.inline(F.array(*samples)))


def sampling_error(df: DataFrame, key: str, value: str, fractions: Sequence[float],
                   seeds: int = 100) -> DataFrame:
    """How far the mean of ``value`` in a hash sample of keys lies from the true mean.

    For each fraction, samples are drawn at the seeds 1 to ``seeds``. Columns: fraction, samples
    (seeds that draw a key), true_mean, mean_estimate (mean of the samples' means), rmse (of the
    samples' means around the true mean). Rows are first added up by key, so that drawing costs
    one hash for each key and seed, and rows are read once.
    """
    per_key = df.groupBy(key).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    truth = per_key.agg((F.sum("_sum") / F.nullif(F.sum("_n"), F.lit(0))).alias("_truth"))
    bounds = [F.lit(hash_threshold(f)).cast("bigint") for f in fractions]
    drawn = per_key.withColumn("_seed", F.explode(F.sequence(F.lit(1), F.lit(seeds))))
    drawn = drawn.select("_seed", "_sum", "_n", key_hash(key, F.col("_seed")).alias("_h"))
    drawn = drawn.where(F.col("_h") < F.lit(hash_threshold(max(fractions))).cast("bigint"))
    means = drawn.groupBy("_seed").agg(*[
        (F.sum(F.when(F.col("_h") < bound, F.col("_sum")))
         / F.nullif(F.sum(F.when(F.col("_h") < bound, F.col("_n"))), F.lit(0))).alias(f"_mean{i}")
        for i, bound in enumerate(bounds)])
    apart = means.withColumn("_truth", truth.scalar())
    summary = apart.agg(*[x for i in range(len(fractions)) for x in (
        F.count(f"_mean{i}").alias(f"_samples{i}"), F.avg(f"_mean{i}").alias(f"_estimate{i}"),
        F.sqrt(F.avg(F.pow(F.col(f"_mean{i}") - F.col("_truth"), 2))).alias(f"_rmse{i}"))])
    rows = F.array(*[F.struct(F.lit(float(f)).alias("fraction"), F.col(f"_samples{i}").alias("samples"),
                              F.col(f"_estimate{i}").alias("mean_estimate"),
                              F.col(f"_rmse{i}").alias("rmse")) for i, f in enumerate(fractions)])
    return summary.select(F.inline(rows)).select(
        "fraction", "samples", truth.scalar().alias("true_mean"), "mean_estimate", "rmse")
