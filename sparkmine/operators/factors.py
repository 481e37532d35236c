"""Taste factors: short vectors for users and items whose dot products estimate ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.plans.io import persist_result
from sparkmine.session import checkpoint_root

#: Groups in which keys are numbered, each in one task.
NUMBER_GROUPS = 4096


def numbered_keys(df: DataFrame, key: str) -> DataFrame:
    """``key, number``: a different 32-bit whole number for each distinct key.

    Keys are numbered inside hash groups, so neither the driver nor a single task sees them all."""
    group = F.pmod(F.xxhash64(key), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    keys = df.select(key).distinct().withColumn("_group", group)
    return keys.select(key, (place * NUMBER_GROUPS + F.col("_group")).cast("int").alias("number"))


def taste_factors(ratings: DataFrame, rank: int = 10, penalty: float = 0.1, rounds: int = 40,
                  seed: int = 1) -> DataFrame:
    """``side, id, factors``: a vector for each user and each item of ``ratings(item, user, rating)``.

    Alternating least squares makes the squared errors of all ratings small, plus ``penalty``
    times both vectors' squares, counted once for each rating. No ratings give no rows."""
    checkpoint_root(ratings.sparkSession)
    keys = {side: persist_result(numbered_keys(ratings, side), f"numbered-{side}s") for side in ("user", "item")}
    coded = ratings
    for side, numbers in keys.items():
        coded = coded.join(numbers.withColumnRenamed("number", f"_{side}"), side)
    coded = persist_result(coded.select("_user", "_item", F.col("rating").cast("float").alias("rating")), "coded-ratings")
    empty = ratings.sparkSession.createDataFrame([], "side string, id string, factors array<double>")
    if coded.isEmpty():
        return empty
    als = ALS(rank=rank, maxIter=rounds, regParam=penalty, userCol="_user", itemCol="_item", ratingCol="rating", seed=seed)
    model = als.fit(coded)
    sides = [vectors.join(keys[side], F.col("id") == F.col("number")).select(
        F.lit(side).alias("side"), F.col(side).alias("id"), F.col("features").cast("array<double>").alias("factors"))
        for side, vectors in (("user", model.userFactors), ("item", model.itemFactors))]
    return persist_result(sides[0].unionByName(sides[1]), "taste-factors")
