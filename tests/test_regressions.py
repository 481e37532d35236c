"""Regressions per group with a control, exact fits, and word tests per category."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators.association import grouped_ols
from sparkmine.plans import reviews, text


def fit(spark, groups, control="z"):
    rows = [(g, *map(float, r)) for g, part in groups.items() for r in zip(*part)]
    df = spark.createDataFrame(rows, "g string, x double, y double, z double").repartition(3)
    return {r["g"]: tuple(r)[1:] for r in grouped_ols(df, "g", "x", "y", control=control).collect()}


def test_controlled_slope_matches_least_squares(spark):
    draw = np.random.default_rng(1)
    x, z = 1.4e9 + draw.integers(0, 10**8, 40), draw.integers(0, 2, 40)
    y = np.clip(np.round(3 + (x - 1.45e9) / 4e7 + z + draw.normal(0, 1, 40)), 1, 5)
    n, beta, t, p = fit(spark, {"a": (x, y, z)})["a"]
    a, b, c = ((v - v.mean()) / v.std() for v in (x, y, z))
    coefficients, rest, *_ = np.linalg.lstsq(np.column_stack([a, c]), b, rcond=None)
    assert n == 40 and beta == pytest.approx(coefficients[0], abs=1e-9)
    assert t == pytest.approx(beta * math.sqrt(37 / (rest[0] / 40)), rel=1e-9) and 0 < p < 0.5


def test_exact_fits_and_missing_values(spark):
    x, z = [1, 2, 3, 4, 5, 7], [0, 1, 0, 0, 1, 1]
    got = fit(spark, {"up": (x, [3 * v for v in x], z), "down": (x, [0.1 - 0.3 * v for v in x], z), "by control": (x, z, z),
                      "collinear": (z, x, z), "constant": (6 * [0.1], x, z), "no ratings": (x, 6 * [5], z),
                      "few": (x[:3], [1, 2, 2], z[:3])})
    assert got["up"] == (6, pytest.approx(1), math.inf, 0.0)
    assert got["down"] == (6, pytest.approx(-1), -math.inf, 0.0)
    assert got["by control"] == (6, 0.0, None, None)
    for name in ("collinear", "constant", "no ratings", "few"):
        assert got[name][1:] == (None, None, None)


def test_exact_fits_without_control(spark):
    x = [0.1, 0.7, 0.3, 0.9, 1.1]
    got = fit(spark, {"up": (x, [v / 3 for v in x], x), "down": (x, [2 - v / 7 for v in x], x)}, control=None)
    assert got == {"up": (5, 1.0, math.inf, 0.0), "down": (5, -1.0, -math.inf, 0.0)}


def test_exact_fits_of_products_are_infinite(spark, sf001):
    fits = reviews.verified_rating_ols_by_item(spark, sf001).where("abs(beta) > 1 - 1e-9")
    assert fits.count() == fits.where("abs(t) = double('inf') and p = 0").count() > 0


def test_each_category_is_a_study_of_its_own(spark, sf001, scratch_dir):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("reviews", "item_categories")}
    everything = text.word_rating_tests_by_category(spark, sf001)
    category = everything.groupBy("category").agg(F.max("n").alias("n")).orderBy("n").first()["category"]
    items = tables["item_categories"].where(F.col("category") == category).select("asin").distinct()
    tables["reviews"].join(items, "asin", "left_semi").write.parquet(f"{scratch_dir}/reviews.parquet")
    want = {r["word"]: tuple(r)[1:] for r in text.word_rating_tests(spark, scratch_dir).collect()}
    got = {r["word"]: tuple(r)[2:] for r in everything.where(F.col("category") == category).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for word, values in want.items():
        assert got[word] == pytest.approx(values, rel=1e-6, abs=1e-9)
