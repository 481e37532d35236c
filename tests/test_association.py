import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from sparkmine.functions.stats import t_tail_one_sided
from sparkmine.operators import text as tx
from sparkmine.operators.association import grouped_ols, top_associations, word_rating_tests

# Invented reviews: (overall, text, verified).
REVIEWS = [(5.0, "good good fit", True), (4.0, "good fit", True), (5.0, "good !", False),
           (1.0, "bad fit", False), (2.0, "bad bad !", True), (3.0, "fit", True),
           (1.0, "bad", False), (4.0, "good bad fit", True)]

EXPECTED = {  # word: beta, t, p, beta_controlled, t_controlled, p_controlled
    "good": (0.845071, 3.871644, 0.004125, 0.795877, 3.501961, 0.008624),
    "bad": (-0.794292, -3.202465, 0.009271, -0.740500, -2.867186, 0.017555),
    "fit": (0.119094, 0.293811, 0.389400, -0.072200, -0.176525, 0.433404),
    "!": (0.140952, 0.348743, 0.369597, 0.205022, 0.512708, 0.314997),
}


def fit(spark, rows, n_tests=1000):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "rid long, overall double, reviewText string, verified boolean")
    tok = tx.tokenize_reviews(df)
    vocab = tx.top_vocabulary(tx.word_count(tok), 1000)
    freq = tx.relative_frequency(tok, vocab, keep=("overall", "verified")).select(
        "word", F.col("rel_freq").alias("x"), F.col("overall").alias("y"),
        F.col("verified").cast("double").alias("z"))
    obs = tok.select(F.col("overall").alias("y"), F.col("verified").cast("double").alias("z"))
    return {r["word"]: r for r in word_rating_tests(obs, freq, n_tests).collect()}


def test_fixture_coefficients(spark):
    got = fit(spark, REVIEWS)
    for word, want in EXPECTED.items():
        r = got[word]
        vals = (r["beta"], r["t"], r["p"], r["beta_controlled"], r["t_controlled"],
                r["p_controlled"])
        for g, w in zip(vals, want):
            assert g == pytest.approx(w, abs=2e-6)
        assert r["p_corrected"] == pytest.approx(1000 * r["p"])
        assert r["n"] == 8


def test_matches_dense_numpy(spark):
    got = fit(spark, REVIEWS)
    tokens = [t.split() for _, t, _ in REVIEWS]
    y = np.array([r[0] for r in REVIEWS])
    z = np.array([1.0 if r[2] else 0.0 for r in REVIEWS])
    for word in ("good", "bad", "fit", "!"):
        x = np.array([t.count(word) / len(set(t)) for t in tokens])
        r = np.corrcoef(x, y)[0, 1]
        assert got[word]["beta"] == pytest.approx(r, abs=1e-12)
        zs = [(v - v.mean()) / v.std() for v in (x, y, z)]
        coef, *_ = np.linalg.lstsq(np.column_stack([zs[0], zs[2]]), zs[1], rcond=None)
        assert got[word]["beta_controlled"] == pytest.approx(coef[0], abs=1e-12)


def test_constant_control_gives_null_controlled_model(spark):
    got = fit(spark, [(o, t, True) for o, t, _ in REVIEWS])
    assert got["good"]["beta_controlled"] is None and got["good"]["p_controlled"] is None
    assert got["good"]["beta"] == pytest.approx(EXPECTED["good"][0], abs=2e-6)


def test_known_t_tails(spark):
    rows = [(1.0, 1.0, 0.25), (2.0, 2.0, 0.0917517095), (0.0, 5.0, 0.5),
            (2.228138852, 10.0, 0.025), (-2.0, 2.0, 0.0917517095)]
    df = spark.createDataFrame(rows, "t double, dof double, want double")
    for r in df.select(t_tail_one_sided(F.col("t"), F.col("dof")).alias("p"), "want").collect():
        assert r["p"] == pytest.approx(r["want"], abs=1e-9)


def test_top_associations_lists(spark):
    tests = spark.createDataFrame(
        [("a", 0.5, 0.1, -0.2, 0.2), ("b", -0.7, 0.01, 0.3, 0.05), ("c", 0.0, 0.5, None, None),
         ("d", 0.5, 0.05, 0.3, 0.01)],
        "word string, beta double, p_corrected double, beta_controlled double, "
        "p_corrected_controlled double")
    rows = [(r["model"], r["direction"], r["rank"], r["word"])
            for r in top_associations(tests, 20).collect()]
    assert sorted(rows) == sorted([
        ("without_control", "positive", 1, "d"), ("without_control", "positive", 2, "a"),
        ("without_control", "negative", 1, "b"), ("with_control", "positive", 1, "d"),
        ("with_control", "positive", 2, "b"), ("with_control", "negative", 1, "a")])


def test_grouped_ols_perfect_and_constant(spark):
    rows = [("p", 1.0, 5.0), ("p", 0.0, 1.0), ("p", 1.0, 5.0), ("q", 1.0, 3.0), ("q", 1.0, 4.0),
            ("q", 1.0, 2.0), ("r", 1.0, 4.0), ("r", 0.0, 2.0), ("r", 1.0, 3.0), ("r", 0.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in grouped_ols(df, "g", "x", "y").collect()}
    assert got["p"]["beta"] == pytest.approx(1.0) and got["p"]["p"] == 0.0
    assert math.isinf(got["p"]["t"])
    assert got["q"]["beta"] is None and got["q"]["t"] is None
    xr, yr = np.array([1, 0, 1, 0.0]), np.array([4, 2, 3, 3.0])
    assert got["r"]["beta"] == pytest.approx(np.corrcoef(xr, yr)[0, 1])
