"""Models learned from ratings and reviews, against numpy."""

import numpy as np
import pytest

from sparkmine.operators.factors import taste_factors
from sparkmine.operators.rating_model import fit_word_weights, predict_from_words
from sparkmine.plans import recommend, text


def _least_loss(rows, rank=10, penalty=0.1, rounds=300):
    """Alternating least squares in numpy, the best of three starts."""
    users, items = (sorted({r[k] for r in rows}) for k in (1, 0))
    u, i, y = np.array([users.index(r[1]) for r in rows]), np.array([items.index(r[0]) for r in rows]), np.array([r[2] for r in rows])
    losses = []
    for seed in range(3):
        draw = np.random.default_rng(seed)
        p, q = draw.normal(size=(len(users), rank)) / 2, draw.normal(size=(len(items), rank)) / 2
        for _ in range(rounds):
            for x, other, own, its in ((p, q, u, i), (q, p, i, u)):
                left, right = np.zeros((len(x), rank, rank)), np.zeros((len(x), rank))
                np.add.at(left, own, other[its][:, :, None] * other[its][:, None, :] + penalty * np.eye(rank))
                np.add.at(right, own, other[its] * y[:, None])
                x[:] = np.linalg.solve(left, right[:, :, None])[:, :, 0]
        losses.append(_loss(rows, dict(zip(users, p)), dict(zip(items, q)), penalty))
    return min(losses)


def _loss(rows, users, items, penalty=0.1):
    return sum((r - users[u] @ items[i]) ** 2 + penalty * (users[u] @ users[u] + items[i] @ items[i]) for i, u, r in rows)


def test_taste_factors_come_near_the_least_loss(spark, sf001):
    rows = [tuple(r) for r in recommend.cf_utility_matrix(spark, sf001).collect()]
    found = recommend.learn_taste_factors(spark, sf001).collect()
    users, items = ({r["id"]: np.array(r["factors"]) for r in found if r["side"] == side} for side in ("user", "item"))
    assert users.keys() == {r[1] for r in rows} and items.keys() == {r[0] for r in rows}
    assert all(len(v) == 10 and np.isfinite(v).all() for v in [*users.values(), *items.values()])
    assert _loss(rows, users, items) <= 1.01 * _least_loss(rows)


def test_no_ratings_have_no_factors(spark):
    assert taste_factors(spark.createDataFrame([], "item string, user string, rating double")).count() == 0


def test_without_reviews_nothing_is_predicted(spark):
    rows = spark.createDataFrame([(["a"], 1, 3.0)], "tokens array<string>, n_distinct long, y double")
    assert fit_word_weights(rows.limit(0), ["a"]) is None
    assert predict_from_words(rows, None).first()["predicted"] is None
