"""Each job against its DuckDB statement over the sf0.01 tables."""

import pytest

from sparkmine.plans import recommend, text, transactions


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = transactions.approx_distinct_txn_users(spark, sf001).first()["approx_keys"]
    exact = transactions.distinct_txn_users(spark, sf001).first()["keys"]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_top_words_within_bound(spark, sf001):
    exact = {r["word"]: r["count"] for r in text.review_token_counts(spark, sf001).collect()}
    total = sum(exact.values())
    cut = sorted(exact.values(), reverse=True)[min(999, len(exact) - 1)]
    got = {r["word"]: r["est_count"] for r in text.approx_top_review_words(spark, sf001).collect()}
    slack = 0.0001 * total
    assert len(got) <= 1000
    assert all(w in got for w, c in exact.items() if c >= cut + slack)
    assert all(exact[w] >= cut - slack and abs(c - exact[w]) <= slack for w, c in got.items())


def test_kcore_meets_thresholds(spark, sf001):
    rows = recommend.utility_kcore(spark, sf001)
    assert rows.groupBy("item").count().where("count < 25").count() == 0
    assert rows.groupBy("user").count().where("count < 5").count() == 0


def test_word_rating_lists(spark, sf001):
    lists = text.word_rating_association(spark, sf001).collect()
    assert 0 < len(lists) <= 80
    for r in lists:
        assert (r["beta"] > 0) == (r["direction"] == "positive")
