"""Jobs over small invented tables whose results are worked out by hand."""

import hashlib
import math

import pytest

from sparkmine.plans import reviews, transactions

REVIEWS = "asin string, reviewerID string, overall double, verified boolean, unixReviewTime bigint, reviewText string"


@pytest.fixture()
def tables(spark, scratch_dir):
    """Writes tables to a new folder and returns the folder."""
    def write(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


@pytest.fixture()
def shop(tables):
    rows = [("A", "u1", 5.0, True, 10, "good"), ("A", "u1", 5.0, True, 10, "good"), ("A", "u2", 2.0, False, 20, None),
            ("B", "u1", 3.0, None, 30, ""), ("B", "u3", None, True, 40, "fine"), (None, "u2", 1.0, True, 50, "bad"),
            ("a", None, 4.0, False, 60, "ok"), ("", "u4", 4.0, False, None, "blank code")]
    return tables(reviews=(rows, REVIEWS), target_items=([("demo", "A"), ("demo", "A"), ("demo", None), ("wide", "B")], "list_name string, asin string"))


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_required_fields(spark, shop):
    assert values(reviews.require_cf_fields(spark, shop)) == [("A", "u1", 5.0, 10), ("A", "u1", 5.0, 10), ("A", "u2", 2.0, 20), ("B", "u1", 3.0, 30)]
    assert values(reviews.require_text_fields(spark, shop)) == [
        (1.0, "bad", True), (4.0, "blank code", False), (4.0, "ok", False), (5.0, "good", True), (5.0, "good", True)]


def test_target_reviews_match_case_and_do_not_double(spark, shop):
    assert [r[:3] for r in values(reviews.filter_target_reviews(spark, shop))] == [("A", "u1", 5.0), ("A", "u1", 5.0), ("A", "u2", 2.0)]


def test_rating_statistics(spark, shop):
    scores = {r[:2]: r[4] for r in values(reviews.rating_zscores(spark, shop))}
    half = math.sqrt(0.5)
    assert scores == {("A", "u1"): pytest.approx(half), ("A", "u2"): pytest.approx(-2 * half), ("B", "u1"): None, ("a", None): None, ("", "u4"): None}
    by_flag = {r[0]: r[1:] for r in values(reviews.verified_rating_stats(spark, shop))}
    assert by_flag == {True: (3, pytest.approx(11 / 3), pytest.approx(math.sqrt(32) / 3)), False: (3, pytest.approx(10 / 3), pytest.approx(math.sqrt(8) / 3)), None: (1, 3.0, 0.0)}
    by_item = {r[0]: r[1:] for r in values(reviews.item_rating_stats(spark, shop))}
    assert by_item == {"A": (3, 4.0, pytest.approx(math.sqrt(2)), 2), "B": (1, 3.0, 0.0, 1), "a": (1, 4.0, 0.0, 0), "": (1, 4.0, 0.0, 1)}


def test_reviewer_activity(spark, shop):
    assert values(reviews.reviewer_activity_stats(spark, shop)) == [
        ("u1", 3, 2, pytest.approx(13 / 3), 10, 30), ("u2", 2, 1, 1.5, 20, 50), ("u3", 1, 1, None, 40, 40), ("u4", 1, 1, 4.0, None, None)]


def test_sampled_reviewers_bring_all_their_reviews(spark, tables):
    drawn = [k for k in (f"u{i}" for i in range(400)) if int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) < 0.02 * 2**32]
    folder = tables(reviews=([("A", f"u{i % 400}", float(1 + i // 400), True, 1, "x") for i in range(800)], REVIEWS))
    assert drawn and values(reviews.sampled_review_stats(spark, folder)) == [(len(drawn), 2 * len(drawn), 1.5, 0.5)]


def test_top_users_break_ties_by_key(spark, tables):
    lines = ["1,d,u2,1", "2,d,u1,2", "3,d,u3,3", "4,d,u3,-1", "5,d,u3,x"]
    folder = tables(txn_lines=([(i, "f", x) for i, x in enumerate(lines)], "line_id bigint, source_file string, line string"))
    assert values(transactions.top_txn_users(spark, folder)) == [(1, "u3", 2, 2.0), (2, "u1", 1, 2.0), (3, "u2", 1, 1.0)]
    assert values(transactions.top_txn_users(spark, folder, k=1)) == [(1, "u3", 2, 2.0)]


def test_sampler_comparison_draws_whole_users(spark, tables):
    """Of 400 users with two lines each, the exact sampler draws 8 and 2, the others by their hash."""
    code = {f"u{i}": int(hashlib.md5(f"42:u{i}".encode()).hexdigest()[:8], 16) for i in range(400)}
    folder = tables(txn_lines=([(i, "f", f"{i},d,u{i % 400},{1 + 2 * (i // 400)}") for i in range(800)], "line_id bigint, source_file string, line string"))
    got = {r[:2]: r[2:] for r in values(transactions.sampler_comparison(spark, folder))}
    want = {("exact", 0.02): 8, ("exact", 0.005): 2} | {("hash", f): sum(h < math.floor(f * 2**32) for h in code.values()) for f in (0.02, 0.005)}
    assert got == {k: (n, 2 * n, 2.0 if n else None, 1.0 if n else None) for k, n in want.items()}
