import re

import pytest

from pyspark.sql import functions as F

from sparkmine.operators import joins
from sparkmine.operators import recommend as cf
from sparkmine.operators.relational import kcore

# Invented ratings: item -> {user: rating}, all at time 2.
MATRIX = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "A": {"u1": 5, "u2": 4, "u3": 2, "u4": 5},
    "B": {"u1": 4, "u3": 2, "u4": 3, "u5": 3},
    "C": {"u1": 1, "u3": 5, "u4": 3},
    "D": {"u1": 5, "u5": 1},
    "E": {"u6": 4},
}
from sparkmine.plans.io import persist_result


def reviews(spark, extra=()):
    rows = [(item, user, float(r), 2) for item, users in MATRIX.items()
            for user, r in users.items()]
    rows += [("T", "u1", 1.0, 1)] + list(extra)  # an older rating that must be discarded
    return spark.createDataFrame(rows, "asin string, reviewerID string, overall double, "
                                       "unixReviewTime bigint")


def targets(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "target string")


def test_fixture_predictions(spark):
    out = cf.item_cf(reviews(spark), targets(spark, ["T"]), min_reviewers=2, min_products=1)
    rows = [(r["item"], r["user"], r["rating"], r["is_predicted"]) for r in out.collect()]
    assert rows == [("T", "u1", 5.0, False), ("T", "u2", 3.0, False), ("T", "u3", 1.0, False),
                    ("T", "u4", 3.973, True)]


def test_fixture_similarities(spark):
    um = cf.utility_matrix(reviews(spark), 2, 1)
    assert um.where("item = 'E'").count() == 0
    sims = {r["neighbor"]: (r["sim"], r["n_common"]) for r in cf.item_similarity(
        cf.centered_ratings(um), targets(spark, ["T"])).collect()}
    assert set(sims) == {"A", "B"}
    assert sims["A"][0] == pytest.approx(0.948683, abs=1e-6) and sims["A"][1] == 3
    assert sims["B"][0] == pytest.approx(1.0) and sims["B"][1] == 2


def test_targets_are_case_sensitive_and_unknown_ignored(spark):
    out = cf.item_cf(reviews(spark), targets(spark, ["t", "ZZZ"]), min_reviewers=2,
                     min_products=1)
    assert out.count() == 0


def test_latest_tie_takes_higher_rating(spark):
    extra = [("T", "u9", 2.0, 7), ("T", "u9", 4.0, 7), ("T", "u9", 5.0, 3)]
    latest = cf.latest_ratings(reviews(spark, extra)).where("reviewerID = 'u9'").first()
    assert (latest["overall"], latest["unixReviewTime"]) == (4.0, 7)


def test_truncation_not_rounding(spark):
    df = spark.createDataFrame([(3.9736666,), (3.9999999999,), (2.0,)], "p double")
    got = [r[0] for r in df.select(cf.truncate_rating(F.col("p"))).collect()]
    assert got == [3.973, 4.0, 2.0]


def test_all_items_agree_with_single_target(spark):
    all_items = cf.item_cf_all(reviews(spark), 2, 1)
    one = cf.item_cf(reviews(spark), targets(spark, ["T"]), 2, 1)
    got = {(r["item"], r["user"], r["rating"]) for r in all_items.where("item = 'T'").collect()}
    assert got == {(r["item"], r["user"], r["rating"]) for r in one.collect()}


def test_kcore_brute_force(spark):
    rows = [(f"i{i}", f"u{u}", 1.0) for i in range(6) for u in range(6) if (i + u) % 3 != 0]
    rows += [("lonely", "u0", 1.0), ("i0", "solo", 1.0)]
    df = spark.createDataFrame(rows, "item string, user string, rating double")
    got = {(r["item"], r["user"]) for r in kcore(df, "item", "user", 3, 3).collect()}
    cur = {(i, u) for i, u, _ in rows}
    while True:
        items = {i for i, _ in cur if sum(1 for j, _ in cur if j == i) >= 3}
        users = {u for _, u in cur if sum(1 for _, v in cur if v == u) >= 3}
        nxt = {(i, u) for i, u in cur if i in items and u in users}
        if nxt == cur:
            break
        cur = nxt
    assert got == cur


def test_salted_self_join_equals_plain_join(spark):
    from sparkmine.operators.joins import salted_self_join

    rows = [(f"u{u}", f"i{i}", float(i)) for u in range(4) for i in range(40 if u == 0 else 5)]
    df = spark.createDataFrame(rows, "user string, item string, r double")
    left = df.select("user", df["item"].alias("a"), df["r"].alias("ra")).where("a < 'i3'")
    right = df.select("user", df["item"].alias("b"), df["r"].alias("rb"))
    plain = sorted(tuple(r) for r in left.join(right, "user").collect())
    for block in (1, 3, 7, 1000):
        salted = salted_self_join(left, right, "user", "a", "b", block_rows=block)
        assert sorted(tuple(r) for r in salted.select(*left.columns, "b", "rb").collect()) == plain


def test_hot_user_blocks_keep_similarities(spark):
    base = cf.centered_ratings(cf.utility_matrix(reviews(spark), 2, 1))
    t = targets(spark, ["T"])
    plain = sorted(tuple(r) for r in cf.similarity_from_pairs(cf.co_rated_pairs(base, t)).collect())
    split = sorted(tuple(r) for r in cf.similarity_from_pairs(
        cf.co_rated_pairs(base, t, block_rows=1)).collect())
    assert [p[:2] + (p[3],) for p in plain] == [s[:2] + (s[3],) for s in split]
    assert all(abs(p[2] - s[2]) < 1e-12 for p, s in zip(plain, split))


def test_hold_out_takes_the_latest_rating_and_the_first_item_of_a_tie(spark):
    ratings = spark.createDataFrame([("b", "u", 1.0, 5), ("a", "u", 2.0, 5), ("c", "u", 3.0, 4), ("c", "v", 4.0, 1)],
                                    "item string, user string, rating double, time long")
    held = cf.hold_out_latest(ratings).where("held_out").collect()
    assert sorted((r["item"], r["user"]) for r in held) == [("a", "u"), ("c", "v")]
    nothing = cf.holdout_error(cf.hold_out_latest(ratings.where("false"))).first()
    assert tuple(nothing) == (0, 0, None, None)
    lone = cf.holdout_error(cf.hold_out_latest(ratings)).first()
    assert tuple(lone) == (2, 0, 0.0, None)


def test_top_recommendations_break_ties(spark):
    predicted = spark.createDataFrame([("a", "u", 4.0, 2), ("b", "u", 4.0, 3), ("c", "u", 5.0, 2), ("d", "u", 4.0, 3)],
                                      "item string, user string, rating double, n_neighbors long")
    got = cf.top_recommendations(predicted, 3).collect()
    assert sorted((r["rank"], r["item"]) for r in got) == [(1, "c"), (2, "b"), (3, "d")]


def test_blank_product_codes_survive_writing(spark):
    rows = spark.createDataFrame([("", 1), ("x", 2), (None, 3)], "item string, n int")
    back = persist_result(rows, "blank_codes", partition_by=["item"])
    assert sorted(back.collect(), key=lambda r: r["n"]) == rows.collect()


def test_kcore_follows_a_chain_of_removals(spark, monkeypatch):
    """Each removed pair makes the next one fail; a dense block of made-up ratings stays."""
    monkeypatch.setattr("sparkmine.operators.relational.KCORE_PARTS", 2)
    chain = [(f"i{k}", f"u{k + side}", 1.0) for k in range(4) for side in (0, 1)]
    block = [(item, user, 2.0) for item in "xyz" for user in "pqr"]
    rows = spark.createDataFrame(chain + block + [(None, "p", 1.0), ("x", None, 1.0)], "item string, user string, rating double")
    assert sorted(map(tuple, kcore(rows, "item", "user", 2, 2).collect())) == sorted(block)
    assert kcore(rows, "item", "user", 20, 2).count() == 0


def test_predictions_are_summed_where_their_ratings_are(spark):
    """Only ratings are shuffled, not the many products of ratings and similarities."""
    utility = spark.range(4000).selectExpr("concat('i', id % 40) AS item", "concat('u', id DIV 40) AS user", "1.0D + id % 5 AS rating").where("hash(item, user) % 3 <> 0")
    neighbors = spark.range(1600).selectExpr("concat('i', id DIV 40) AS target", "concat('i', id % 40) AS neighbor", "0.5D AS sim").where("target <> neighbor")
    predicted = cf.predict_ratings(utility, neighbors)
    known = {(r.item, r.user) for r in utility.collect()}
    assert {(r.item, r.user) for r in predicted.collect()} == {(f"i{i}", f"u{u}") for i in range(40) for u in range(100)} - known
    plan = predicted._jdf.queryExecution().executedPlan().toString()
    assert plan[plan.rindex("== Initial Plan =="):].count("Exchange hashpartitioning") == 1


def test_many_links_are_shared_in_parts(spark, monkeypatch):
    """With more links than are shared at a time, what the ratings are joined to isn't shuffled either."""
    utility = spark.range(4000).selectExpr("concat('i', id % 40) AS item", "concat('u', id DIV 40) AS user", "1.0D + id % 5 AS rating").where("hash(item, user) % 3 <> 0")
    neighbors = spark.range(1600).selectExpr("concat('i', id DIV 40) AS target", "concat('i', id % 40) AS neighbor", "0.5D + id % 3 AS sim").where("target <> neighbor")
    whole = sorted(map(tuple, cf.predict_ratings(utility, neighbors).collect()))
    monkeypatch.setattr(joins, "SHARED_ROWS", 500)
    predicted = cf.predict_ratings(utility, neighbors)
    assert sorted(map(tuple, predicted.collect())) == whole
    plan = predicted._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(user#\d+, target", plan)
