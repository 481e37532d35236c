"""Item-to-item collaborative filtering over a sparse utility matrix ``item, user, rating``.

Pipeline: latest rating per (item, user) -> support filters (items first, once) -> mean
centring per item -> co-rated pairs (equi join on user) -> cosine of centred ratings over
common raters -> top-k neighbours per target -> similarity-weighted mean of the user's raw
ratings of those neighbours -> union with the known ratings.

Every step is a join or a partially aggregated group-by. Joins on user or item are left to
adaptive execution, which broadcasts small sides and splits skewed partitions (a hot product
or a very active reviewer) at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.joins import SHARED_ROWS, join_group_values, join_in_place, salted_self_join
from sparkmine.operators.relational import (filter_min_support, latest_per_key, mean_center,
                                            require_fields)
from sparkmine.plans.io import persist_result

# Users with more ratings than this have their co-rating pairs split across join groups.
USER_BLOCK_ROWS = 50_000

# Added to each squared norm before the square root, so a zero norm gives similarity 0.
NORM_EPSILON = 2.220446049250313e-16

CF_FIELDS = ["asin", "reviewerID", "overall", "unixReviewTime"]


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Each reviewer's most recent rating of each product (ties: higher rating):
    asin, reviewerID, overall, unixReviewTime."""
    required = require_fields(reviews, CF_FIELDS)
    return latest_per_key(required, ["asin", "reviewerID"], ["unixReviewTime", "overall"],
                          cols=["overall", "unixReviewTime"])


def utility_matrix(reviews: DataFrame, min_reviewers: int = 25,
                   min_products: int = 5, with_time: bool = False) -> DataFrame:
    """item, user, rating (and time) after one item support filter then one user support filter."""
    latest = latest_ratings(reviews).select(F.col("asin").alias("item"),
                                            F.col("reviewerID").alias("user"),
                                            F.col("overall").alias("rating"),
                                            *([F.col("unixReviewTime").alias("time")] if with_time else []))
    items_ok = filter_min_support(latest, "item", min_reviewers)
    return filter_min_support(items_ok, "user", min_products).select(*latest.columns)


def centered_ratings(utility: DataFrame) -> DataFrame:
    """item, user, rating, centered = rating minus the item's mean rating."""
    return mean_center(utility, "rating", ["item"])


def target_list(target_items: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-null product codes of one named target list: column target."""
    return (target_items.where(F.col("list_name") == list_name)
            .select(F.col("asin").alias("target")).where(F.col("target").isNotNull()).distinct())


def co_rated_pairs(centered: DataFrame, targets: DataFrame | None = None,
                   block_rows: int = USER_BLOCK_ROWS) -> DataFrame:
    """target, neighbor, user, c_target, c_neighbor for every user who rated both items.

    With ``targets`` the left side is restricted to the target items before the join (the
    fan-out is target ratings x the raters' other ratings). Without it every ordered pair of
    distinct items is produced.
    """
    left = centered.select(F.col("item").alias("target"), "user",
                           F.col("centered").alias("c_target"))
    if targets is not None:
        left = left.join(targets.select("target"), "target", "left_semi")
    right = centered.select(F.col("item").alias("neighbor"), "user",
                            F.col("centered").alias("c_neighbor"))
    joined = salted_self_join(left, right, "user", "target", "neighbor", block_rows)
    return (joined.where(F.col("target") != F.col("neighbor"))
            .select("target", "neighbor", "user", "c_target", "c_neighbor"))


def similarity_from_pairs(pairs: DataFrame, left: str = "target",
                          right: str = "neighbor") -> DataFrame:
    """Cosine of centred ratings over common raters, with n_common; no thresholds applied."""
    sums = pairs.groupBy(left, right).agg(
        F.sum(F.col("c_target") * F.col("c_neighbor")).alias("_dot"),
        F.sum(F.col("c_target") * F.col("c_target")).alias("_nt"),
        F.sum(F.col("c_neighbor") * F.col("c_neighbor")).alias("_nn"),
        F.count("*").alias("n_common"))
    sim = F.col("_dot") / (F.sqrt(F.col("_nt") + NORM_EPSILON)
                           * F.sqrt(F.col("_nn") + NORM_EPSILON))
    return sums.select(left, right, sim.alias("sim"), "n_common")


def item_similarity(centered: DataFrame, targets: DataFrame, min_common: int = 2) -> DataFrame:
    """target, neighbor, sim, n_common with n_common >= min_common and sim (9 dp) > 0."""
    sims = similarity_from_pairs(co_rated_pairs(centered, targets))
    return sims.where((F.col("n_common") >= min_common) & (F.round("sim", 9) > 0))


def all_pairs_similarity(centered: DataFrame, min_common: int = 2,
                         block_rows: int = USER_BLOCK_ROWS) -> DataFrame:
    """item_a < item_b, sim, n_common for every pair of items with min_common common raters.

    Each unordered pair is formed once (item_a < item_b), halving the join output.
    """
    a = centered.select(F.col("item").alias("item_a"), "user", F.col("centered").alias("c_target"))
    b = centered.select(F.col("item").alias("item_b"), "user",
                        F.col("centered").alias("c_neighbor"))
    pairs = salted_self_join(a, b, "user", "item_a", "item_b", block_rows).where(
        F.col("item_a") < F.col("item_b"))
    sims = similarity_from_pairs(pairs, "item_a", "item_b")
    return sims.where(F.col("n_common") >= min_common)


def cooccurrence_counts(utility: DataFrame, block_rows: int = USER_BLOCK_ROWS) -> DataFrame:
    """item_a < item_b, n_common, dot: off-diagonal upper half of (utility^T utility)."""
    a = utility.select(F.col("item").alias("item_a"), "user", F.col("rating").alias("_ra"))
    b = utility.select(F.col("item").alias("item_b"), "user", F.col("rating").alias("_rb"))
    pairs = salted_self_join(a, b, "user", "item_a", "item_b", block_rows).where(
        F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(
        F.count("*").alias("n_common"), F.sum(F.col("_ra") * F.col("_rb")).alias("dot"))


def top_neighbors(sims: DataFrame, k: int = 50, key: str = "target",
                  neighbor: str = "neighbor") -> DataFrame:
    """Per key, the k neighbours with highest sim (9 dp), then n_common, then neighbour id:
    key, rank, neighbor, sim, n_common. Planned as a per-group limit that trims each map
    partition to k rows per key before the shuffle."""
    order = Window.partitionBy(key).orderBy(F.desc(F.round("sim", 9)), F.desc("n_common"),
                                            F.asc(neighbor))
    ranked = sims.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", neighbor, "sim", "n_common")


def symmetric_neighbors(pair_sims: DataFrame) -> DataFrame:
    """item, neighbor, sim, n_common in both directions from unordered pairs with sim > 0."""
    pos = pair_sims.where(F.round("sim", 9) > 0)
    fwd = pos.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"),
                     "sim", "n_common")
    back = pos.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"),
                      "sim", "n_common")
    return fwd.unionByName(back)


def truncate_rating(p, digits: int = 3):
    """Truncate (not round) to ``digits`` decimals, after rounding away float noise at 6
    further places: 3.973666 gives 3.973 and 3.9999999999 gives 4.0."""
    scale = 10 ** digits
    return F.round(p * scale, 6).cast("bigint") / F.lit(float(scale))


def predict_ratings(utility: DataFrame, neighbors: DataFrame, min_neighbors: int = 2,
                    digits: int = 3) -> DataFrame:
    """Predicted rating of each target for each user without a rating of it:
    item, user, rating, n_neighbors. The prediction is the similarity-weighted mean of the
    user's raw ratings of the target's neighbours and needs ``min_neighbors`` of them.

    All of a user's ratings are in one task, which sums the predictions without shuffling what
    goes into them. The rows stay dealt by user."""
    rated = utility.select(F.col("item").alias("neighbor"), "user", "rating")
    near = neighbors.select("target", "neighbor", "sim")
    # A target is linked to itself without a similarity, which shows who has rated it.
    own = near.select("target", F.col("target").alias("neighbor"), F.lit(None).cast("double").alias("sim")).distinct()
    links = persist_result(near.unionByName(own), "neighbor_links")
    sums = reduce(DataFrame.unionByName, [part.groupBy("user", "target").agg(
        F.sum(F.col("sim") * F.col("rating")).alias("_num"), F.sum("sim").alias("_den"),
        F.count("sim").alias("n_neighbors"), F.count("*").alias("_n"))
        for part in join_in_place(rated, links, "neighbor", "user", "target")])
    fresh = sums.where((F.col("n_neighbors") >= min_neighbors) & (F.col("_n") == F.col("n_neighbors")))
    return fresh.select(F.col("target").alias("item"), "user",
                        truncate_rating(F.col("_num") / F.col("_den"), digits).alias("rating"),
                        "n_neighbors")


def fill_ratings(known: DataFrame, predicted: DataFrame) -> DataFrame:
    """Known ratings (is_predicted false) plus predictions for other users, by item, user."""
    k = known.select("item", "user", "rating", F.lit(False).alias("is_predicted"))
    p = predicted.select("item", "user", "rating", F.lit(True).alias("is_predicted"))
    return k.unionByName(p)


def item_cf(reviews: DataFrame, targets: DataFrame, min_reviewers: int = 25,
            min_products: int = 5, min_common: int = 2, k: int = 50,
            min_neighbors: int = 2) -> DataFrame:
    """Complete the ratings of the target products: item, user, rating, is_predicted,
    ordered by item then user. ``targets`` has one column ``target``."""
    utility = persist_result(utility_matrix(reviews, min_reviewers, min_products), "utility_matrix")
    centered = centered_ratings(utility)
    neighbors = top_neighbors(item_similarity(centered, targets, min_common), k)
    predicted = predict_ratings(utility, neighbors, min_neighbors)
    known = utility.join(targets.select(F.col("target").alias("item")), "item", "left_semi")
    return fill_ratings(known, predicted).orderBy("item", "user")


def all_item_neighbors(utility: DataFrame, min_common: int = 2, k: int = 50) -> DataFrame:
    """The top neighbours of every item: target, rank, neighbor, sim, n_common."""
    sims = all_pairs_similarity(centered_ratings(utility), min_common)
    return top_neighbors(symmetric_neighbors(sims), k, key="item").withColumnRenamed("item", "target")


def item_cf_all(reviews: DataFrame, min_reviewers: int = 25, min_products: int = 5,
                min_common: int = 2, k: int = 50, min_neighbors: int = 2) -> DataFrame:
    """Complete the whole utility matrix: every surviving item is a target."""
    utility = persist_result(utility_matrix(reviews, min_reviewers, min_products), "utility_matrix")
    neighbors = all_item_neighbors(utility, min_common, k)
    return fill_ratings(utility, predict_ratings(utility, neighbors, min_neighbors))


def top_recommendations(predicted: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best predictions, by rating, then n_neighbors, then item:
    user, rank, item, rating, n_neighbors."""
    order = Window.partitionBy("user").orderBy(F.desc("rating"), F.desc("n_neighbors"), "item")
    ranked = predicted.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("user", "rank", "item", "rating", "n_neighbors")


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Flag each user's latest rating (ties: first item) in a new column ``held_out``.

    A user rates an item once, so the catalogue bounds what is ranked together."""
    order = Window.partitionBy("user").orderBy(F.desc("time"), "item")
    return ratings.withColumn("held_out", F.row_number().over(order) == 1)


def predict_pairs(pairs: DataFrame, utility: DataFrame, neighbors: DataFrame,
                  min_neighbors: int = 2, digits: int = 3) -> DataFrame:
    """Predictions as in ``predict_ratings``, for the given ``item, user`` pairs only:
    item, user, predicted. Work grows with the pairs, not with all users of an item."""
    near = neighbors.select(F.col("target").alias("item"), "neighbor", "sim")
    wanted = join_group_values(pairs.select("item", "user"), near, ["item"])
    rated = utility.select(F.col("item").alias("neighbor"), "user", "rating")
    sums = wanted.join(rated, ["neighbor", "user"]).groupBy("item", "user").agg(
        F.sum(F.col("sim") * F.col("rating")).alias("_num"), F.sum("sim").alias("_den"),
        F.count("*").alias("_n"))
    predicted = truncate_rating(F.col("_num") / F.col("_den"), digits).alias("predicted")
    return sums.where(F.col("_n") >= min_neighbors).select("item", "user", predicted)


def holdout_error(split: DataFrame, min_common: int = 2, k: int = 50,
                  min_neighbors: int = 2) -> DataFrame:
    """Predict the ``held_out`` ratings of ``item, user, rating, held_out`` from the others.

    One row: n_heldout, n_predicted, coverage, rmse; the last two are NULL without held-out
    ratings or predictions."""
    held = split.where("held_out").select("item", "user", "rating")
    training = split.where("not held_out").select("item", "user", "rating")
    predicted = predict_pairs(held, training, all_item_neighbors(training, min_common, k), min_neighbors)
    error = F.col("predicted") - F.col("rating")
    summary = held.join(predicted, ["item", "user"], "left").agg(
        F.count("*").alias("n_heldout"), F.count("predicted").alias("n_predicted"),
        F.sqrt(F.avg(error * error)).alias("rmse"))
    coverage = F.col("n_predicted") / F.nullif(F.col("n_heldout"), F.lit(0))
    return summary.select("n_heldout", "n_predicted", coverage.alias("coverage"), "rmse")


def recommendation_reasons(recommended: DataFrame, utility: DataFrame, neighbors: DataFrame) -> DataFrame:
    """The ratings that each recommendation rests on: user, item, rated_item, rated, weight.

    These are the user's ratings of the item's neighbours, weighted by similarity; the weights of
    a recommendation sum to 1. ``neighbors`` are those that the predictions were made with."""
    near = neighbors.select(F.col("target").alias("item"), F.col("neighbor").alias("rated_item"), "sim")
    rated = utility.select(F.col("item").alias("rated_item"), "user", F.col("rating").alias("rated"))
    # A user has few recommendations, so they meet all of the user's ratings first.
    if near.count() <= SHARED_ROWS:
        near = F.broadcast(near)
    found = recommended.select("user", "item").join(rated, "user").join(near, ["item", "rated_item"])
    total = F.sum("sim").over(Window.partitionBy("user", "item"))
    return found.select("user", "item", "rated_item", "rated", (F.col("sim") / total).alias("weight"))
