"""Item-to-item collaborative-filtering jobs over the review table.

Thresholds are those of the recommender: latest rating per pair, at least 25 raters per
product then at least 5 products per reviewer (once, in that order), at least 2 common raters,
similarity above 0, 50 neighbours, at least 2 rated neighbours, predictions truncated to 3
decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import recommend as cf
from sparkmine.operators.factors import taste_factors
from sparkmine.operators.pair_sums import similarity_from_sums
from sparkmine.operators.relational import kcore
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

DEMO_LIST = "demo"
WIDE_LIST = "wide"
MIN_REVIEWERS = 25
MIN_PRODUCTS = 5
NEIGHBORS = 50


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _targets(spark: SparkSession, tables_dir: str, list_name: str = DEMO_LIST) -> DataFrame:
    return cf.target_list(read_table(spark, tables_dir, "target_items"), list_name)


def utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.utility_matrix(_reviews(spark, tables_dir), MIN_REVIEWERS, MIN_PRODUCTS)


# DuckDB: the utility matrix (latest rating per pair, item then user support filters).
UTILITY_SQL = """
WITH req AS (SELECT asin, reviewerID, overall, unixReviewTime FROM reviews
  WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
    AND unixReviewTime IS NOT NULL),
latest AS (SELECT asin AS item, reviewerID AS user,
             arg_max(overall, (unixReviewTime, overall)) AS rating, max(unixReviewTime) AS time
           FROM req GROUP BY asin, reviewerID),
items_ok AS (SELECT * FROM latest WHERE item IN
  (SELECT item FROM latest GROUP BY item HAVING count(*) >= 25)),
um AS (SELECT * FROM items_ok WHERE user IN
  (SELECT user FROM items_ok GROUP BY user HAVING count(*) >= 5)),
centered AS (SELECT item, user, rating, rating - avg(rating) OVER (PARTITION BY item) AS centered
             FROM um),
targets AS (SELECT DISTINCT asin AS target FROM target_items
            WHERE list_name = 'demo' AND asin IS NOT NULL)
"""

CF_UTILITY_MATRIX_SQL = UTILITY_SQL + "SELECT item, user, rating FROM um"


def cf_utility_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product-by-reviewer ratings of well-supported products and active reviewers."""
    return utility(spark, tables_dir)


MEAN_CENTERED_RATINGS_SQL = UTILITY_SQL + "SELECT * FROM centered"


def mean_centered_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utility-matrix ratings minus their product's mean rating."""
    return cf.centered_ratings(utility(spark, tables_dir)).select("item", "user", "rating",
                                                                  "centered")


TARGET_KNOWN_RATINGS_SQL = UTILITY_SQL + """
SELECT item, user, rating FROM um WHERE item IN (SELECT target FROM targets)"""


def target_known_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing utility-matrix ratings of the demo target products."""
    targets = _targets(spark, tables_dir).select(F.col("target").alias("item"))
    return utility(spark, tables_dir).join(targets, "item", "left_semi")


TARGET_CORATER_PAIRS_SQL = UTILITY_SQL + """
SELECT a.item AS target, b.item AS neighbor, a.user, a.centered AS c_target,
       b.centered AS c_neighbor
FROM centered a JOIN centered b ON a.user = b.user AND a.item <> b.item
WHERE a.item IN (SELECT target FROM targets)"""


def target_corater_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo target, every other product and user who rated both, with centred ratings."""
    centered = cf.centered_ratings(utility(spark, tables_dir))
    return cf.co_rated_pairs(centered, _targets(spark, tables_dir))


SIMILARITY_SQL = UTILITY_SQL + """,
pairs AS (SELECT a.item AS target, b.item AS neighbor, a.centered AS ct, b.centered AS cn
  FROM centered a JOIN centered b ON a.user = b.user AND a.item <> b.item
  WHERE a.item IN (SELECT target FROM targets)),
sims AS (SELECT target, neighbor,
    sum(ct * cn) / (sqrt(sum(ct * ct) + 2.220446049250313e-16)
                    * sqrt(sum(cn * cn) + 2.220446049250313e-16)) AS sim,
    count(*) AS n_common FROM pairs GROUP BY target, neighbor),
kept AS (SELECT * FROM sims WHERE n_common >= 2 AND round(sim, 9) > 0),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target
          ORDER BY round(sim, 9) DESC, n_common DESC, neighbor) AS rank FROM kept)
        WHERE rank <= 50),
contrib AS (SELECT t.target, u.user, t.sim, u.rating
  FROM top t JOIN um u ON u.item = t.neighbor),
agg AS (SELECT target AS item, user, sum(sim * rating) / sum(sim) AS p, count(*) AS n_neighbors
  FROM contrib GROUP BY target, user HAVING count(*) >= 2),
pred AS (SELECT item, user, trunc(round(p * 1000, 6)) / 1000 AS rating, n_neighbors FROM agg
  WHERE NOT EXISTS (SELECT 1 FROM um WHERE um.item = agg.item AND um.user = agg.user))
"""

ITEM_SIMILARITY_TO_TARGETS_SQL = SIMILARITY_SQL + "SELECT * FROM kept"


def item_similarity_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every product to each demo target (n_common >= 2, sim > 0)."""
    centered = cf.centered_ratings(utility(spark, tables_dir))
    return cf.item_similarity(centered, _targets(spark, tables_dir)).select(
        "target", "neighbor", "sim", "n_common")


TOP_ITEM_NEIGHBORS_SQL = SIMILARITY_SQL + "SELECT target, rank, neighbor, sim, n_common FROM top"


def top_item_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most similar products of each demo target, ranked."""
    centered = cf.centered_ratings(utility(spark, tables_dir))
    return cf.top_neighbors(cf.item_similarity(centered, _targets(spark, tables_dir)), NEIGHBORS)


NEW_TARGET_PREDICTIONS_SQL = SIMILARITY_SQL + "SELECT * FROM pred"


def new_target_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of the demo targets for users who have not rated them."""
    um = utility(spark, tables_dir)
    targets = _targets(spark, tables_dir)
    neighbors = cf.top_neighbors(cf.item_similarity(cf.centered_ratings(um), targets), NEIGHBORS)
    return cf.predict_ratings(um, neighbors)


ITEM_CF_PREDICTIONS_SQL = SIMILARITY_SQL + """
SELECT item, user, rating, false AS is_predicted FROM um WHERE item IN (SELECT target FROM targets)
UNION ALL SELECT item, user, rating, true FROM pred ORDER BY item, user"""


ITEM_CF_WIDE_TARGETS_SQL = ITEM_CF_PREDICTIONS_SQL.replace("list_name = 'demo'",
                                                           "list_name = 'wide'")


def run_item_cf(spark: SparkSession, reviews: DataFrame, targets: DataFrame,
                name: str) -> DataFrame:
    """Complete the targets' ratings and write them ordered by item, user; return them."""
    completed = cf.item_cf(reviews, targets, MIN_REVIEWERS, MIN_PRODUCTS, 2, NEIGHBORS, 2)
    return persist_result(completed, name).orderBy("item", "user")


def item_cf_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender job for the demo target list: known plus predicted ratings."""
    return run_item_cf(spark, _reviews(spark, tables_dir), _targets(spark, tables_dir),
                       "item_cf_predictions")


def item_cf_wide_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender job for the long ('wide') target list."""
    return run_item_cf(spark, _reviews(spark, tables_dir),
                       _targets(spark, tables_dir, WIDE_LIST), "item_cf_wide_targets")


ALL_PAIRS_SQL = UTILITY_SQL + """,
pairs AS (SELECT a.item AS item_a, b.item AS item_b, a.centered AS ca, b.centered AS cb,
                 a.rating AS ra, b.rating AS rb
  FROM centered a JOIN centered b ON a.user = b.user AND a.item < b.item),
sims AS (SELECT item_a, item_b,
    sum(ca * cb) / (sqrt(sum(ca * ca) + 2.220446049250313e-16)
                    * sqrt(sum(cb * cb) + 2.220446049250313e-16)) AS sim,
    count(*) AS n_common, sum(ra * rb) AS dot FROM pairs GROUP BY item_a, item_b),
both_ways AS (SELECT item_a AS item, item_b AS neighbor, sim, n_common FROM sims
              WHERE n_common >= 2 AND round(sim, 9) > 0
              UNION ALL SELECT item_b, item_a, sim, n_common FROM sims
              WHERE n_common >= 2 AND round(sim, 9) > 0),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item
          ORDER BY round(sim, 9) DESC, n_common DESC, neighbor) AS rank FROM both_ways)
        WHERE rank <= 50),
contrib AS (SELECT t.item AS target, u.user, t.sim, u.rating
  FROM top t JOIN um u ON u.item = t.neighbor),
agg AS (SELECT target AS item, user, sum(sim * rating) / sum(sim) AS p, count(*) AS n_neighbors
  FROM contrib GROUP BY target, user HAVING count(*) >= 2),
pred AS (SELECT item, user, trunc(round(p * 1000, 6)) / 1000 AS rating, n_neighbors FROM agg
  WHERE NOT EXISTS (SELECT 1 FROM um WHERE um.item = agg.item AND um.user = agg.user))
"""

ITEM_CF_ALL_ITEMS_SQL = ALL_PAIRS_SQL + """
SELECT item, user, rating, false AS is_predicted FROM um
UNION ALL SELECT item, user, rating, true FROM pred"""

TOP_RECOMMENDATIONS_SQL = ALL_PAIRS_SQL + """
SELECT user, row_number() OVER best AS rank, item, rating, n_neighbors FROM pred
WINDOW best AS (PARTITION BY user ORDER BY rating DESC, n_neighbors DESC, item)
QUALIFY row_number() OVER best <= 10"""

# The latest rating of each user is held out, and everything else starts from the rest.
HOLDOUT_ERROR_SQL = ALL_PAIRS_SQL.replace("um AS (", "rated AS (", 1).replace("centered AS (", """
held AS (SELECT item, user, rating FROM rated
  QUALIFY row_number() OVER (PARTITION BY user ORDER BY time DESC, item) = 1),
um AS (SELECT item, user, rating FROM rated ANTI JOIN held USING (item, user)),
centered AS (""", 1) + """
SELECT count(*) AS n_heldout, count(p.rating) AS n_predicted, count(p.rating) / count(*) AS coverage,
       sqrt(avg((p.rating - h.rating) ** 2)) AS rmse
FROM held h LEFT JOIN pred p USING (item, user)"""


def item_cf_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete the whole utility matrix; written partitioned by item."""
    completed = cf.item_cf_all(_reviews(spark, tables_dir), MIN_REVIEWERS, MIN_PRODUCTS, 2,
                               NEIGHBORS, 2)
    return persist_result(completed.hint("rebalance", F.col("item")), "item_cf_all_items",
                          partition_by=["item"])


ITEM_SIMILARITY_ALL_PAIRS_SQL = ALL_PAIRS_SQL + """
SELECT item_a, item_b, sim, n_common FROM sims WHERE n_common >= 2"""


def item_similarity_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every pair of well-supported products with 2+ common raters."""
    return cf.all_pairs_similarity(cf.centered_ratings(utility(spark, tables_dir)))


TOP_NEIGHBORS_ALL_ITEMS_SQL = ALL_PAIRS_SQL + "SELECT item, rank, neighbor, sim, n_common FROM top"


def top_neighbors_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most similar products of every product; written partitioned by item."""
    sims = cf.all_pairs_similarity(cf.centered_ratings(utility(spark, tables_dir)))
    top = cf.top_neighbors(cf.symmetric_neighbors(sims), NEIGHBORS, key="item")
    return persist_result(top.hint("rebalance", F.col("item")), "top_neighbors_all_items",
                          partition_by=["item"])


ITEM_COOCCURRENCE_COUNTS_SQL = ALL_PAIRS_SQL + "SELECT item_a, item_b, n_common, dot FROM sims"


def item_cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rating counts and rating dot products of every product pair (item_a < item_b)."""
    return cf.cooccurrence_counts(utility(spark, tables_dir))


def utility_kcore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iterate the product and reviewer support filters to a fixed point (the k-core)."""
    latest = cf.latest_ratings(_reviews(spark, tables_dir)).select(
        F.col("asin").alias("item"), F.col("reviewerID").alias("user"),
        F.col("overall").alias("rating"))
    return kcore(latest, "item", "user", MIN_REVIEWERS, MIN_PRODUCTS).select("item", "user",
                                                                            "rating")


def top_recommendations_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that each active reviewer has not rated and would rate highest."""
    um = persist_result(utility(spark, tables_dir), "utility_matrix")
    predicted = cf.predict_ratings(um, cf.all_item_neighbors(um, 2, NEIGHBORS))
    return cf.top_recommendations(predicted)


def item_cf_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and coverage of the recommender on each active reviewer's latest rating."""
    ratings = cf.utility_matrix(_reviews(spark, tables_dir), MIN_REVIEWERS, MIN_PRODUCTS, with_time=True)
    return cf.holdout_error(persist_result(cf.hold_out_latest(ratings), "ratings_split"))


RECOMMENDATION_REASONS_SQL = ALL_PAIRS_SQL + """,
best AS (SELECT user, item FROM pred
  QUALIFY row_number() OVER (PARTITION BY user ORDER BY rating DESC, n_neighbors DESC, item) <= 10)
SELECT b.user, b.item, t.neighbor AS rated_item, um.rating AS rated,
       t.sim / sum(t.sim) OVER (PARTITION BY b.user, b.item) AS weight
FROM best b JOIN top t USING (item) JOIN um ON um.item = t.neighbor AND um.user = b.user"""


def recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation with the reviewer's own ratings it rests on, and their weights."""
    um = persist_result(utility(spark, tables_dir), "utility_matrix")
    neighbors = persist_result(cf.all_item_neighbors(um, 2, NEIGHBORS), "neighbors")
    recommended = cf.top_recommendations(cf.predict_ratings(um, neighbors))
    return cf.recommendation_reasons(recommended, um, neighbors)


def recommendations_from_sums(ratings: DataFrame, sums: DataFrame) -> DataFrame:
    """Everyone's recommendations, with similarities read from stored sums of product pairs."""
    sims = similarity_from_sums(sums, ratings)
    neighbors = cf.top_neighbors(cf.symmetric_neighbors(sims), NEIGHBORS, key="item").withColumnRenamed("item", "target")
    return cf.top_recommendations(cf.predict_ratings(ratings, neighbors))


def learn_taste_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taste factors of every active reviewer and well-supported product, which estimate any
    missing rating, also where no similar product was rated."""
    return taste_factors(persist_result(utility(spark, tables_dir), "utility_matrix"))
