"""Jobs over the review table: field requirements, target selection and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.hashing import in_hash_sample
from sparkmine.operators.association import grouped_ols
from sparkmine.operators.recommend import CF_FIELDS, latest_ratings, target_list
from sparkmine.operators.relational import filter_keys, require_fields
from sparkmine.operators.stats import zscore
from sparkmine.sources.tables import read_table

TEXT_FIELDS = ["overall", "reviewText", "verified"]
SEED = 42
FRACTION = 0.02
DEMO_LIST = "demo"


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


REQUIRE_CF_FIELDS_SQL = """
SELECT asin, reviewerID, overall, unixReviewTime FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
  AND unixReviewTime IS NOT NULL"""


def require_cf_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews carrying product, reviewer, rating and time, projected to those four."""
    return require_fields(reviews(spark, tables_dir), CF_FIELDS)


REQUIRE_TEXT_FIELDS_SQL = """
SELECT overall, reviewText, verified FROM reviews
WHERE overall IS NOT NULL AND reviewText IS NOT NULL AND verified IS NOT NULL"""


def require_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews carrying rating, text and verified flag, projected to those three."""
    return require_fields(reviews(spark, tables_dir), TEXT_FIELDS)


FILTER_TARGET_REVIEWS_SQL = """
SELECT asin, reviewerID, overall, verified, unixReviewTime, reviewText FROM reviews
WHERE asin IN (SELECT asin FROM target_items WHERE list_name = 'demo')"""


def filter_target_reviews(spark: SparkSession, tables_dir: str,
                          list_name: str = DEMO_LIST) -> DataFrame:
    """Every review of the products in one target list (exact, case-sensitive codes)."""
    targets = target_list(read_table(spark, tables_dir, "target_items"), list_name)
    cols = ["asin", "reviewerID", "overall", "verified", "unixReviewTime", "reviewText"]
    return filter_keys(reviews(spark, tables_dir).select(*cols), "asin", targets)


RATING_ZSCORES_SQL = """
WITH r AS (SELECT * FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL),
s AS (SELECT asin, avg(overall) AS m, stddev_pop(overall) AS sd FROM r GROUP BY asin)
SELECT r.asin, reviewerID, unixReviewTime, overall,
       CASE WHEN sd > 0 THEN (overall - m) / sd END AS z
FROM r JOIN s USING (asin)"""


def rating_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating standardised within its product (NULL where the product's spread is 0)."""
    rows = reviews(spark, tables_dir).where(F.col("asin").isNotNull()
                                            & F.col("overall").isNotNull())
    rows = rows.select("asin", "reviewerID", "unixReviewTime", "overall")
    return zscore(rows, "overall", ["asin"]).select("asin", "reviewerID", "unixReviewTime",
                                                    "overall", "z")


VERIFIED_RATING_STATS_SQL = """
SELECT verified, count(*) AS n, avg(overall) AS mean, stddev_pop(overall) AS stddev
FROM reviews WHERE overall IS NOT NULL GROUP BY verified"""


def verified_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating n, mean and population stddev by verified flag (NULL is its own group)."""
    rows = reviews(spark, tables_dir).where(F.col("overall").isNotNull())
    return rows.groupBy("verified").agg(F.count("*").alias("n"), F.avg("overall").alias("mean"),
                                        F.stddev_pop("overall").alias("stddev"))


ITEM_RATING_STATS_SQL = """
SELECT asin, count(*) AS n, avg(overall) AS mean, stddev_pop(overall) AS stddev,
       count(DISTINCT reviewerID) AS reviewers
FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin"""


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: rows, mean and population stddev of rating, distinct reviewers."""
    rows = reviews(spark, tables_dir).where(F.col("asin").isNotNull()
                                            & F.col("overall").isNotNull())
    return rows.groupBy("asin").agg(F.count("*").alias("n"), F.avg("overall").alias("mean"),
                                    F.stddev_pop("overall").alias("stddev"),
                                    F.count_distinct("reviewerID").alias("reviewers"))


REVIEWER_ACTIVITY_STATS_SQL = """
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS items,
       avg(overall) AS mean_rating, min(unixReviewTime) AS first_time,
       max(unixReviewTime) AS last_time
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID"""


def reviewer_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last review time."""
    rows = reviews(spark, tables_dir).where(F.col("reviewerID").isNotNull())
    return rows.groupBy("reviewerID").agg(
        F.count("*").alias("reviews"), F.count_distinct("asin").alias("items"),
        F.avg("overall").alias("mean_rating"), F.min("unixReviewTime").alias("first_time"),
        F.max("unixReviewTime").alias("last_time"))


LATEST_REVIEW_PER_PAIR_SQL = """
SELECT asin, reviewerID, max(overall) AS overall, unixReviewTime FROM (
  SELECT *, max(unixReviewTime) OVER (PARTITION BY asin, reviewerID) AS latest
  FROM reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
    AND unixReviewTime IS NOT NULL)
WHERE unixReviewTime = latest GROUP BY asin, reviewerID, unixReviewTime"""


def latest_review_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer's most recent rating of each product (ties: higher rating)."""
    return latest_ratings(reviews(spark, tables_dir))


SAMPLED_REVIEW_STATS_SQL = f"""
WITH s AS (SELECT * FROM reviews WHERE reviewerID IS NOT NULL AND overall IS NOT NULL
  AND ('0x' || substr(md5('{SEED}:' || reviewerID), 1, 8))::BIGINT < floor({FRACTION} * 4294967296))
SELECT count(DISTINCT reviewerID) AS reviewers, count(*) AS n, avg(overall) AS mean,
       stddev_pop(overall) AS stddev FROM s"""


def sampled_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating statistics over all reviews of a 2% seeded hash sample of reviewers."""
    rows = reviews(spark, tables_dir).where(F.col("reviewerID").isNotNull()
                                            & F.col("overall").isNotNull())
    sampled = rows.where(in_hash_sample("reviewerID", FRACTION, SEED))
    return sampled.agg(F.count_distinct("reviewerID").alias("reviewers"),
                       F.count("*").alias("n"), F.avg("overall").alias("mean"),
                       F.stddev_pop("overall").alias("stddev"))


def verified_rating_ols_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, slope of rating on verified (Pearson r) with t and one-sided p."""
    rows = reviews(spark, tables_dir).where(F.col("asin").isNotNull()
                                            & F.col("overall").isNotNull()
                                            & F.col("verified").isNotNull())
    rows = rows.select("asin", F.col("verified").cast("double").alias("x"), "overall")
    return grouped_ols(rows, "asin", "x", "overall")


def rating_trend_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, whether ratings drift over time with verified purchase held fixed: the
    standardised slope of rating on review time, with t and one-sided p."""
    used = ["asin", "overall", "verified", "unixReviewTime"]
    rows = require_fields(reviews(spark, tables_dir), used).select(
        "asin", "overall", F.col("unixReviewTime").cast("double").alias("time"),
        F.col("verified").cast("double").alias("verified"))
    return grouped_ols(rows, "asin", "time", "overall", control="verified")
