"""Word and letter statistics over passages, and the word-rating association study over
review texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import text as tx
from sparkmine.operators.association import top_associations, word_rating_tests as fit_words
from sparkmine.operators.relational import require_fields
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

TEXT_FIELDS = ["overall", "reviewText", "verified"]
N_WORDS = 1000
TOP_K = 20

# DuckDB spellings of the two tokenisers (RE2 has no (?U) flag, so White_Space is spelled out).
WHITESPACE_WORD_SQL_PATTERN = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]+"
REVIEW_TOKEN_SQL_PATTERN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""


def _passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passages")


TOKENIZE_PASSAGES_SQL = f"""
SELECT doc_id, regexp_extract_all(lower(text), '{WHITESPACE_WORD_SQL_PATTERN}') AS tokens
FROM passages WHERE text IS NOT NULL"""


def tokenize_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passage as lower-cased white-space-separated words: doc_id, tokens."""
    return tx.tokenize_whitespace(_passages(spark, tables_dir), "text").select("doc_id", "tokens")


WORD_COUNT_PASSAGES_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(lower(text), '{WHITESPACE_WORD_SQL_PATTERN}')) AS word
  FROM passages WHERE text IS NOT NULL) GROUP BY word"""


def word_count_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lower-cased white-space word over all passages."""
    return tx.word_count(tx.tokenize_whitespace(_passages(spark, tables_dir), "text"))


LETTER_STATS_PASSAGES_SQL = """
WITH docs AS (SELECT lower(text) AS t FROM passages WHERE text IS NOT NULL),
letters AS (SELECT chr(CAST(97 + i AS INTEGER)) AS letter FROM range(26) r(i)),
c AS (SELECT letter, length(t) - length(replace(t, letter, '')) AS c FROM docs, letters)
SELECT l.letter, coalesce(sum(c), 0)::BIGINT AS total, coalesce(sum(c * c), 0)::BIGINT AS total_sq,
       (SELECT count(*) FROM docs) AS n, avg(c) AS mean, stddev_pop(c) AS stddev
FROM letters l LEFT JOIN c USING (letter) GROUP BY l.letter"""


def letter_stats_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per letter a..z: total, total_sq, n, mean and population stddev of per-passage counts."""
    return tx.letter_stats(_passages(spark, tables_dir), "text")


def text_reviews(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """Reviews with rating, text, verified flag and the fields in ``more``, none of them null;
    repeats stay separate reviews."""
    return require_fields(read_table(spark, tables_dir, "reviews"), [*TEXT_FIELDS, *more])


def tokenized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokenize_reviews(text_reviews(spark, tables_dir), "reviewText")


TOKENIZED_SQL = f"""
WITH tok AS (SELECT row_number() OVER () AS rid, overall, verified,
    regexp_extract_all(lower(reviewText), '{REVIEW_TOKEN_SQL_PATTERN.replace("'", "''")}') AS tokens
  FROM reviews WHERE overall IS NOT NULL AND reviewText IS NOT NULL AND verified IS NOT NULL),
kept AS (SELECT *, len(list_distinct(tokens)) AS n_distinct FROM tok WHERE len(tokens) > 0),
counts AS (SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM kept)
           GROUP BY word),
vocab AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
          FROM counts) WHERE rank <= {N_WORDS})
"""

TOKENIZE_REVIEWS_SQL = TOKENIZED_SQL + "SELECT overall, verified, tokens, n_distinct FROM kept"


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review tokens: overall, verified, tokens, n_distinct; reviews without tokens dropped."""
    return tokenized_reviews(spark, tables_dir).select("overall", "verified", "tokens",
                                                       "n_distinct")


REVIEW_TOKEN_COUNTS_SQL = TOKENIZED_SQL + "SELECT word, count FROM counts"


def review_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of each review token."""
    return tx.word_count(tokenized_reviews(spark, tables_dir))


TOP_REVIEW_VOCABULARY_SQL = TOKENIZED_SQL + "SELECT rank, word, count FROM vocab"


def top_review_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 most frequent review tokens: rank, word, count."""
    return tx.top_vocabulary(tx.word_count(tokenized_reviews(spark, tables_dir)), N_WORDS)


def _frequencies(tokenized: DataFrame) -> DataFrame:
    """Relative frequencies of the top words. Words are counted inside each review, so repeated
    reviews stay separate observations."""
    vocab = tx.top_vocabulary(tx.word_count(tokenized), N_WORDS)
    return tx.relative_frequency(tokenized, vocab, keep=("overall", "verified"))


REVIEW_RELATIVE_FREQUENCY_SQL = TOKENIZED_SQL + """
SELECT overall, verified, word, count(*) / any_value(n_distinct) AS rel_freq
FROM (SELECT rid, overall, verified, n_distinct, unnest(tokens) AS word FROM kept)
WHERE word IN (SELECT word FROM vocab) GROUP BY rid, overall, verified, word"""


def review_relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse relative frequency of each vocabulary word in each review."""
    return _frequencies(tokenized_reviews(spark, tables_dir)).select(
        "overall", "verified", "word", "rel_freq")


def approx_top_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1000 most frequent review tokens with bounded-memory sketches."""
    return tx.approx_top_words(tokenized_reviews(spark, tables_dir), "tokens", N_WORDS)


# The first second of year 1 and the last of year 9999, between which dates exist.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def top_words_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent review words of each month, from one small stored summary per day.

    The summaries are written once; any period is answered by combining its days."""
    reviews = text_reviews(spark, tables_dir, "unixReviewTime")
    dated = reviews.where(F.col("unixReviewTime").between(FIRST_SECOND, LAST_SECOND))
    day = F.date_from_unix_date(F.expr("cast(floor(unixReviewTime / 86400D) as int)"))
    daily = tx.word_summaries(tx.tokenize_reviews(dated, "reviewText").withColumn("day", day), ["day"])
    stored = persist_result(daily, "daily-words").withColumn("month", F.trunc("day", "month"))
    return tx.top_words_from_summaries(stored, ["month"], N_WORDS)


def _rating_study(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The regressions of ``y`` on each top word's relative frequency, in each group of ``by``.

    ``counted`` holds stored rows ``y, z, n_distinct, words``, so that counting the vocabulary,
    the frequencies and the corpus moments read columns and tokenise nothing again."""
    words = counted.select(*by, "y", "z", "n_distinct", F.inline("words"))
    counts = words.groupBy(*by, "word").agg(F.sum("_occ").alias("count"))
    # Without groups the vocabulary is a bounded table and is broadcast.
    vocabulary = tx.top_vocabulary_by(counts, by, N_WORDS) if by else F.broadcast(tx.top_vocabulary(counts, N_WORDS))
    freqs = words.join(vocabulary.select(*by, "word"), [*by, "word"], "left_semi")
    return fit_words(counted, freqs.withColumn("x", F.col("_occ") / F.col("n_distinct")), N_WORDS, by=by)


def _counted_reviews(reviews: DataFrame, *keep: str) -> DataFrame:
    """Reviews with the words of their texts counted, written once and read back."""
    counted = tx.count_in_reviews(tx.tokenize_reviews(reviews, "reviewText"))
    rating, control = F.col("overall").alias("y"), F.col("verified").cast("double").alias("z")
    return persist_result(counted.select(*keep, rating, control, "n_distinct", "words"), "counted-reviews")


def word_rating_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary word: regression of rating on relative frequency, without and with
    verified purchase as control, with one-sided p-values and Bonferroni correction."""
    return _rating_study(_counted_reviews(text_reviews(spark, tables_dir)))


def word_rating_tests_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study of ``word_rating_tests`` for each product category on its own.

    A review counts once in every category of its product; categories have vocabularies and
    corpus moments of their own. Reviews without a category take no part.
    """
    groups = read_table(spark, tables_dir, "item_categories").select("asin", "category")
    groups = groups.where(F.col("category").isNotNull()).distinct()
    counted = _counted_reviews(text_reviews(spark, tables_dir, "asin"), "asin")
    return _rating_study(counted.join(groups, "asin"), ["category"])


def word_rating_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four top-20 lists of words associated with rating; written, then returned."""
    lists = top_associations(word_rating_tests(spark, tables_dir), TOP_K)
    return persist_result(lists, "word_rating_association")
