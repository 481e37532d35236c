"""Jobs over the transaction log ``txn_lines`` (line_id, source_file, line).

Every job starts from the same validation: trim, split on commas, key = field ``key_col``,
value = last field when it is a decimal number. Parsing is a narrow projection fused into the
Parquet scan, so the log is read once per job and never shuffled for validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators import sampling
from sparkmine.operators.stats import moment_stats
from sparkmine.plans.io import write_outcomes
from sparkmine.session import work_dir
from sparkmine.sources.tables import read_table
from sparkmine.sources.transactions import (invalid_transactions, parse_transactions,
                                             read_transaction_files, valid_transactions)

KEY_COL = 2
SEED = 42
FRACTION = 0.02
DEMO_FRACTIONS = (0.02, 0.005)

# DuckDB: the valid transactions of txn_lines (key = third field, value = last field).
VALID_TXN_SQL = r"""
WITH split_lines AS (
  SELECT line_id, source_file, line,
         string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS f
  FROM txn_lines),
checked AS (
  SELECT *, coalesce(len(f) > 2 AND regexp_full_match(f[-1],
         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS ok
  FROM split_lines),
txn AS (SELECT line_id, f[3] AS key, CAST(f[-1] AS DOUBLE) AS value FROM checked WHERE ok)
"""


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions ``line_id, key, value`` of the log."""
    return valid_transactions(read_table(spark, tables_dir, "txn_lines"), KEY_COL)


PARSE_TXN_LINES_SQL = VALID_TXN_SQL + "SELECT line_id, key, value FROM txn"


def parse_txn_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Validate the log in one pass and write it once, split by outcome into ``typed``
    (line_id, key, value) and ``quarantine`` (line_id, source_file, line) partitions.
    Valid plus quarantined lines equal the input."""
    parsed = parse_transactions(read_table(spark, tables_dir, "txn_lines"), KEY_COL)
    ok = F.col("is_valid")
    split = parsed.select(
        "line_id", F.when(ok, F.col("key")).alias("key"), F.when(ok, F.col("value")).alias("value"),
        F.when(~ok, F.col("source_file")).alias("source_file"),
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, "typed").otherwise("quarantine").alias("status"))
    return write_outcomes(split, out_dir)


def parse_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions, written together with the quarantine of invalid lines."""
    written = parse_txn_log(spark, tables_dir, work_dir(spark, "parse_txn_lines"))
    return written.where("status = 'typed'").select("line_id", "key", "value")


INVALID_TXN_LINES_SQL = VALID_TXN_SQL + "SELECT line_id, source_file, line FROM checked WHERE NOT ok"


def invalid_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: lines failing validation, with their file and raw text."""
    return invalid_transactions(read_table(spark, tables_dir, "txn_lines"), KEY_COL)


TXN_MOMENT_STATS_SQL = VALID_TXN_SQL + """
SELECT count(value) AS n, sum(value) AS total, sum(value * value) AS sum_sq, avg(value) AS mean,
       stddev_pop(value) AS stddev FROM txn"""


def txn_moment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, total, sum_sq, mean, population stddev of all valid amounts."""
    return moment_stats(transactions(spark, tables_dir), "value")


TXN_MOMENT_STATS_BY_USER_SQL = VALID_TXN_SQL + """
SELECT key, count(value) AS n, sum(value) AS total, sum(value * value) AS sum_sq,
       avg(value) AS mean, stddev_pop(value) AS stddev FROM txn GROUP BY key"""


def txn_moment_stats_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key n, total, sum_sq, mean and population stddev."""
    return moment_stats(transactions(spark, tables_dir), "value", by=["key"])


DISTINCT_TXN_USERS_SQL = VALID_TXN_SQL + """
SELECT count(DISTINCT key) AS keys, count(*) AS lines FROM txn"""


def distinct_txn_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct keys and valid lines. Counted as one partial aggregate per key
    followed by a global sum, so no task sees more than one row per key."""
    per_key = transactions(spark, tables_dir).groupBy("key").agg(F.count("*").alias("_n"))
    return per_key.agg(F.count("*").alias("keys"), F.coalesce(F.sum("_n"), F.lit(0))
                       .cast("bigint").alias("lines"))


def approx_distinct_txn_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys (1% relative standard error), fixed memory."""
    txn = transactions(spark, tables_dir)
    return txn.agg(F.approx_count_distinct("key", rsd=0.01).cast("bigint").alias("approx_keys"))


TOP_TXN_USERS_SQL = VALID_TXN_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, key) AS rank, key, count(*) AS n,
       sum(value) AS total FROM txn GROUP BY key ORDER BY rank LIMIT 100"""


def top_txn_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k keys with most transactions (ties by key): rank, key, n, total."""
    per_key = transactions(spark, tables_dir).groupBy("key").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))
    top = per_key.orderBy(F.desc("n"), F.asc("key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("key"))).cast("bigint")
    return top.select(rank.alias("rank"), "key", "n", "total")


def _hash_sql(fraction: float) -> str:
    return VALID_TXN_SQL + f""",
hashed AS (SELECT *, ('0x' || substr(md5('{SEED}:' || key), 1, 8))::BIGINT AS h FROM txn),
sample AS (SELECT * FROM hashed WHERE h < floor({fraction} * 4294967296))
"""


def _exact_sql(fraction: float) -> str:
    return VALID_TXN_SQL + f""",
hashed AS (SELECT *, ('0x' || substr(md5('{SEED}:' || key), 1, 8))::BIGINT AS h FROM txn),
keys AS (SELECT DISTINCT key, h FROM hashed),
chosen AS (SELECT key FROM keys ORDER BY h, key
           LIMIT (SELECT CAST(floor({fraction} * count(*)) AS BIGINT) FROM keys)),
sample AS (SELECT * FROM hashed WHERE key IN (SELECT key FROM chosen))
"""


SAMPLE_KEYS_HASH_SQL = _hash_sql(FRACTION) + "SELECT line_id, key, value, h FROM sample"


def sample_keys_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction of the keys in the 2% seeded hash sample, with the key hash."""
    return _hash_rows(transactions(spark, tables_dir), FRACTION)


def _hash_rows(txn: DataFrame, fraction: float) -> DataFrame:
    return sampling.sample_keys_hash(txn, "key", fraction, SEED).select("line_id", "key",
                                                                         "value", "h")


SAMPLE_KEYS_EXACT_SQL = _exact_sql(FRACTION) + "SELECT line_id, key, value, h FROM sample"


def sample_keys_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction of an exact 2% sample of keys (smallest seeded hashes)."""
    txn = transactions(spark, tables_dir)
    return sampling.sample_keys_exact(txn, "key", FRACTION, SEED).select("line_id", "key",
                                                                          "value", "h")


SAMPLED_TXN_STATS_HASH_SQL = _hash_sql(FRACTION) + """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS stddev FROM sample"""


def sampled_txn_stats_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, population stddev over all transactions of the 2% hash sample of keys."""
    sampled = _hash_rows(transactions(spark, tables_dir), FRACTION)
    return sampling.sample_stats(sampled, "key", "value").drop("keys")


SAMPLED_TXN_STATS_EXACT_SQL = _exact_sql(FRACTION) + """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS stddev FROM sample"""


def sampled_txn_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, population stddev over all transactions of the exact 2% key sample."""
    txn = transactions(spark, tables_dir)
    sampled = sampling.sample_keys_exact(txn, "key", FRACTION, SEED, hash_col=None)
    return sampling.sample_stats(sampled, "key", "value").drop("keys")


SAMPLED_TXN_STATS_BY_USER_SQL = _hash_sql(FRACTION) + """
SELECT key, count(value) AS n, sum(value) AS total, avg(value) AS mean,
       stddev_pop(value) AS stddev FROM sample GROUP BY key"""


def sampled_txn_stats_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key statistics for the keys of the 2% hash sample."""
    sampled = _hash_rows(transactions(spark, tables_dir), FRACTION)
    return sampled.groupBy("key").agg(F.count("value").alias("n"),
                                      F.sum("value").alias("total"),
                                      F.avg("value").alias("mean"),
                                      F.stddev_pop("value").alias("stddev"))


SAMPLER_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({sql} SELECT '{name}' AS sampler, CAST({fr} AS DOUBLE) AS fraction, "
    f"count(DISTINCT key) AS keys, count(value) AS n, avg(value) AS mean, "
    f"stddev_pop(value) AS stddev FROM sample)"
    for fr in DEMO_FRACTIONS for name, sql in (("exact", _exact_sql(fr)), ("hash", _hash_sql(fr))))


def sampler_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both samplers at fractions 2% and 0.5%: sampler, fraction, keys, n, mean, stddev."""
    return sampling.compare_samplers(transactions(spark, tables_dir), "key", "value", DEMO_FRACTIONS, SEED)


SAMPLING_ERROR_SQL = VALID_TXN_SQL + f""",
users AS (SELECT key, sum(value) AS total, count(*) AS n FROM txn GROUP BY key),
fractions AS (SELECT unnest({list(DEMO_FRACTIONS)})::DOUBLE AS fraction),
means AS (SELECT fraction, seed, sum(total) / sum(n) AS mean FROM users, range(1, 101) s(seed), fractions
  WHERE ('0x' || substr(md5(seed || ':' || key), 1, 8))::BIGINT < floor(fraction * 4294967296)
  GROUP BY fraction, seed),
truth AS (SELECT avg(value) AS true_mean FROM txn)
SELECT fraction, count(mean) AS samples, any_value(true_mean) AS true_mean,
       avg(mean) AS mean_estimate, sqrt(avg((mean - true_mean) ** 2)) AS rmse
FROM fractions LEFT JOIN means USING (fraction), truth GROUP BY fraction"""


def sampling_error_by_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the mean amount in samples of users, over 100 seeds at 2% and 0.5%."""
    return sampling.sampling_error(transactions(spark, tables_dir), "key", "value", DEMO_FRACTIONS)


def load_txn_files(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of transaction text files and report on each: source_file, lines read,
    valid lines, total of their amounts (NULL without any).

    Typed rows (source_file, key, value) and the quarantine (source_file, line) are written to
    ``out_dir`` as partitions ``typed`` and ``quarantine`` of ``status``."""
    parsed = parse_transactions(read_transaction_files(spark, files_dir), KEY_COL)
    ok = F.col("is_valid")
    written = write_outcomes(parsed.select(
        "source_file", "key", "value", F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, "typed").otherwise("quarantine").alias("status")), out_dir)
    return written.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status") == "typed").alias("valid"),
        F.sum("value").alias("total"))
