import math

from pyspark.sql import functions as F

from sparkmine.functions.hashing import hash_threshold, key_hash
from sparkmine.operators import sampling
from sparkmine.operators.stats import moment_stats
from sparkmine.sources.transactions import invalid_transactions, valid_transactions

# Small invented transaction log: key in field 2, amount last.
SIX = ["1,d,u1,10", "2,d,u2,20", "3,d,u1,30", "4,d,u3,100", "5,d,u4,-5", "6,d,u2,40"]


def lines_df(spark, lines):
    rows = [(i + 1, "f.csv", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line string")


def stats_row(df):
    r = df.first()
    return r["n"], r["mean"], r["stddev"]


def test_parse_keeps_valid_and_quarantines_the_rest(spark):
    odd = ["txn_id,kind,user_id,amount", "", "  7,w,u9,12.5 \r", "8,w, u9,3", "9,w,u9,N/A",
           "10,w,u9,12..5", "11,w,u9,", "12,w,u9,12,50", "13,w", "14,r,u9,-4.757e+01",
           "\t15,d,u9,55\t", "16,w,u9,memo,7", "17,w,u9,+.5"]
    df = lines_df(spark, odd)
    valid = {r["line_id"]: (r["key"], r["value"]) for r in valid_transactions(df).collect()}
    assert valid == {3: ("u9", 12.5), 4: (" u9", 3.0), 8: ("u9", 50.0), 10: ("u9", -47.57),
                     11: ("u9", 55.0), 12: ("u9", 7.0), 13: ("u9", 0.5)}
    bad = {r["line_id"] for r in invalid_transactions(df).collect()}
    assert bad == {1, 2, 5, 6, 7, 9}
    assert len(valid) + len(bad) == len(odd)


def test_moment_stats_population_and_empty(spark):
    txn = valid_transactions(lines_df(spark, SIX))
    r = moment_stats(txn, "value").first()
    assert (r["n"], r["total"], r["sum_sq"]) == (6, 195.0, 13025.0)
    assert math.isclose(r["stddev"], 33.385376, rel_tol=1e-6)
    empty = moment_stats(txn.where("false"), "value").first()
    assert empty["n"] == 0 and empty["mean"] is None and empty["stddev"] is None


def test_key_hash_values(spark):
    df = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",)], "k string")
    got = {r["k"]: r["h"] / 2 ** 32 for r in df.select("k", key_hash("k", 42).alias("h")).collect()}
    assert round(got["u2"], 4) == 0.2069 and round(got["u1"], 4) == 0.2114
    assert round(got["u3"], 4) == 0.2397 and round(got["u4"], 4) == 0.8831


def test_hash_sampler_fixture_and_nesting(spark):
    txn = valid_transactions(lines_df(spark, SIX))
    assert stats_row(sampling.sampled_stats_hash(txn, "key", "value", 0.5))[:2] == (5, 40.0)
    n, mean, sd = stats_row(sampling.sampled_stats_hash(txn, "key", "value", 0.21))
    assert (n, mean) == (2, 30.0) and math.isclose(sd, 10.0)
    small = {r["key"] for r in sampling.sample_keys_hash(txn, "key", 0.21).collect()}
    large = {r["key"] for r in sampling.sample_keys_hash(txn, "key", 0.5).collect()}
    assert small <= large
    assert hash_threshold(0.5) == 2 ** 31


def test_exact_sampler_fixture(spark):
    txn = valid_transactions(lines_df(spark, SIX))
    n, mean, sd = stats_row(sampling.sampled_stats_exact(txn, "key", "value", 0.5))
    assert (n, mean) == (4, 25.0) and math.isclose(sd, 11.180340, rel_tol=1e-6)
    n, mean, sd = stats_row(sampling.sampled_stats_exact(txn, "key", "value", 0.2))
    assert n == 0 and mean is None and sd is None
    assert stats_row(sampling.sampled_stats_exact(txn, "key", "value", 1.0))[:2] == (6, 32.5)


def test_exact_sampler_matches_brute_force_with_small_buckets(spark):
    keys = [f"k{i}" for i in range(300)]
    rows = [(i, k, float(i % 7)) for i, k in enumerate(keys * 2)]
    df = spark.createDataFrame(rows, "line_id bigint, key string, value double")
    hashed = {r["key"]: r["h"] for r in df.select("key", key_hash("key", 7).alias("h"))
              .distinct().collect()}
    for fraction in (0.0, 0.013, 0.1, 0.5, 1.0):
        want = sorted(hashed, key=lambda k: (hashed[k], k))[:math.floor(fraction * 300)]
        # Few hash buckets force whole-bucket and boundary-bucket paths alike.
        got = sampling.exact_sample_keys(df, "key", fraction, seed=7, bucket_bits=3)
        assert sorted(r["key"] for r in got.collect()) == sorted(want)
        rows_got = sampling.sample_keys_exact(df, "key", fraction, seed=7)
        assert rows_got.count() == 2 * len(want)


def test_whole_keys_only(spark):
    rows = [(i, f"u{i % 37}", 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "line_id bigint, key string, value double").repartition(5)
    counts = sampling.sample_keys_hash(df, "key", 0.3).groupBy("key").count()
    assert all(r["count"] == len([i for i in range(2000) if f"u{i % 37}" == r["key"]])
               for r in counts.collect())
    assert counts.where(F.col("count") == 0).count() == 0


def test_amount_before_a_line_terminator_is_invalid(spark):
    """Made-up lines: U+0085, U+2028 and a form feed after the amount are neither blanks nor digits."""
    lines = spark.createDataFrame([(i, "f", f"1,d,u1,12{end}") for i, end in enumerate(["", "\n", "\x85", " ", "\f"])],
                                  "line_id long, source_file string, line string")
    assert sorted(r["line_id"] for r in valid_transactions(lines).collect()) == [0, 1]
    assert sorted(r["line_id"] for r in invalid_transactions(lines).collect()) == [2, 3, 4]
