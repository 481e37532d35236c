import datetime
from pathlib import Path

from sparkmine.streaming import reviews as rs
from sparkmine.streaming import transactions as ts
from sparkmine.streaming.sinks import fold_updates, read_appended, read_last_batch, read_latest_per_key

# Invented transaction lines landing in two waves.
WAVE1 = ["txn_id,kind,user_id,amount", "1,w,u1,10", "2,w,u2,20", "3,w,u1,N/A"]
WAVE2 = ["4,w,u1,30", "5,w,u3,5", "", "6,w,u2,-4"]


def land(spark, root, wave, lines, start_id):
    rows = [(start_id + i, "f.csv", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line string")
    df.repartition(2).write.mode("overwrite").parquet(f"{root}/landing/w{wave}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_txn_lines_restart_without_loss_or_duplicates(spark, scratch_dir):
    root = scratch_dir
    src, ckpt = f"{root}/landing/w*", f"{root}/ckpt"
    land(spark, root, 0, WAVE1, 1)
    run(ts.start_txn_lines(spark, src, f"{root}/typed", f"{root}/bad", ckpt))
    run(ts.start_txn_lines(spark, src, f"{root}/typed", f"{root}/bad", ckpt))  # nothing new
    land(spark, root, 1, WAVE2, 100)
    run(ts.start_txn_lines(spark, src, f"{root}/typed", f"{root}/bad", ckpt))
    typed = sorted(tuple(r) for r in read_appended(spark, f"{root}/typed").select(
        "line_id", "key", "value").collect())
    assert typed == [(2, "u1", 10.0), (3, "u2", 20.0), (100, "u1", 30.0), (101, "u3", 5.0),
                     (103, "u2", -4.0)]
    bad = sorted(r["line_id"] for r in read_appended(spark, f"{root}/bad").collect())
    assert bad == [1, 4, 102]


def test_running_stats_equal_batch(spark, scratch_dir):
    root = scratch_dir
    src = f"{root}/landing/w*"
    land(spark, root, 0, WAVE1, 1)
    run(ts.start_txn_stats_by_user(spark, src, f"{root}/by_user", f"{root}/c1"))
    run(ts.start_sampled_txn_stats(spark, src, f"{root}/all", f"{root}/c2", fraction=1.0))
    land(spark, root, 1, WAVE2, 100)
    run(ts.start_txn_stats_by_user(spark, src, f"{root}/by_user", f"{root}/c1"))
    run(ts.start_sampled_txn_stats(spark, src, f"{root}/all", f"{root}/c2", fraction=1.0))
    by_user = {r["key"]: (r["n"], r["total"]) for r in
               read_latest_per_key(spark, f"{root}/by_user", ["key"]).collect()}
    assert by_user == {"u1": (2, 40.0), "u2": (2, 16.0), "u3": (1, 5.0)}
    total = read_last_batch(spark, f"{root}/all").first()
    assert total["n"] == 5 and total["mean"] == 61.0 / 5


def test_feed_upsert_late_record_never_wins(spark, scratch_dir):
    root = scratch_dir
    t0 = datetime.datetime(2018, 10, 1)
    base = spark.createDataFrame([("A", "R", 2.0, 50)], "asin string, reviewerID string, "
                                 "overall double, unixReviewTime bigint")
    for c in ["verified", "reviewTime", "reviewerName", "summary", "reviewText", "vote"]:
        base = base.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None)
                               .cast("boolean" if c == "verified" else "string"))
    rs.init_review_table(base, f"{root}/table")
    waves = [['{"asin":"A","reviewerID":"R","overall":5.0,"unixReviewTime":100}'],
             ['{"asin":"A","reviewerID":"R","overall":1.0,"unixReviewTime":60}', "{broken"]]
    for w, lines in enumerate(waves):
        rows = [(w * 10 + i, t0, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string") \
            .write.mode("overwrite").parquet(f"{root}/landing/w{w}")
        run(rs.start_feed_upsert(spark, f"{root}/landing/w*", f"{root}/table", f"{root}/ckpt"))
    rows = rs.read_review_table(spark, f"{root}/table").collect()
    assert [(r["overall"], r["unixReviewTime"]) for r in rows] == [(5.0, 100)]


def test_compaction_keeps_the_table_and_later_changes(spark, scratch_dir):
    """Made-up feed lines; folding twice in a row with the same batches changes nothing."""
    table = f"{scratch_dir}/table"
    rs.init_review_table(spark.createDataFrame([], rs.REVIEW_SCHEMA), table)
    rs.compact_review_table(spark, table)
    for wave, (item, stars) in enumerate([("A", 5.0), ("B", 4.0), ("A", 1.0)]):
        line = f'{{"asin":"{item}","reviewerID":"R","overall":{stars},"unixReviewTime":{100 - wave}}}'
        spark.createDataFrame([(wave, datetime.datetime(2018, 10, 1), line)], "line_id bigint, received_at timestamp, line string") \
            .write.parquet(f"{scratch_dir}/landing/w{wave}")
        run(rs.start_feed_upsert(spark, f"{scratch_dir}/landing/w*", table, f"{scratch_dir}/ckpt"))
        if wave < 2:
            before = sorted(map(tuple, rs.read_review_table(spark, table).select("asin", "overall").collect()))
            rs.compact_review_table(spark, table)
            rs.compact_review_table(spark, table)
            assert sorted(map(tuple, rs.read_review_table(spark, table).select("asin", "overall").collect())) == before
    assert sorted((r["asin"], r["overall"]) for r in rs.read_review_table(spark, table).collect()) == [("A", 5.0), ("B", 4.0)]


def test_keyed_state_lies_on_disk_and_updates_fold(spark, scratch_dir):
    """Folding between two runs changes nothing that is read, nor what later batches add."""
    src, log, folded = f"{scratch_dir}/landing/w*", f"{scratch_dir}/by_user", f"{scratch_dir}/folded"
    for wave, lines in enumerate([WAVE1, WAVE2, ["7,w,u3,1"]]):
        land(spark, scratch_dir, wave, lines, 100 * wave)
        run(ts.start_txn_stats_by_user(spark, src, log, f"{scratch_dir}/ckpt"))
        whole = sorted(map(tuple, read_latest_per_key(spark, log, ["key"]).collect()))
        if wave:
            assert sorted(map(tuple, read_latest_per_key(spark, log, ["key"], folded).collect())) == whole
        fold_updates(spark, log, folded, ["key"])
        assert sorted(map(tuple, read_latest_per_key(spark, log, ["key"], folded).collect())) == whole
    state = {p.suffix for p in Path(f"{scratch_dir}/ckpt/state").rglob("*") if p.is_file()}
    assert state & {".zip", ".changelog"} and ".delta" not in state


def test_times_too_large_for_a_date_count_under_the_null_day(spark, scratch_dir):
    """Made-up feed lines; the second gives its time in microseconds."""
    lines = [f'{{"asin":"A","reviewerID":"R","overall":4.0,"unixReviewTime":{t}}}' for t in (86_400, 1_500_000_000_000_000)]
    rows = [(i, datetime.datetime(2018, 10, 1), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string").write.parquet(f"{scratch_dir}/landing/w0")
    run(rs.start_daily_item_ratings(spark, f"{scratch_dir}/landing/w*", f"{scratch_dir}/daily", f"{scratch_dir}/ckpt"))
    got = {r["day"]: (r["n"], r["mean"]) for r in read_latest_per_key(spark, f"{scratch_dir}/daily", ["asin", "day"]).collect()}
    assert got == {datetime.date(1970, 1, 2): (1, 4.0), None: (1, 4.0)}
