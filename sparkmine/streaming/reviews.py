"""Streaming jobs over review-feed files (Parquet with line_id, received_at, line)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sparkmine.functions.text import review_tokens
from sparkmine.operators.merge import MERGE_KEYS, MERGE_ORDER, upsert_latest
from sparkmine.operators.relational import latest_per_key
from sparkmine.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, parse_review_lines
from sparkmine.streaming.sinks import start_batches, write_batch

FEED_LINE_SCHEMA = StructType([StructField("line_id", LongType()),
                               StructField("received_at", TimestampType()),
                               StructField("line", StringType())])
FEED_COLUMNS = ["line_id", "received_at"] + REVIEW_COLUMNS


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw feed lines from Parquet files landing in ``source_dir``.

    A micro-batch takes all files that have landed, or ``max_files_per_trigger`` of them."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_feed_ingest(spark: SparkSession, source_dir: str, sink_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate each micro-batch: typed records appended to ``sink_dir``, malformed lines
    (line_id, received_at, line) to ``quarantine_dir``, each exactly once. No watermark, so
    late records are never dropped."""
    parsed = parse_review_lines(feed_stream(spark, source_dir, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where("is_valid").select(*FEED_COLUMNS), sink_dir, batch_id)
            write_batch(batch.where(~F.col("is_valid")).select("line_id", "received_at", "line"),
                        quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(parsed, checkpoint_dir, handle, available_now=available_now)


def start_feed_upsert(spark: SparkSession, source_dir: str, table_dir: str,
                      checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of valid feed records into the review table at ``table_dir``.

    The table is kept merge-on-read: each batch, reduced to its latest record per
    (asin, reviewerID), is written as a change set ``changes/batch_id=<n>``; readers resolve
    base plus change sets with the same latest-wins rule (``read_review_table``). The rule is
    a maximum, so arrival order never matters: a late record cannot replace a newer one, and a
    replayed batch rewrites its own change set only.
    """
    parsed = parse_review_lines(feed_stream(spark, source_dir, max_files_per_trigger)).where("is_valid")
    usable = parsed.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull()
                          & F.col("overall").isNotNull() & F.col("unixReviewTime").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = latest_per_key(batch.select(*REVIEW_COLUMNS), MERGE_KEYS, MERGE_ORDER,
                                 cols=REVIEW_COLUMNS)
        write_batch(changes.select(*REVIEW_COLUMNS), f"{table_dir}/changes", batch_id)

    return start_batches(usable, checkpoint_dir, handle, available_now=available_now)


def init_review_table(reviews: DataFrame, table_dir: str) -> None:
    """Write the starting review table as the base of a merge-on-read table."""
    _write_base(reviews, table_dir, -1)


def _write_base(reviews: DataFrame, table_dir: str, upto: int) -> None:
    """A base holds all change sets up to the batch ``upto``, which its folder names."""
    reviews.select(*REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/base/upto={upto}")


def _later_changes(spark: SparkSession, table_dir: str, last: Column) -> DataFrame | None:
    """Change sets after the batch ``last``; None before the first one is written."""
    try:
        changes = spark.read.schema(f"{REVIEW_SCHEMA}, batch_id bigint").parquet(f"{table_dir}/changes")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return changes.where(F.col("batch_id") > last)


def _bases(spark: SparkSession, table_dir: str) -> tuple[DataFrame, Column]:
    """All bases, and the batch up to which the last one goes."""
    bases = spark.read.schema(f"{REVIEW_SCHEMA}, upto bigint").parquet(f"{table_dir}/base")
    return bases, F.coalesce(bases.select(F.max("upto")).scalar(), F.lit(-1))


def read_review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current review table: the last base and the change sets since, latest per pair."""
    bases, last = _bases(spark, table_dir)
    base = bases.where(F.col("upto") == last).select(*REVIEW_COLUMNS)
    changes = _later_changes(spark, table_dir, last)
    return upsert_latest(base, base.limit(0) if changes is None else changes.select(*REVIEW_COLUMNS))


def compact_review_table(spark: SparkSession, table_dir: str) -> None:
    """Fold the change sets so far into a new base, so that reads resolve only later ones.

    Run it while no stream writes to the table. Older bases and change sets stay for readers
    that have begun with them. Without later change sets the last base stays as it is."""
    changes = _later_changes(spark, table_dir, _bases(spark, table_dir)[1])
    upto = None if changes is None else changes.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        _write_base(read_review_table(spark, table_dir), table_dir, upto)


def start_feed_word_count(spark: SparkSession, source_dir: str, sink_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running review-token counts of valid feed records; each micro-batch appends the
    changed counts to a keyed update log (read with ``read_latest_per_key``)."""
    parsed = parse_review_lines(feed_stream(spark, source_dir, max_files_per_trigger))
    texts = parsed.where(F.col("is_valid") & F.col("reviewText").isNotNull())
    counts = (texts.select(F.explode(review_tokens("reviewText")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    return start_batches(counts, checkpoint_dir, handle, "update", available_now)


def start_daily_item_ratings(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running per-product, per-UTC-day review count and mean rating. There is no watermark:
    a late record updates its own day however old it is. State grows with (product, day). Times
    too large for a date, such as milliseconds, count under the NULL day."""
    parsed = parse_review_lines(feed_stream(spark, source_dir, max_files_per_trigger))
    rows = parsed.where(F.col("is_valid") & F.col("asin").isNotNull()
                        & F.col("overall").isNotNull() & F.col("unixReviewTime").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).try_cast("int"))
    daily = rows.groupBy("asin", day.alias("day")).agg(F.count("*").alias("n"),
                                                       F.avg("overall").alias("mean"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    return start_batches(daily, checkpoint_dir, handle, "update", available_now)
