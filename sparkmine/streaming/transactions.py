"""Streaming jobs over transaction-log files (Parquet with line_id, source_file, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sparkmine.functions.hashing import in_hash_sample
from sparkmine.sources.transactions import parse_transactions, stream_transaction_files
from sparkmine.streaming.sinks import start_batches, write_batch

TXN_LINE_SCHEMA = StructType([StructField("line_id", LongType()),
                              StructField("source_file", StringType()),
                              StructField("line", StringType())])


def txn_line_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw transaction lines from Parquet files landing in ``source_dir``.

    A micro-batch takes all files that have landed, or ``max_files_per_trigger`` of them."""
    reader = spark.readStream.schema(TXN_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_txn_lines(spark: SparkSession, source_dir: str, sink_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, key_col: int = 2,
                    available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse each micro-batch of lines into typed rows (line_id, key, value) appended to
    ``sink_dir`` and quarantine invalid lines (line_id, source_file, line) once."""
    parsed = parse_transactions(txn_line_stream(spark, source_dir, max_files_per_trigger), key_col)
    return _start_split(parsed, ["line_id", "key", "value"], ["line_id", "source_file", "line"],
                        sink_dir, quarantine_dir, checkpoint_dir, available_now)


def start_txn_files(spark: SparkSession, files_dir: str, sink_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, key_col: int = 2, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load transaction text files as they arrive below ``files_dir``: typed rows (source_file,
    key, value) go to ``sink_dir``, invalid lines (source_file, line) to ``quarantine_dir``."""
    lines = stream_transaction_files(spark, files_dir, max_files_per_trigger)
    return _start_split(parse_transactions(lines, key_col), ["source_file", "key", "value"],
                        ["source_file", "line"], sink_dir, quarantine_dir, checkpoint_dir,
                        available_now)


def _start_split(parsed: DataFrame, typed: list[str], invalid: list[str], sink_dir: str,
                 quarantine_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Write the valid and the invalid lines of each micro-batch to their own sinks."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where("is_valid").select(*typed), sink_dir, batch_id)
            write_batch(batch.where(~F.col("is_valid")).select(*invalid), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(parsed, checkpoint_dir, handle, available_now=available_now)


def start_sampled_txn_stats(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str, fraction: float = 0.02, seed: int = 42,
                            key_col: int = 2, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running n, mean and population stddev over the hash sample of keys.

    A global streaming aggregate: its state is one fixed-size buffer (count, mean, M2), never
    rows or keys. The result is emitted after every micro-batch."""
    parsed = parse_transactions(txn_line_stream(spark, source_dir, max_files_per_trigger), key_col)
    sampled = parsed.where(F.col("is_valid") & in_hash_sample("key", fraction, seed))
    stats = sampled.agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                        F.stddev_pop("value").alias("stddev"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    return start_batches(stats, checkpoint_dir, handle, "complete", available_now)


def start_txn_stats_by_user(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str, key_col: int = 2,
                            available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running per-key n, total, sum_sq, mean and population stddev; each micro-batch
    appends the keys it changed to a keyed update log (read with ``read_latest_per_key``)."""
    parsed = parse_transactions(txn_line_stream(spark, source_dir, max_files_per_trigger), key_col)
    stats = parsed.where("is_valid").groupBy("key").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("sum_sq"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    return start_batches(stats, checkpoint_dir, handle, "update", available_now)
