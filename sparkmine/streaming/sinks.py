"""Idempotent per-batch sinks and readers for them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that keys beyond the memory of an
    executor lie on its disk. A provider that the session names itself stays."""
    if spark.conf.get(STATE_PROVIDER, ""):
        yield
        return
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER)


def start_batches(df: DataFrame, checkpoint_dir: str, handler, output_mode: str = "append",
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a per-micro-batch ``handler(batch_df, batch_id)`` and a checkpoint.

    ``available_now`` processes everything present and stops (a scheduled incremental run);
    otherwise the query keeps running on Spark's default trigger. State is kept on disk; a query
    that resumes from an older checkpoint goes on with the provider named there."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(df.sparkSession):
        return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``<path>/batch_id=<batch_id>``, replacing an earlier attempt
    of the same batch, so replays after a failure are idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows appended to a per-batch sink (the ``batch_id`` column is dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def read_latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                        folded_path: str | None = None) -> DataFrame:
    """Resolve a keyed update log: for each key, the row written by the latest batch.

    Update-mode streaming aggregates emit the new value of every key they change; keeping
    the latest emitted row per key gives the current result table. With ``folded_path``, written
    by ``fold_updates``, only batches after the folded ones are read from the log.
    """
    log = spark.read.parquet(path)
    if folded_path is not None:
        folded = spark.read.parquet(folded_path)
        last = folded.select(F.max("batch_id")).scalar()
        log = folded.where(F.col("batch_id") == last).unionByName(log.where(F.col("batch_id") > last))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct("batch_id", *values)).alias("_v")
    latest = log.groupBy(*keys).agg(best)
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_last_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the most recent batch of a complete-mode sink."""
    log = spark.read.parquet(path)
    last = log.select(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == last).drop("batch_id")


def fold_updates(spark: SparkSession, path: str, folded_path: str, keys: Sequence[str]) -> int | None:
    """Write the current row of every key of an update log to a new folder, as one batch.

    The rows go to ``<folded_path>/batch_id=<n>``, where n is the log's last batch, which is
    returned (None for a log without batches). ``read_latest_per_key`` over the new folder and
    over later batches gives the same table as over the whole log, which stays untouched."""
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if last is not None:
        write_batch(read_latest_per_key(spark, path, keys), folded_path, last)
    return last
