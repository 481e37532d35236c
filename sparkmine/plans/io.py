"""Writing job outputs to the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned) and return the path."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def persist_result(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job result to a fresh folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    # Folders are named by copies of the columns: a folder name can't tell blank from null.
    folders = {f"by_{c}": F.col(c) for c in partition_by}
    path = write_table(df.withColumns(folders), work_dir(spark, name), list(folders))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_outcomes(df: DataFrame, path: str) -> DataFrame:
    """Write rows in one folder for each value of ``status`` and return all of them.

    Reading the whole folder with a known schema also works when an outcome has no rows."""
    write_table(df, path, ["status"])
    return df.sparkSession.read.schema(df.schema).parquet(path)
