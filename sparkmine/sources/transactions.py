"""Transaction logs: comma-separated lines ``txn_id,kind,user,...,amount`` with no quoting.

A line is trimmed of leading and trailing blanks (space, tab, CR, LF) and split on every comma.
It is valid when it has more than ``key_col`` fields and its last field is a decimal number.
The key is field ``key_col`` exactly as written; the value is the last field as a double.
Invalid lines (headers, short lines, ``N/A`` amounts, ...) are kept apart as a quarantine so
that valid plus quarantined lines always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BLANKS = " \t\r\n"
# Optional sign, digits with an optional point and fraction, optional exponent. Unlike "$", "\z"
# doesn't match before a line terminator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_transactions(lines: DataFrame, key_col: int = 2, line: str = "line") -> DataFrame:
    """Add ``key``, ``value`` and ``is_valid`` to a DataFrame of raw lines (narrow, no shuffle).

    The split fields are projected once and the three results derived from them, so each
    line is trimmed, split and pattern-matched a single time."""
    fields = F.split(F.btrim(F.col(line), F.lit(LINE_BLANKS)), ",", -1)
    staged = lines.withColumn("_fields", fields).withColumn("_last",
                                                            F.element_at("_fields", -1))
    ok = F.coalesce((F.size("_fields") > key_col) & F.col("_last").rlike(DECIMAL_PATTERN),
                    F.lit(False))
    staged = staged.withColumn("is_valid", ok)
    return staged.withColumns({
        "key": F.when(F.col("is_valid"), F.try_element_at("_fields", F.lit(key_col + 1))),
        "value": F.when(F.col("is_valid"), F.col("_last").try_cast("double")),
    }).drop("_fields", "_last")


def valid_transactions(lines: DataFrame, key_col: int = 2) -> DataFrame:
    """Typed rows ``line_id, key, value`` of the valid lines of a ``txn_lines``-shaped table."""
    parsed = parse_transactions(lines, key_col)
    return parsed.where("is_valid").select("line_id", "key", "value")


def invalid_transactions(lines: DataFrame, key_col: int = 2) -> DataFrame:
    """The quarantine: ``line_id, source_file, line`` of every line that fails validation."""
    parsed = parse_transactions(lines, key_col)
    return parsed.where(~F.col("is_valid")).select("line_id", "source_file", "line")


def _lines_with_file(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("source_file"),
                       F.col("value").alias("line"))


def read_transaction_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines ``source_file, line`` of all text files below ``path``.

    ``source_file`` is the file's path. CR, LF and CRLF each end a line; empty lines are lines."""
    return _lines_with_file(spark.read.option("recursiveFileLookup", True).text(path))


def stream_transaction_files(spark: SparkSession, path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of ``read_transaction_files``: each file is read once, when it arrives."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_with_file(reader.text(path))
