"""Which rows can have a partner in another table, so that the others are spared a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, which is broadcast: 8 MB, whatever the number of members.
CELLS = 1 << 26


def mark_possible(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """`df` with the boolean column ``possible``, False only where `members` lacks the row's `key`.

    Keys are hashed to cells of a bitmap of fixed size. The more members, the more other rows are
    marked too, so an exact join must follow. Null equals null.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    bits = members.select(cell.alias("_cell")).groupBy(F.bitmap_bucket_number("_cell").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_cell")).alias("_bits"))
    at = F.bitmap_bit_position(cell).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(cell)).join(F.broadcast(bits), "_bucket", "left")
    return marked.withColumn("possible", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("_bucket", "_bits")
