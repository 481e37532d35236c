"""Skew-safe self joins on a grouping key.

Pairing every row of a key with every other row of the same key (co-rated items of one user,
say) costs m^2 for a key with m rows, and a plain shuffle join does all of it in one task. For
the heaviest keys the rows are split into ``s = ceil(m / block_rows)`` hash blocks per side,
and each (left block, right block) combination becomes its own join group: every row is
replicated s times, and no group holds more than about ``block_rows^2`` pairs. Other keys keep
one block, so the join is unchanged for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parts into which the rows of one group are dealt when group values are joined to them.
GROUP_PARTS = 16


#: The most rows that are sent whole to every task.
SHARED_ROWS = 2_000_000
#: Joined rows that one task puts together, so that its sums fit into memory.
TASK_ROWS = 2_000_000


def join_in_place(rows: DataFrame, links: DataFrame, on: str, keep: str, group: str) -> list[DataFrame]:
    """``rows`` joined to ``links`` on one column, dealt to tasks by the column ``keep`` of `rows`.

    For joins that return many times the rows they read and are then summed by ``keep`` and the
    column ``group`` of `links`: links go to every task, so the joined rows needn't be shuffled for
    the sums. About `SHARED_ROWS` links are sent at a time. With more, the join comes in several
    parts, and all links of a group are in one of them. Both sides are read twice.
    """
    sizes = rows.groupBy(on).agg(F.count("*").alias("_rows")).join(
        links.groupBy(on).agg(F.count("*").alias("_links")), on, "full").agg(
        F.sum("_links").alias("links"), F.sum(F.col("_rows") * F.col("_links")).alias("joined")).first()
    n = max(1, -(-(sizes["links"] or 0) // SHARED_ROWS))
    dealt = rows.repartition(task_count(rows, sizes["joined"] or 0), keep)
    part = F.pmod(F.xxhash64(group), F.lit(n))
    return [dealt.join(F.broadcast(links if n == 1 else links.where(part == k)), on) for k in range(n)]


def task_count(df: DataFrame, joined_rows: int) -> int:
    """Tasks for so many joined rows: the session's number, or more."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(joined_rows) // TASK_ROWS))


def join_group_values(rows: DataFrame, values: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` with the few rows of ``values`` of their group (inner join on ``by``).

    An aggregate shares its key's partitioning with the join, which keeps adaptive execution from
    splitting a hot key. So each group's value is repeated for ``GROUP_PARTS`` parts and rows
    are dealt to one of them by their content.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(GROUP_PARTS)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1)))
    return dealt.join(values.withColumn("_part", parts), [*by, "_part"]).drop("_part")


def hot_key_blocks(rows: DataFrame, key: str, block_rows: int = 50_000) -> DataFrame:
    """``key, _blocks`` for every key with more than ``block_rows`` rows. There are at most
    (rows / ``block_rows``) of them; the join strategy is left to adaptive execution."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_m"))
    hot = counts.where(F.col("_m") > block_rows)
    return hot.select(key, F.ceil(F.col("_m") / F.lit(block_rows)).cast("int").alias("_blocks"))


def _blocked(side: DataFrame, key: str, item: str, blocks: DataFrame, own: str,
             other: str) -> DataFrame:
    with_n = side.join(blocks, key, "left").withColumn(
        "_n", F.coalesce(F.col("_blocks"), F.lit(1)))
    return (with_n.withColumn(own, F.pmod(F.xxhash64(item), F.col("_n")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
            .drop("_blocks", "_n"))


def salted_self_join(left: DataFrame, right: DataFrame, key: str, left_item: str,
                     right_item: str, block_rows: int = 50_000) -> DataFrame:
    """Inner equi join of ``left`` and ``right`` on ``key`` that splits hot keys into blocks.

    ``right`` holds all rows of each key (its counts decide the blocks); ``left`` may be a
    subset (for example the target items only). The result equals ``left.join(right, key)``.
    """
    blocks = hot_key_blocks(right, key, block_rows)
    lb = _blocked(left, key, left_item, blocks, "_bl", "_br")
    rb = _blocked(right, key, right_item, blocks, "_br", "_bl")
    return lb.join(rb, [key, "_bl", "_br"]).drop("_bl", "_br")
