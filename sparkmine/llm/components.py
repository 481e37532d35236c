"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.plans.io import persist_result


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a long, b long)``; root is the smallest node.

    Alternates the large-star and small-star steps, which replace edges by edges to the smallest
    known neighbour and never add any. Each round is written to the shared folder, so lineage
    stays short and a lost executor costs one round at most. Rounds grow with the logarithm of
    the longest path. An empty graph gives no rows.
    """
    links = persist_result(_down(edges), "components")  # the steps below read their input repeatedly
    before, now = None, _checksum(links)
    while now != before:
        links = persist_result(_star(_star(links, True), False), "components")
        before, now = now, _checksum(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Edges without loops, from the larger node ``a`` to the smaller ``b``, once each."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link a node's larger (or smaller) neighbours to its smallest neighbour."""
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return _down(moved)


def _checksum(links: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(code.cast("decimal(38,0)")), F.bit_xor(code)).first())
