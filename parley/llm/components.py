"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import cut_lineage


#: Links that one task handles; a small graph isn't spread over many nearly empty partitions.
TASK_LINKS = 100_000


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(node, peer) with the smallest of a node and its peers; counts are combined before the shuffle."""
    least = links.groupBy("node").agg(F.min("peer").alias("low"))
    return links.join(least, "node").withColumn("low", F.least("low", "node"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) of every node with a link; root is the smallest node reachable.

    `edges` has columns a and b of one comparable type. Alternates the
    large-star and small-star steps, which re-hang all neighbours of a node
    below the smallest one, until nothing moves; the number of rounds grows
    with the logarithm of the longest path. No row ever holds a neighbour list.
    """
    tree = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                        F.least("a", "b").alias("b")).distinct())
    before, links = None, tree.count()
    while True:
        tasks = 1 + links // TASK_LINKS
        both = tree.selectExpr("a as node", "b as peer").union(tree.selectExpr("b as node", "a as peer")).coalesce(tasks)
        large = (_smallest_neighbour(both).where("peer > node")
                 .selectExpr("peer as node", "low as peer").where("node <> peer").coalesce(tasks).distinct().coalesce(tasks))
        hung = _smallest_neighbour(large).coalesce(tasks)
        tree = cut_lineage(hung.where("peer <> low").selectExpr("peer as a", "low as b")
                        .union(hung.selectExpr("node as a", "low as b")).coalesce(tasks).distinct().coalesce(tasks))
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return tree.selectExpr("a as node", "b as root").union(
                tree.selectExpr("b as node", "b as root").distinct())
        before, links = state, state[0]
