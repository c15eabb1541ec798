"""Connected components of a large graph as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.storage import pinned


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it is linked with.

    Each pass points every node and its neighbours at their smallest known neighbour
    (large star, then small star); paths shrink geometrically, and a node with very many
    neighbours is only ever aggregated, never gathered. NULL ends are ignored.
    """
    links = pinned(edges.select("a", "b").filter("a <> b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = pinned(large.filter("a <> b").distinct())
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        after = pinned(small.filter("a <> b").distinct())
        # finished once every node points at one root and no root points further
        if after.groupBy("a").count().filter("count > 1").isEmpty() and after.join(
            after.select(F.col("a").alias("b")), "b", "left_semi"
        ).isEmpty():
            roots = after.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = after
