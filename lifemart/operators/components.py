"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart.operators.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node of its component.

    Links are bent towards the smallest neighbour until every node hangs on its
    root, alternating between larger and smaller neighbours, so the number of
    rounds grows with the logarithm of the longest path. A node with very many
    links only ever meets sums and joins that split it; no neighbour list is
    collected. Each round is written out, which keeps plans short.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    bent = stage(links.where("a <> b").select(high, low).distinct())
    while True:
        # Every larger neighbour of a node moves to the node's smallest neighbour (or the node itself).
        both = bent.unionAll(bent.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        moved = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        # Then a node's smaller neighbours, and the node itself, move to the smallest of them.
        moved = stage(moved.distinct())
        smallest = moved.groupBy("a").agg(F.min("b").alias("least"))
        own = smallest.select("a", F.col("least").alias("b"))
        others = moved.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = stage(own.unionAll(others).distinct())
        # Settled once every node has one root, which is its own root.
        rooted = after.unionAll(after.select("b", "b"))
        if rooted.groupBy("a").agg((F.min("b") < F.max("b")).alias("torn")).where("torn").isEmpty():
            break
        bent = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(after.select("b", "b").distinct())
