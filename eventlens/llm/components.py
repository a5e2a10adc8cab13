"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node that is not the least of its component.

    ``links`` has columns ``a`` and ``b``; the component is the least node reachable.
    Each round hangs a node's neighbours on the least of them, first the larger ones,
    then the smaller ones, until only stars are left. The number of rounds grows with
    the logarithm of the longest path. Every round is checkpointed, so a lost executor
    costs one round.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = edges.where("node <> component").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (both.where("component > node").join(least, "node")
                  .select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node")
        edges = (smaller.select("node", F.col("least").alias("component"))
                 .union(smaller.select("component", "least")).where("node <> component").distinct().checkpoint())
