"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import cut


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots, each component's smallest node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then itself and its smaller ones.  The number of
    rounds grows with the logarithm of the longest path, and no task holds more
    than partial minima of a node with many links.
    """
    edges, seen = cut(_stars(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        edges = cut(_stars(larger))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state


def _stars(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).where("node <> root").distinct()
