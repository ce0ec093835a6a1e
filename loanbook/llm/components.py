"""Connected components of a distributed graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other), each node's smallest other or itself as ``least``."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); the component
    is its smallest reachable node. A node linked only with itself is left out.

    Each round links every larger neighbour of a node to the smallest one, then
    every node's smaller neighbours likewise, until only stars are left. Rounds
    grow with the logarithm of the longest path, and no node's neighbours are
    ever gathered in one place: both steps are sums by key and joins, whose hot
    keys Spark splits.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        larger = (_linked_to_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        near = _linked_to_least(larger)
        links = saved(near.where("other <> least").select("other", "least")
                      .union(near.select("node", "least")).toDF("node", "other").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
