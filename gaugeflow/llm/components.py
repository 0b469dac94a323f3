"""Connected components of a graph of any size, by turning each component into a star step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b`` (long); a component is named by its least node.

    Each round links a node's greater neighbours, then its lesser ones, to the least node in reach.  Rounds are
    written to shared storage and grow with the logarithm of a component's size.  Nodes whose only edges lead
    to themselves, and edges with a null end, are left out.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored(links, "links"), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        greater = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        greater = greater.distinct()
        lowest = greater.groupBy("high").agg(F.min("low").alias("least"))
        lesser = greater.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = stored(lesser.filter("high != low").distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
