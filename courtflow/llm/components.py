"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.sources.workspace import materialise


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: node, label.

    Every round links each node's neighbours to the smallest of them, first the larger ones and then
    the rest, until all point at the smallest node of their component.  Nodes are joined with
    their smallest neighbour, never gathered.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    pairs, before = materialise(pairs.distinct(), "components"), None
    while True:
        both = pairs.union(pairs.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"))
        lowest = lowest.select("node", F.least("node", "least").alias("least"))
        large = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.where("node <> low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        small = small.select("node", F.col("least").alias("low")).union(
            small.where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        )
        pairs = materialise(small.distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select("node", F.col("low").alias("label")).union(
                pairs.select("low", F.col("low").alias("label")).distinct()
            )
        before = now
