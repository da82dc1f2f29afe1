"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node can reach: id, component.

    ``edges`` has the columns a and b.  Each turn hangs a node's larger
    neighbours, then all its smaller ones, on the smallest of them, so chains
    halve and every component ends as a star.  Only minima are gathered for a
    node, never its neighbours.  Nodes without an edge to another are left out.
    """
    stars, before = saved(_ordered(edges)), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = _ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = saved(_ordered(larger.join(low, "a").select("b", "low").unionByName(low.select(F.col("a").alias("b"), "low")).toDF("a", "b")))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
