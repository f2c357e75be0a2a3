"""Connected components of a graph by alternating stars (Kiveris and others, "Connected
components in MapReduce and beyond", 2014).

Each round links every node to the smallest node that it can see.  Minima are merged
before each shuffle and joined back, so no node's neighbours ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds ``least``: the smallest of ``u`` and all its ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("u", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen = _with_least(down)
    return seen.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
        seen.select("u", F.col("least").alias("v"))).filter("u <> v").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node that has an
    edge (``u``, ``v``) and isn't the root itself."""
    edges = edges.filter("u <> v").select("u", "v")
    while True:
        edges = written(spark, _small_star(_large_star(edges)), "stars")
        # Done when all are stars: a node has one link down, or links up only.
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
            edges.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        if ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter(
                "down > 1 or (down = 1 and up = 1)").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
