"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.rows import stored


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node on an edge (``a``, ``b``, both bigint).

    Alternates two steps until nothing changes: all larger neighbours of a node are tied to its
    smallest one, then all smaller neighbours and the node itself are. Both are aggregates and
    joins over edges, so no node's neighbours are ever gathered.
    """
    spark = edges.sparkSession
    read = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(spark, read, "edges"), None
    while True:
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
        before = state
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(spark, small.union(lowest).distinct(), "edges")
