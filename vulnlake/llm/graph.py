"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.session import Scratch


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to: node, label.

    Each step hangs all larger neighbours of a node, then all smaller ones, on the
    smallest neighbour, until only stars are left. Steps use minima and joins alone, so
    a node with very many neighbours is never gathered in one place.
    """
    star, state, step = scratch.save(f"{name}-0", edges.filter("a <> b").select("a", "b").distinct()), None, 0
    while True:
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = scratch.save(f"{name}-{step}-large", hung.filter("a <> b").distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        joined = hung.join(least, "a")
        star = joined.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", F.col("least").alias("b")))
        step += 1
        star = scratch.save(f"{name}-{step}", star.distinct())
        now = star.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if now == state:
            return star.select(F.col("a").alias("node"), F.col("b").alias("label")).union(star.select("b", "b").distinct())
        state = now
