"""Connected components of a graph whose edges are rows, in a number of passes that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import cut_lineage


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node on one side of it to the least node around it."""
    pairs = edges if not larger else edges.union(edges.select("b", "a"))
    # Stored first: Spark splits the many edges of one node only if no aggregation feeds the join directly.
    least = cut_lineage(pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    moved = pairs.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))).where("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked to, for every node with an edge.

    ``edges`` has the whole numbers ``a`` and ``b``; repeated edges, edges to
    a node itself and nulls do no harm.  Every pass links nodes to smaller
    ones until each hangs on the least of its component; the number and the
    sum of the edges tell when nothing moves any more.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        edges = cut_lineage(_towards_least(_towards_least(edges, larger=True).distinct(), larger=False).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
