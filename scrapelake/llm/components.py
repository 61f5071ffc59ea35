"""Connected components of a graph of any size, by repeated star contraction.

Every round links each node's neighbours to the smallest one (Kiveris et al.
2014: alternating large-star and small-star).  Only minima per node are
gathered, never a node's neighbours, so hubs don't weigh on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.workspace import discard, materialize


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to each node's smallest one: the larger neighbours if ``both_ways``, else the smaller."""
    ways = edges.union(edges.select("b", "a")) if both_ways else edges
    least = ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = ways.join(least, F.col("a") == F.col("node"))
    if both_ways:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    others = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("node", "least")).where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every edge leads from a node with no other edge to the smallest node of its component."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("root"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
    return nodes.where("leaf > 1 OR (leaf = 1 AND root = 1)").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: ``node``, ``component`` (its smallest node).

    ``edges`` has two columns of comparable ids.  Loops and repeated edges are
    allowed; rows with a null are ignored.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns[:2])
    current = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = materialize(spark, current.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "component-edges")
    while not _settled(current):
        before, current = current, materialize(spark, _star(_star(current, both_ways=True), both_ways=False), "component-edges")
        discard(before)
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
