"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import stored


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Hangs a node's larger (or smaller) neighbours, and itself, on its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if keep_larger else both.where("b < a")
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.where("b > a") if keep_larger else near
    hung = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return (hung if keep_larger else hung.union(own)).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``. Each step hangs nodes on smaller
    ones until nothing changes, which takes a number of steps that grows with
    the logarithm of the graph's size. A node with very many neighbours is
    handled by sums per task, never gathered in one place.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    # Done once every edge leads to a node that has no smaller one itself.
    while not now.select("a").join(now.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() or not now.groupBy("a").count().where("count > 1").isEmpty():
        now = stored(_to_smallest(_to_smallest(now, True), False), "components")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
