"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.session import checkpointed


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least node of its neighbourhood."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("_a"), F.least("a", "least").alias("least"))
    near = edges.join(least, F.col("a") == F.col("_a"))
    if large:
        near = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select("b", "least").union(least.select("_a", "least")).toDF("a", "b")
    return near.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: ``node``, ``component``.

    ``edges`` has columns a and b (long, not null) in any direction; loops and repeats don't matter.
    Nodes without a link to another aren't returned.  Each step only points nodes at smaller ones, so
    hubs don't gather their neighbours in one task, and the number of steps grows with the logarithm
    of the longest chain.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = edges.union(edges.select("b", "a"))
        edges = checkpointed(_star(_star(both, large=True), large=False))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots)
