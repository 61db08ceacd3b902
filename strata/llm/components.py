"""Connected components by alternating stars, each round a few joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import settled

# Edges up to which the smallest neighbour of every node is broadcast, two numbers for each node.
LIGHT_EDGES = 500_000


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node has one link to a smaller id, or is such an id itself, but not both."""
    roles = pairs.select(F.col("u").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("centre")).union(
        pairs.select("v", F.lit(0), F.lit(1)))
    between = roles.groupBy("id").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return between.filter("links + centre > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every node of the edges ``a``-``b`` (two numbers).

    In each round, every node passes the smallest id in its neighbourhood
    first to its greater and then to its smaller neighbours.  The number of
    rounds grows with the logarithm of a component's size, and a node with
    many edges costs one row for each of them.  Rounds keep components as they
    are, so the work is done as soon as all of them are stars.
    """
    pairs = settled(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "edges")
    while not _all_stars(pairs):
        # A broadcast table of centres leaves the edges of a large star where they are.
        light = F.broadcast if pairs.count() <= LIGHT_EDGES else (lambda table: table)
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        greater = both.filter("v > u").join(light(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        greater = settled(greater, "greater-star")
        least = greater.groupBy("u").agg(F.min("v").alias("m"))
        joined = greater.join(light(least), "u")
        pairs = settled(joined.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
