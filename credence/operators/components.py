"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node it can reach) for
    every node of an edge table whose first two columns are the edge's ends.

    Alternating large-star and small-star steps: every node's neighbours are
    re-attached to the smallest node it sees, first those above it, then those
    below, until each component is a star around its smallest node. Chains
    halve in every step, so the number of steps grows with the logarithm of
    the longest path. Minima are pre-aggregated before the shuffle, no
    neighbour list is ever gathered, and each step is cut off by a checkpoint
    in the shared folder. Edges with a null end and self-loops are ignored."""
    work_dir(edges.sparkSession)
    x, y = (F.col(name) for name in edges.columns[:2])
    graph = (edges.where(x.isNotNull() & y.isNotNull() & (x != y))
             .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint())
    seen = None
    while seen != (state := _state(graph)):
        seen = state
        graph = _small_star(_large_star(graph)).checkpoint()
    roots = graph.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(graph: DataFrame) -> tuple:
    """What tells one edge set from another: its size and a hash over its edges."""
    return tuple(graph.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(graph: DataFrame) -> DataFrame:
    both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(graph: DataFrame) -> DataFrame:
    lowest = graph.groupBy("a").agg(F.min("b").alias("m"))
    moved = graph.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
