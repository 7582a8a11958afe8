"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").filter("v > m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, component)``.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and NULLs do not matter. Nodes without an edge to another node are left out.

    Alternates large-star and small-star steps, whose number of rounds grows
    with the logarithm of the longest path. Every step is a grouped minimum
    (combined map-side) and an equi-join, so a hub with very many links never
    has to fit into one task. Each round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.toDF("a", "b").filter("a <> b")
    e = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    e = e.distinct().checkpoint()

    def state(x: DataFrame) -> tuple:
        h = F.xxhash64("u", "v").cast("decimal(20,0)")
        return tuple(x.agg(F.count("*"), F.sum(h)).first())

    before = state(e)
    while before[0]:  # ends: labels only fall, and each is some node
        e = _small_star(_large_star(e)).checkpoint()
        now = state(e)
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
