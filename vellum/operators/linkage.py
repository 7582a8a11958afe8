"""Transitive identity questions: rename chains and accounts linked by shared names.

Both are graph reachability problems solved as iterated DataFrame joins. Each
round cuts its lineage with ``DataFrame.checkpoint()`` into the shared
checkpoint folder, so plans stay small and a lost executor recomputes at most
one round. The loop condition is a single count, never collected data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.keys import match_key
from vellum.operators.components import connected_components
from vellum.operators.identity import rename_edges
from vellum.session import ensure_checkpoint_dir


def rename_chain_resolution(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """All former names of each account through any number of rename hops.

    Breadth-first search over name keys, from each distinct current-name key
    (accounts sharing a name share the search). ``hops`` is the shortest
    distance; cycles end because visited keys are never expanded twice.
    """
    spark = accounts.sparkSession
    ensure_checkpoint_dir(spark)
    edges_all = rename_edges(audit).checkpoint()
    edges = edges_all.select("new_key", "old_key").distinct().checkpoint()
    starts = (accounts.filter(F.col("name").isNotNull())
              .select(match_key("name").alias("start")).distinct())
    visited = starts.select("start", F.col("start").alias("key"), F.lit(0).alias("hops"))
    frontier = visited = visited.checkpoint()
    hop = 0
    while True:  # ends: each round adds unvisited keys only, and there are finitely many
        hop += 1
        step = (frontier.join(edges, frontier.key == edges.new_key)
                .select("start", F.col("old_key").alias("key")).distinct()
                .join(visited, ["start", "key"], "left_anti")
                .withColumn("hops", F.lit(hop))).checkpoint()
        if step.isEmpty():
            break
        visited = visited.unionByName(step)  # each round stays a part of its own
        frontier = step
    # Spelling: smallest old value over the edges leaving any reached key.
    spelled = (visited.join(edges_all, visited.key == edges_all.new_key)
               .groupBy("start", "old_key").agg(F.min("old").alias("OldUserName")))
    reached = visited.filter(F.col("hops") > 0)
    per_start = reached.join(spelled, (reached.start == spelled.start)
                             & (reached.key == spelled.old_key)).select(
        reached.start, "OldUserName", "hops")
    acc = (accounts.filter(F.col("name").isNotNull())
           .select("uid", match_key("name").alias("start")))
    return acc.join(per_start, "start").select("uid", "OldUserName",
                                               F.col("hops").cast("int").alias("hops"))


def alias_collision_components(aliases: DataFrame) -> DataFrame:
    """Connected sets of accounts linked by a shared non-NULL alias key.

    Every account is linked to the smallest account of each of its keys, which
    joins the same accounts as linking all pairs would.
    """
    links = (aliases.filter(F.col("MatchName").isNotNull())
             .select("uid", match_key("MatchName").alias("k")).distinct())
    smallest = links.groupBy("k").agg(F.min("uid").alias("first"))
    labels = connected_components(links.join(smallest, "k").select("uid", "first"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("uid"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))
