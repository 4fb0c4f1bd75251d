"""Transitive closure of a parent hierarchy with iterative DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestor_closure(
    nodes: DataFrame,
    id_col: str = "id",
    parent_col: str = "parent_id",
) -> DataFrame:
    """Every node with itself (depth 0) and each ancestor, at the least depth.

    A walk stops at a NULL parent or at a parent id with no node row; cycles
    end because only new pairs or shorter depths continue the loop.  Path
    doubling needs about log2(depth) + 1 rounds: each round composes the
    pairs found so far with themselves (a path of up to 2^(k+1) steps is two
    paths of up to 2^k steps) and keeps the least depth per pair, until a
    round adds no pair and shortens no depth.  Each round is
    checkpointed to the shared checkpoint folder, so no round recomputes an
    earlier one.  Output columns: ``node_id``, ``ancestor_id``, ``depth``.
    """
    known = nodes.select(F.col(id_col).alias("__known")).distinct()
    edges = (
        nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("ancestor_id"))
        .filter(F.col("ancestor_id").isNotNull())
        .join(known, F.col("ancestor_id") == F.col("__known"), "left_semi")
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    base = nodes.select(
        F.col(id_col).alias("node_id"), F.col(id_col).alias("ancestor_id"), F.lit(0).alias("depth")
    ).distinct()
    pairs = base.unionByName(edges).groupBy("node_id", "ancestor_id").agg(F.min("depth").alias("depth"))
    pairs = pairs.checkpoint()
    while True:
        a = pairs.select("node_id", F.col("ancestor_id").alias("__mid"), F.col("depth").alias("__d1"))
        b = pairs.select(F.col("node_id").alias("__mid"), "ancestor_id", F.col("depth").alias("__d2"))
        composed = a.join(b, "__mid").select("node_id", "ancestor_id", (F.col("__d1") + F.col("__d2")).alias("depth"))
        merged = (
            pairs.unionByName(composed)
            .groupBy("node_id", "ancestor_id")
            .agg(F.min("depth").alias("depth"))
            .checkpoint()
        )
        if merged.join(pairs, ["node_id", "ancestor_id", "depth"], "left_anti").isEmpty():
            return merged
        pairs = merged
