"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.stored import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns node and component (the smallest node that its links reach) for every linked node.

    ``edges`` has two long columns, ``a`` and ``b``. Each pass hangs every node's
    larger neighbours, then its smaller ones, on its smallest neighbour, until only
    stars are left. Passes grow with the logarithm of the longest chain. Each is
    written to the checkpoint folder, so a lost executor never repeats them all.
    A NULL end makes no link.
    """
    edges = _ordered(edges.where("a is not null and b is not null"))
    edges = checkpointed(edges)
    seen = None
    while True:
        edges = checkpointed(_ordered(_hang(_hang(edges, larger=True), larger=False)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = state


def extended_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """The components of :func:`connected_components` after more links, ``edges``, were found.

    Only the components that these links touch are gone through again, so few links cost little.
    """
    if edges.isEmpty():
        return groups
    for end in ("a", "b"):
        root = groups.select(F.col("node").alias(end), F.col("component").alias("root"))
        edges = edges.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    moved = connected_components(edges).select(F.col("node").alias("component"), F.col("component").alias("root"))
    kept = groups.join(moved, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    roots = moved.select(F.col("component").alias("node"), F.col("root").alias("component"))
    return checkpointed(kept.union(roots.join(groups, "node", "left_anti")))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to its smallest one."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = around.join(smallest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", "root"))
