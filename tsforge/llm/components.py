"""Connected components of link tables by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.session import materialize


def _roots(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) to the root of each tree; parents are smaller than their nodes."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("__above"))
        jumped = parents.join(above, "parent", "left").select(
            "node", F.coalesce("__above", "parent").alias("parent"), F.col("__above").isNotNull().alias("__moved")
        )
        jumped = materialize(jumped)
        parents = jumped.select("node", "parent")
        if not jumped.where("__moved").head(1):
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns `node` and `component`, its smallest node.

    `links` has columns `a` and `b` of one orderable type; self-links, repeated and
    reversed links are allowed, null ends are left out. Each pass hooks every
    component to its smallest neighbour and merges it there; all passes are joins
    and partial aggregations, so neither a hub nor a large component meets in one task.
    """
    ends = links.where("a is not null and b is not null")
    edges = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    labels = None
    while edges.head(1):
        parents = _roots(edges.groupBy("a").agg(F.min("b").alias("parent")).withColumnRenamed("a", "node"))
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("node").alias("parent"), F.col("parent").alias("__to"))
            old = labels.join(moved, "parent", "left").select("node", F.coalesce("__to", "parent").alias("parent"))
            labels = materialize(old.unionByName(parents.join(labels, "node", "left_anti")))
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("__a"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("__b"))
        edges = edges.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("__a", "a").alias("a"), F.coalesce("__b", "b").alias("b"))
        edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = labels.withColumnRenamed("parent", "component")
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
