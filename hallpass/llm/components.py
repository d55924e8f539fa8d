"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worktables import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it sees (itself included)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(low, "a")
            .select(F.col("low").alias("a"), "b").where("a <> b").distinct())


def _up_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Links have a < b."""
    low = links.groupBy("b").agg(F.min("a").alias("low"))
    return (links.join(low, "b").where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
            .union(low.select(F.col("low").alias("a"), "b")).distinct())


def components(links: DataFrame, label: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Alternates two star operations until the links no longer change; then every node hangs
    directly on its component's smallest node. Each step is a grouping and a join whose hot
    side can be split, and its result is written, so no component meets in one task.
    """
    now = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    state = None
    while True:
        now = saved(_up_to_smallest(_to_smallest(now)), f"{label}-links")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    roots = now.select("a").distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots.select("a", "a"))
