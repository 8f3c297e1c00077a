"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Nodes are 64-bit integers. Alternates two steps until the edges stop changing: every node hangs its
    larger neighbours, then its smaller ones, below the smallest node it sees. Both keep the components,
    never add an edge per pair, and end with one star per component after a few rounds. Minima are
    pre-aggregated and a hub's edges are never gathered, so a component may hold most of the nodes.
    Every round ends with a checkpoint, which cuts the lineage.
    """
    edges = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpoint(large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(least).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
