"""Connected components of large graphs with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until only stars are left: every node hands its larger neighbours,
    then its smaller ones, over to its smallest neighbour. Links only ever turn towards
    smaller nodes, so the graph becomes one star per component in about log(n) rounds.
    Both steps are joins and partial minimums, so a node may have any number of links.
    """
    edges = cut_lineage(_downward(links.select("a", "b")))
    while not _only_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        kept = large.join(least, "a")
        small = kept.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        edges = cut_lineage(_downward(small))
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or larger ones only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
