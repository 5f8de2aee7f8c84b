"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfolio.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest of them and itself: its larger
    neighbours, or itself and its smaller ones."""
    if larger:
        sides = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every linked node reaches, from edges ``a``, ``b`` in any direction.

    Returns ``node`` and ``root`` for nodes with an edge to another node, roots excepted. Two
    steps alternate until every component is a star around its smallest node; each is a join
    and a grouping on single edges, so a node with many neighbours is split like any other
    skewed key. Every round is written, so a lost executor repeats one round at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, edges = None, materialize(edges)
    mark = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("hash"))
    while (now := edges.agg(mark.alias("mark")).first()["mark"]) != before and now["n"]:
        before = now
        edges = materialize(_stars(_stars(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
