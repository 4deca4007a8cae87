"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.settings import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """The rows stored in the shared checkpoint folder, so that later rounds don't repeat earlier ones."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of ``edges`` (a, b).

    Each round first links every node's greater neighbours to its smallest one, then its smaller neighbours. The edges
    turn into stars around the smallest nodes in a number of rounds that grows with the logarithm of the graph's
    width. Loops and repeated edges do no harm; rows with a null take no part.
    """
    stars = _cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("c")).select("a", F.least("a", "c").alias("c"))
        greater = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("c").alias("b")).distinct()
        center = greater.groupBy("a").agg(F.min("b").alias("c"))
        smaller = greater.join(center, "a").where("b <> c").select(F.col("b").alias("a"), F.col("c").alias("b"))
        stars = _cut(smaller.union(center.select("a", F.col("c").alias("b"))).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
