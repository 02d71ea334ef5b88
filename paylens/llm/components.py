"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import cut


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and the
    node itself) to the smallest node around it."""
    both = links.select("a", "b")
    if large:
        both = both.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    out = both.join(least, "a")
    if large:
        return out.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    return out.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none itself, or none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    most = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("ends")).agg(F.max("ends")).first()[0]
    return most is None or most <= 1


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: for each linked node the smallest node it can reach.

    Rounds grow with the logarithm of the longest path, and links that are stars
    already need none; each round is checkpointed. Links to itself and repeated
    links change nothing.
    """
    edges = cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    while not _settled(edges):
        edges = cut(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
