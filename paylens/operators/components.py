"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import shared_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a``, ``b``): the smallest node that it reaches.

    Each round takes over the smallest root around a node and then that root's own root, so
    long chains shorten quickly. Rounds end when no root changes; each is checkpointed.
    """
    shared_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")).checkpoint()
    while True:
        around = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(around, roots["node"] == around["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        roots_of = roots.select(F.col("node").alias("next"), "root")
        found = nearer.join(roots_of, "next").select("node", "old", F.least("next", "root").alias("root")).checkpoint()
        if found.where(F.col("old") != F.col("root")).isEmpty():
            return found.select("node", "root")
        roots = found.select("node", "root")
