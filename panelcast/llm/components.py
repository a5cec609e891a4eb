"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stages import checkpoint_root


def _least(links: DataFrame) -> DataFrame:
    """Each node's links (a, b) with the smallest node around a, itself included.

    The minimum is an aggregate, so a node with very many links is combined
    before the shuffle, and the join that brings it back can be split.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """For each node that has a link, the smallest node reachable: node, root.

    Takes links (a long, b long) in either direction, repeats allowed. Rounds
    of re-linking neighbours to their smallest one end in stars; their number
    grows with the logarithm of the longest path. Every round is written to
    the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links, before = links.where("a != b").select(*pair).distinct().checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least(large)
        links = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b")))
                 .where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
