"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bascule.llm.tables import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each end ``b`` of a node ``a``, and the node itself, to the smallest node around ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, and then its smaller ones, about its smallest neighbour.  Both
    steps only take minima, which are combined before the shuffle, and each
    round is written to the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    last = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        around = _towards_smallest(larger)
        smaller = (around.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(around.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        links = stored(smaller, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
