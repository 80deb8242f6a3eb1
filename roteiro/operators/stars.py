"""Connected components by alternating large stars and small stars.

A large star links a node's larger neighbours to the smallest node around it; a small star does
so with the node and its smaller neighbours. In turn they flatten every component into one star
around its smallest node, however long its chains are, and no step gathers a node's neighbours
in one place: each is a grouped minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roteiro.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def star_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, as ``node`` and ``label``.

    ``links`` has whole-number columns ``a`` and ``b``; null ends, loops and repeated links
    change nothing. Nodes that are the smallest of their component, or not linked, have no row.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, links = None, stored(down, "links")
    while True:
        # Every link leads from a node to a smaller one, so equal sums of both stars mean equal links.
        links = stored(_small_star(_large_star(links)), "stars")
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen = found


def star_members(links: DataFrame) -> DataFrame:
    """Like ``star_components``, with a row for the smallest node of each component too."""
    found = star_components(links)
    return found.unionByName(found.select(F.col("label").alias("node"), "label").distinct())
