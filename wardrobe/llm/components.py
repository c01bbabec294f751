"""Connected components of a link table by alternating large-star and small-star steps.

Each step is an aggregation and a join on the node, so a node with very many links is
combined map-side and split by adaptive execution; the links shrink to stars in a
logarithmic number of steps. The joins always sort and merge, so that no links pass through
the driver to be broadcast. Every step is stored in the shared folder, which cuts the lineage
and outlives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``) but the roots.

    The root is the smallest node reachable. Links with a null end and links of a node to
    itself are ignored; an empty table gives an empty result.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        digest = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, stars = digest, materialize(_small_star(_large_star(stars)), "links")
