"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sinks.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the nodes in links ``(a, b)`` of longs.

    Each turn links every node's larger neighbours, then its smaller ones, to
    the smallest node in sight, until each component is a star around its
    smallest node. The number of turns grows with the logarithm of the longest
    path, and no step holds a node's neighbours together, so a node with very
    many links is no bottleneck. Links with a null end are ignored.
    """
    stars = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        stars = stored(_to_smallest(larger, F.lit(True)), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _to_smallest(links: DataFrame, chosen) -> DataFrame:
    """Link the chosen neighbours ``b`` of each node ``a``, and the node itself, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.where(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
