"""Connected components of a graph held in a DataFrame, and cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.session import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of ``links`` (``src``, ``dst``: long).

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each replaces a node's links by links to the smallest node it sees, so the
    graph shrinks to one star per component in a logarithmic number of rounds.
    No step holds a component in one task.

    Returns ``node``, ``component``.  Links with a null end and links of a node
    to itself are ignored; an empty input gives an empty result.
    """
    stars = materialise(
        links.where("src != dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    )
    seen = _signature(stars)
    while seen[0]:
        stars = materialise(_small_star(_large_star(stars)))
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _signature(stars: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal sets of links."""
    mixed = F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))
    return tuple(stars.agg(F.count("*"), mixed).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it sees."""
    both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = stars.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", "m")).distinct()
