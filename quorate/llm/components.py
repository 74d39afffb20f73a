"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.session import cut_lineage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest node among u and all its v; sums up per task before the shuffle."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    return links.join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v); root is the smallest node that links reach.

    Alternates large and small stars: each node hands its larger, then its
    smaller neighbours to the smallest one, until every component is a star
    around its smallest node.  A node with very many links is summed up in parts.
    """
    links = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        small = _smallest_neighbour(large.distinct())
        links = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("root").alias("v"))
            .unionByName(small.select("u", F.col("root").alias("v")))
            .where("u != v")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select("v").distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                roots.select(F.col("v").alias("node"), F.col("v").alias("root"))
            )
        state = now
