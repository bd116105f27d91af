"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import BROADCAST_ROWS, stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until the links stop changing: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are.
    Each step is a grouped minimum and a join, so no component is gathered
    anywhere, and the number of rounds grows with the logarithm of the longest
    chain. Each round's links are stored, which cuts the lineage.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before, count = None, links.count()
    while count:
        # At most two nodes per link: few links make a side that may be broadcast.
        side = F.broadcast if 2 * count <= BROADCAST_ROWS else lambda df: df
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (both.where("b > a").join(side(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.where("m < a").select("a", F.col("m").alias("b"))))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(links.join(side(least), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, count = now, now[0]
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
