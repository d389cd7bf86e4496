"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.staging import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``node``, ``component`` for the nodes of links between different nodes.
    Alternates two contractions until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest neighbour. The number of rounds
    grows with the logarithm of the longest chain. Links stay distributed; each round is
    stored, and only a count and a checksum reach the driver.
    """
    pairs = staged(links.select(F.greatest(left, right).alias("node"),
                                F.least(left, right).alias("low"))
                   .where("node <> low").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("node", "low"), F.lit(1 << 31)))).first()
        if state == before:
            return pairs.select("node", F.col("low").alias("component"))
        before = state
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        large = (both.join(least, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low <> least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")))
        pairs = staged(small.union(least).distinct(), "links")
