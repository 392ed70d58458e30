"""Connected components of a graph given as links between long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links from the neighbours of ``a`` to the smallest node among them and ``a`` itself."""
    # minima are combined before the shuffle, and a node with very many links is only ever joined
    smallest = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(smallest, "a")


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component, for every node but the roots.

    Alternates large-star and small-star steps, which turn any graph into stars
    in a number of rounds that grows with the logarithm of its size.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        ways = _both_ways(links)
        large = _to_smallest(ways, ways).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = stored(large, "large-star")
        small = _to_smallest(large, large)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(),
            "small-star")
