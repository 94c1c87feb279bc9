"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewatch.llm.work import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a long, b long); the component is named by its smallest id.

    Distributed union-find by alternating stars: each round hangs every node's larger
    neighbours, then its smaller ones, under the smallest neighbour.  The number of
    rounds grows with the logarithm of the longest path.  Each round is stored, and
    the driver sees only a row count and a checksum.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(joined.select("a", F.col("m").alias("b")))
        links = saved(small.where("a <> b").distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
