"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has ids ``a`` and ``b``.  Rounds alternate between pointing each id's larger
    neighbours and its smaller ones to its smallest, until nothing changes; the number
    of rounds grows with the logarithm of the ids, and no round makes more links than
    there were.  Smallest neighbours are aggregated before the shuffle, so a hub costs a
    row per task."""
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def signature(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # a is the larger id of each link
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        # larger neighbours of each id go to the smallest id around it
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(low, "a")
                 .select(F.col("far").alias("a"), F.col("low").alias("b")))
        # smaller neighbours, and the id itself, go to the smallest of them
        least = smallest(large)
        small = (large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))))
        edges = stored(small.where("a <> b").distinct(), "links")
        now = signature(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
