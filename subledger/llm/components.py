"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: (id, root), given undirected links (a, b) between long ids.

    Links are rewired towards smaller ids in alternating steps (first those of larger
    neighbours, then those of smaller ones) until every id points straight at its root; the
    number of rounds grows with the logarithm of the longest chain.  Each round is a
    written table of at most as many rows as there are links.
    """
    def rewired(pairs: DataFrame, upward: bool) -> DataFrame:
        # Each row of ``pairs`` is a neighbour v of u; v moves to u's smallest neighbour.
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        near = pairs.where("v > u") if upward else pairs
        moved = near.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        return (moved if upward else moved.union(lowest.select("u", F.col("low").alias("v")))).where("u <> v").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = staged(rewired(rewired(both, True), False), "components")
        now = state(pairs)
        if now == before:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now
