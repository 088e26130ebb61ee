"""Connected components of an edge table, over a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.tables import stored


def _towards_lowest(pairs: DataFrame) -> DataFrame:
    """Point every node's higher neighbours, then its lower ones, at the lowest of them."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Stored before the join, so that Spark can split the neighbours of a node that has very many.
    lowest = stored(both.groupBy("high").agg(F.least(F.min("low"), F.min("high")).alias("root")), "lowest-neighbours")
    above = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    lowest = above.groupBy("high").agg(F.min("low").alias("root"))
    return (
        above.join(lowest, "high")
        .select(F.explode(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
        .select("e.*").where("high <> low").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node of its component) for every node of ``edges`` (bigint ``a``, ``b``) but the roots.

    Each round is stored, so its lineage ends there.  The rounds end when one
    changes nothing; their number grows with the logarithm of the longest path.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    before = None
    while (now := tuple(pairs.agg(*state).first())) != before:
        before, pairs = now, stored(_towards_lowest(pairs), "links")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
