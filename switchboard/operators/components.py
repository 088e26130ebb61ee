"""Connected components of a table of links, over a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, store) -> DataFrame:
    """``node`` and ``root``, the lowest node that it is linked to through any chain, for every node of ``links`` (``a``, ``b``).

    Each round points every node at the lowest root among its neighbours' and
    then at that root's own, which halves the remaining distance, so the rounds
    grow with the logarithm of the longest chain.  ``store`` writes a round's
    table and reads it back; a lost executor then costs no earlier round.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = store(both, "links")
    roots = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # A root also hears of lower roots that its members have found.
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("now"))
        heard = lower.groupBy(F.col("root").alias("node")).agg(F.min("now").alias("heard"))
        moved = store(lower.join(heard, "node", "left").select("node", F.col("root").alias("before"), F.least("now", "heard").alias("root")), "moved")
        jump = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = store(moved.join(jump, "root").select("node", "before", F.col("next").alias("root")), "roots")
        if not jumped.where("root <> before").limit(1).count():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")
