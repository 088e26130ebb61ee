"""Dense ranks within groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts every
group in a single task.  Here the rows are range-partitioned and sorted by
(group, order) across all tasks, the sorted result is checkpointed to the
shared checkpoint folder (so positions are computed once and survive lost
executors), and each row's position is its partition's offset plus its index
inside the partition.  Only per-partition and per-group counts, whose sizes
are the number of partitions and groups, are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.session import ensure_checkpoint_dir


def rank_within(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1..n) within each ``group`` value following ``order``; for few groups of any size."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(F.col(group).asc_nulls_first(), *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    positioned = ordered.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + local)
    firsts = positioned.groupBy(group).agg(F.min("_pos").alias("_first"))
    return (
        positioned.join(F.broadcast(firsts), positioned[group].eqNullSafe(firsts[group]))
        .drop(firsts[group])
        .withColumn(rank_col, F.col("_pos") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_off", "_pos", "_first")
    )
