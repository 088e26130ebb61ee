"""The cleaned feeds of one folder, built once per job.

Every report job starts from the same two derived tables, the cleaned calls
and the cleaned abandons.  ``Feeds`` builds each of them once per job and
writes it to a new folder below the shared checkpoint folder, then reads it
back: the leg rollup and the abandon deduplication run once however many
times the job's plan refers to the calls (anchors, trade keys, counts), the
lineage is cut, and a lost executor recomputes from stored files.  Week
numbers move with the latest call, so they are attached when read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.abandoned import ABANDONED_COLUMNS, build_abandoned, clean_abandoned
from switchboard.operators.calls import CALL_COLUMNS, calls_without_weeks, number_day_weeks
from switchboard.operators.weeks import day_week, latest_call_date, with_anchor
from switchboard.session import work_path
from switchboard.sources.tables import RAW_ABANDONED, RAW_LEGS, read_table


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    With ``partition_by`` the folder is partitioned by that column and the
    columns are read back in their original order.
    """
    path = work_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Feeds:
    """Raw and cleaned feeds of one folder of stored tables.

    The activity text is most of a call's bytes; only jobs that ask for it
    with ``activity`` read, shuffle and store it.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of=None, activity: bool = False):
        self.activity = activity
        self.spark = spark
        self.folder = folder
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw_legs(self) -> DataFrame:
        return self.table(RAW_LEGS)

    @cached_property
    def raw_abandoned(self) -> DataFrame:
        return self.table(RAW_ABANDONED)

    @cached_property
    def unweeked_calls(self) -> DataFrame:
        return stored(calls_without_weeks(self.raw_legs, activity=self.activity), "calls")

    @cached_property
    def calls(self) -> DataFrame:
        columns = [c for c in CALL_COLUMNS if self.activity or c != "call_activity_details"]
        return number_day_weeks(self.unweeked_calls, self.as_of).select(*columns)

    @cached_property
    def untagged_abandoned(self) -> DataFrame:
        """Cleaned abandons without customer type and week, which alone need the calls."""
        return clean_abandoned(self.raw_abandoned)

    @cached_property
    def abandoned(self) -> DataFrame:
        # Partitioned by report week (1, 2 or 3): report-week queries prune the history.
        return stored(build_abandoned(self.raw_abandoned, self.calls, self.as_of), "abandoned", partition_by="week")

    @cached_property
    def untyped_abandoned(self) -> DataFrame:
        """``abandoned`` for jobs that don't tell trade from retail callers: ``customer_type`` is NULL, and no join finds it."""
        anchor = F.lit(self.as_of).cast("date") if self.as_of else latest_call_date(self.unweeked_calls)
        numbered = with_anchor(self.untagged_abandoned, anchor, lambda a: day_week(F.col("call_start"), a))
        if self.as_of:
            numbered = numbered.where(F.to_date("call_start") <= anchor)
        return stored(numbered.withColumn("customer_type", F.lit(None).cast("string")).select(*ABANDONED_COLUMNS), "abandoned", partition_by="week")
