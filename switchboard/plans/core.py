"""Jobs producing the cleaned tables and the headline report figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import volumes as vol
from switchboard.operators.calls import CALL_COLUMNS, calls_without_weeks, number_day_weeks
from switchboard.plans.feeds import Feeds
from switchboard.session import work_path


def build_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the cleaned calls table, partitioned by week_start, and return it week-numbered.

    Weeks move with the latest call, so the table is stored without them and
    numbered when read.
    """
    target = work_path(spark, "calls")
    # Each week goes to few tasks (a large one is split), so that its partition gets few files.
    calls = calls_without_weeks(Feeds(spark, folder).raw_legs).hint("rebalance", F.col("week_start"))
    calls.write.mode("errorifexists").partitionBy("week_start").parquet(target)
    stored = spark.read.schema(calls.schema).parquet(target)
    return number_day_weeks(stored).select(*CALL_COLUMNS)


def build_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the cleaned, deduplicated and tagged abandoned table and return it."""
    return Feeds(spark, folder).abandoned


def weekly_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, answered, abandoned and total per report week and type, with subtotals."""
    feeds = Feeds(spark, folder)
    return vol.weekly_volumes(feeds.calls, feeds.abandoned)


def abandonment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Abandonment rate overall, per type and per week and type."""
    feeds = Feeds(spark, folder)
    return vol.abandonment_rates(vol.weekly_volumes(feeds.calls, feeds.abandoned))


def report_as_of(spark: SparkSession, folder: str, as_of: str = "2026-01-25") -> DataFrame:
    """Volumes and rates as they would have been reported on a past date.

    Only calls and abandons up to the end of ``as_of`` count, trade callers
    are known only from calls up to then, and weeks are whole days back from
    ``as_of``.
    """
    feeds = Feeds(spark, folder, as_of=as_of)
    volumes = vol.weekly_volumes(feeds.calls, feeds.abandoned)
    cells = volumes.where(F.col("week").isNotNull() & F.col("customer_type").isNotNull())
    return vol.abandonment_rates(cells)
