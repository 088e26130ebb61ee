"""Leg-level jobs over the raw call log of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import legs as leg_ops
from switchboard.operators.calls import add_calendar, add_outcomes, inbound_legs, rollup_calls
from switchboard.operators.weeks import with_anchor
from switchboard.plans.feeds import Feeds, stored


def dedup_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """One inbound leg per call id and time, answered preferred over unanswered over others."""
    return leg_ops.dedup_by_status(Feeds(spark, folder).raw_legs)


def leg_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Status and direction values, answered legs without talk, calls with several statuses or activities."""
    return leg_ops.leg_anomalies(Feeds(spark, folder).raw_legs)


def coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Time coverage of the export files per file, date, weekday, Monday week and overall."""
    return leg_ops.coverage_profile(Feeds(spark, folder).raw_legs)


def distinct_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct export lines over all files with copy counts and first file."""
    return leg_ops.distinct_legs(Feeds(spark, folder).raw_legs)


def rollup_all_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of every direction rolled up per call id, with ring, talk and cost sums."""
    return leg_ops.rollup_all_directions(Feeds(spark, folder).raw_legs)


def file_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping export-file pairs with shared and one-sided timestamps."""
    return leg_ops.file_overlap(Feeds(spark, folder).raw_legs)


def classification_sensitivity(spark: SparkSession, folder: str, start: str | None = None,
                               end: str | None = None) -> DataFrame:
    """Customer-type counts in [start, end] with unclassified calls kept 'unknown' versus defaulted to retail.

    One rollup serves both rules: calls without a classified leg are
    'unknown' under one rule and 'retail' under the other.  Without dates the
    range is the two report weeks.
    """
    calls = stored(add_calendar(add_outcomes(rollup_calls(inbound_legs(Feeds(spark, folder).raw_legs), "unknown", activity=False))),
                   "calls_unknown_default")
    if start is None or end is None:
        last = calls.select(F.max(F.to_date("call_start"))).scalar()
        in_range = with_anchor(calls, last, lambda a: F.col("date").between(F.date_sub(a, 13), a), "_in").where("_in")
    else:
        in_range = calls.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    both = in_range.select(F.explode(F.array(
        F.struct(F.lit("retail_default").alias("rule"),
                 F.when(F.col("customer_type") == "unknown", F.lit("retail")).otherwise(F.col("customer_type")).alias("t")),
        F.struct(F.lit("unknown_default").alias("rule"), F.col("customer_type").alias("t")),
    )).alias("r")).select("r.*")
    counts = both.groupBy("t").agg(
        F.count_if(F.col("rule") == "retail_default").alias("with_retail_default"),
        F.count_if(F.col("rule") == "unknown_default").alias("with_unknown_default"))
    return counts.select(F.col("t").alias("customer_type"), "with_retail_default", "with_unknown_default",
                         (F.col("with_unknown_default") - F.col("with_retail_default")).alias("difference"))
