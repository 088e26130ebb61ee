"""Report-week measure jobs over the cleaned feeds of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.text import ENDED_BY_COLON_PATTERN, empty_to_null, trim_space
from switchboard.functions.times import parse_call_time
from switchboard.operators import legs as leg_ops
from switchboard.operators import metrics as m
from switchboard.operators.contacts import abandon_id
from switchboard.operators.weeks import day_week, latest_call_date, with_anchor
from switchboard.plans.feeds import Feeds


def avg_wait_talk(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ring and talk seconds per report week and type, unanswered calls included."""
    return m.avg_wait_talk(Feeds(spark, folder).calls)


def weekday_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Abandons with wait spread, answered and other calls per report week and weekday."""
    f = Feeds(spark, folder)
    return m.weekday_abandonment(f.calls, f.untyped_abandoned)


def weekday_wait_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Abandon waits in minutes (min, most common, max) beside status-deduplicated leg totals."""
    f = Feeds(spark, folder)
    latest = latest_call_date(f.unweeked_calls)
    # The time is part of the deduplication key, so older legs can go first.
    legs = with_anchor(f.raw_legs, latest, lambda a: day_week(parse_call_time(F.col("call_time")), a))
    dedup = leg_ops.dedup_by_status(legs.where(F.col("week") < 3).drop("week"))
    dedup = with_anchor(dedup, latest, lambda a: day_week(F.col("call_time"), a))
    return m.weekday_wait_mode(f.untyped_abandoned, dedup)


def time_to_abandon(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wait, abandons and the busiest day per report week."""
    return m.time_to_abandon(Feeds(spark, folder).untyped_abandoned)


def journey_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week calls through a queue, an out-of-office message or the voice agent."""
    return m.journey_counts(Feeds(spark, folder, activity=True).calls)


def termination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week calls by who ended them."""
    return m.termination_counts(Feeds(spark, folder, activity=True).calls)


def agent_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week abandons by agent state and polling, logged-out ones by opening hours."""
    return m.agent_availability(Feeds(spark, folder).untyped_abandoned)


def out_of_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week contacts of both feeds before opening and after closing."""
    f = Feeds(spark, folder)
    return m.out_of_hours(f.calls, f.untyped_abandoned)


def talk_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Talk-time statistics of answered calls per report week and type."""
    return m.talk_time_stats(Feeds(spark, folder).calls)


def abandonment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Abandons by queue, position, polling and agent state, with wait statistics."""
    return m.abandonment_profile(Feeds(spark, folder).untagged_abandoned)


def week_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per week by type and by answered, with first and last call time."""
    return m.week_crosstab(Feeds(spark, folder).calls)


def _first_rows(df: DataFrame, feed: str, order, n: int) -> DataFrame:
    """The ``n`` first rows by ``order`` (a distributed top-n), ranked, with the feed's row count."""
    rows = df.select(F.count(F.lit(1))).scalar()
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(F.lit(feed).alias("feed"), "rank", "id", "ts", "number", "customer_type",
                         rows.alias("rows"))


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` report-week rows of each cleaned feed, with the feed's report-week row count."""
    f = Feeds(spark, folder)
    calls = f.calls.where(F.col("week").isin(1, 2)).select(
        F.col("call_id").alias("id"), F.col("call_start").alias("ts"), F.col("from_number").alias("number"),
        "customer_type")
    ab = f.abandoned.where(F.col("week").isin(1, 2)).select(
        abandon_id().alias("id"), F.col("call_start").alias("ts"), F.col("caller_id").alias("number"),
        "customer_type", "src_file", "row_ord")
    c = _first_rows(calls, "calls", [F.col("ts"), F.col("id")], n)
    a = _first_rows(ab, "abandoned", [F.col("ts"), F.col("src_file"), F.col("row_ord")], n)
    return c.unionByName(a)


def top_terminators(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` parties most often named after 'Ended by' over all calls of every direction."""
    calls = leg_ops.rollup_all_directions(Feeds(spark, folder).raw_legs)
    party = empty_to_null(trim_space(F.when(F.col("activities").rlike(ENDED_BY_COLON_PATTERN),
                                            F.regexp_extract("activities", ENDED_BY_COLON_PATTERN, 1))))
    counted = (calls.select(party.alias("party")).where(F.col("party").isNotNull())
               .groupBy("party").agg(F.count(F.lit(1)).alias("calls")))
    order = [F.col("calls").desc(), F.col("party")]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "party", "calls")


def audit_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Reproducible audit sample: up to 20 calls of each report week and 10 abandons of any week.

    Each stratum keeps the rows with the smallest seeded hash of their id,
    a distributed top-n, so every row of a stratum is equally likely and the
    same seed gives the same set.
    """
    f = Feeds(spark, folder)
    calls = f.calls.select(F.col("call_id").alias("id"), F.col("call_start").alias("ts"),
                           F.col("from_number").alias("number"), "customer_type", "week")
    ab = f.abandoned.select(abandon_id().alias("id"), F.col("call_start").alias("ts"),
                            F.col("caller_id").alias("number"), "customer_type")
    strata = [("week1", calls.where(F.col("week") == 1), 20), ("week2", calls.where(F.col("week") == 2), 20),
              ("abandoned", ab, 10)]
    parts = []
    for name, df, n in strata:
        h = F.xxhash64(F.lit(seed), F.lit(name), F.col("id"))
        parts.append(df.orderBy(h, F.col("id")).limit(n).select(
            F.lit(name).alias("stratum"), "id", "ts", "number", "customer_type"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week contacts of both feeds per weekday and hour, to staff the hours where abandons cluster."""
    f = Feeds(spark, folder)
    return m.busiest_hours(f.calls, f.untyped_abandoned)


def repeat_abandoners(spark: SparkSession, folder: str) -> DataFrame:
    """Callers who abandoned more than once in a report week, and how many later got through."""
    f = Feeds(spark, folder)
    return m.repeat_abandoners(f.calls, f.abandoned)
