"""The figures of successive weekly reports, each as it stood on its date.

Calls and abandons are first counted by day.  A report's weeks are sums over
those few rows, so any number of reports costs one pass over the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.phones import match_key
from switchboard.operators.history import latest_per_week

COUNTS = ["retail_calls", "trade_calls", "retail_abandoned", "trade_abandoned"]


def sundays(calls: DataFrame) -> DataFrame:
    """``report_date``: every Sunday from the first to the last day with calls."""
    span = calls.agg(F.min(F.to_date("call_start")).alias("first"), F.max(F.to_date("call_start")).alias("last"))
    first = F.next_day(F.date_sub("first", 1), "Sun")
    return span.withColumn("from", first).where("from <= last").select(F.explode(F.expr("sequence(from, last, interval 7 days)")).alias("report_date"))


def week_of(report_date: Column, day: Column) -> Column:
    """1 for the seven days up to a report date, 2 for the seven before, else NULL."""
    back = F.datediff(report_date, day)
    return F.when(back.between(0, 6), 1).when(back.between(7, 13), 2)


def figures_as_of(calls: DataFrame, abandoned: DataFrame, dates: DataFrame) -> DataFrame:
    """Counts of both weeks of every report date, zeros included; ``abandoned`` has no customer type yet.

    An abandon counts as trade in a report if its caller had a trade call by
    then.  ``contacts`` counts all calls and abandons, whatever their type.
    """
    known = calls.where("customer_type = 'trade'").groupBy(match_key(F.col("from_number")).alias("key")).agg(
        F.min(F.to_date("call_start")).alias("trade_since")).where("key is not null and key not in ('', 'anonymous')")
    daily_calls = calls.groupBy(F.to_date("call_start").alias("day"), "customer_type").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("is_answered").alias("answered"))
    daily_abandons = abandoned.withColumn("key", match_key(F.col("caller_id"))).join(known, "key", "left").groupBy(
        F.to_date("call_start").alias("day"), "trade_since").agg(F.count(F.lit(1)).alias("abandons"))
    days = daily_calls.unionByName(daily_abandons, allowMissingColumns=True)

    dates = F.broadcast(dates.distinct())
    since = F.when(F.col("trade_since") <= F.col("report_date"), "trade").otherwise("retail")

    def total(column: str, of: str | None = None) -> Column:
        kind = F.col("customer_type") if column == "calls" else since
        return F.coalesce(F.sum(F.when(kind == of, F.col(column)) if of else F.col(column)), F.lit(0))

    counted = days.join(dates, week_of(F.col("report_date"), F.col("day")).isNotNull()).groupBy(
        "report_date", week_of(F.col("report_date"), F.col("day")).alias("week")).agg(
        total("calls", "retail").alias("retail_calls"), total("calls", "trade").alias("trade_calls"),
        total("abandons", "retail").alias("retail_abandoned"), total("abandons", "trade").alias("trade_abandoned"),
        total("answered").alias("answered"), (total("calls") + total("abandons")).alias("contacts"))
    cells = dates.select("report_date", F.explode(F.array(F.lit(1), F.lit(2))).alias("week"))
    end = F.date_sub("report_date", (F.col("week") - 1) * 7)
    return cells.join(counted, ["report_date", "week"], "left").na.fill(0).select(
        "report_date", "week", F.date_sub(end, 6).alias("start_date"), end.alias("end_date"), *COUNTS, "answered", "contacts")


def out_of_balance(figures: DataFrame) -> DataFrame:
    """Report dates whose counts by type don't add up to all contacts of a week."""
    return figures.where(sum(F.col(c) for c in COUNTS) != F.col("contacts")).select("report_date").distinct()


def frozen_weeks(figures: DataFrame, history: DataFrame) -> DataFrame:
    """Replace last week's counts by what was reported of it before, and say so in ``frozen``.

    That is this week of the report seven days earlier, if there is one, else
    the newest row of the stored history.
    """
    before = figures.where("week = 1").select("start_date", "end_date", F.struct(*COUNTS).alias("reported"))
    stored = latest_per_week(history).select(
        F.col("week_start").alias("start_date"), F.col("week_end").alias("end_date"), F.struct(*COUNTS).alias("stored"))
    joined = figures.join(before, ["start_date", "end_date"], "left").join(stored, ["start_date", "end_date"], "left")
    earlier = F.when(F.col("week") == 2, F.coalesce("reported", "stored"))
    counts = {c: F.coalesce(earlier[c], F.col(c)).cast("bigint").alias(c) for c in COUNTS}
    return joined.withColumn("frozen", earlier.isNotNull()).select(
        "report_date", "week", "start_date", "end_date", *counts.values(), "answered", "frozen").select(
        "*", (F.col("retail_abandoned") + F.col("trade_abandoned")).alias("abandoned"), (F.col("retail_calls") + F.col("trade_calls")).alias("calls"),
        sum(F.col(c) for c in COUNTS).alias("total"))


def log_entries(log: DataFrame, figures: DataFrame) -> DataFrame:
    """A report-log entry for each report date, numbered on from the log's last."""
    def week(number: int) -> Column:
        told = F.struct("start_date", "end_date", F.col("retail_calls").alias("retail"), F.col("trade_calls").alias("trade"), "abandoned", "total")
        return F.max(F.when(F.col("week") == number, told))

    entries = figures.groupBy("report_date").agg(week(1).alias("this_week"), week(2).alias("last_week"))
    # A list of dates, one for each report.
    place = figures.agg(F.array_sort(F.collect_set("report_date")).alias("dates"))
    last = log.agg(F.coalesce(F.max("entry_seq"), F.lit(-1)).alias("last"))
    return entries.crossJoin(F.broadcast(place)).crossJoin(F.broadcast(last)).select(
        (F.col("last") + F.array_position("dates", F.col("report_date"))).cast("bigint").alias("entry_seq"), "report_date", "this_week", "last_week")
