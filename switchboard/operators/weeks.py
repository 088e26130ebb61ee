"""Week numbering schemes and opening-hours tags.

Anchors (the latest call, its date, the time-span midpoint) are one-value
aggregates attached as scalar subqueries, so no anchor is ever collected to
the Python process and no join is needed to attach it.  ``with_anchor``
attaches an anchor as one column before the scheme's expression uses it, so
the subquery is planned and run once however often the expression refers
to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.config import OPENING_HOURS
from switchboard.functions.times import monday_of


def with_anchor(df: DataFrame, anchor: Column, scheme, name: str = "week") -> DataFrame:
    """Add ``name`` = ``scheme(anchor)``, with the anchor evaluated once as a column."""
    return df.withColumn("_anchor", anchor).withColumn(name, scheme(F.col("_anchor"))).drop("_anchor")


def latest_call_date(calls: DataFrame) -> Column:
    """Date of the latest call_start over all calls, as a scalar subquery."""
    return calls.select(F.max(F.to_date("call_start"))).scalar()


def latest_call_time(calls: DataFrame) -> Column:
    """Latest call_start over all calls, as a scalar subquery."""
    return calls.select(F.max("call_start")).scalar()


def day_week(ts: Column, anchor_date: Column) -> Column:
    """Whole-day report weeks: 1 for D-6..D, 2 for D-13..D-7, else 3 (NULL time is 3)."""
    back = F.datediff(anchor_date, F.to_date(ts))
    return (
        F.when(back.between(0, 6), F.lit(1))
        .when(back.between(7, 13), F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def rolling_week(ts: Column, anchor_ts: Column) -> Column:
    """Rolling weeks ending at M: 1 for (M-7d, M], 2 for (M-14d, M-7d], else 3."""
    w1_start = anchor_ts - F.expr("INTERVAL 7 DAYS")
    w2_start = anchor_ts - F.expr("INTERVAL 14 DAYS")
    return (
        F.when((ts > w1_start) & (ts <= anchor_ts), F.lit(1))
        .when((ts > w2_start) & (ts <= w1_start), F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def monday_week_start(anchor_ts: Column) -> Column:
    """Monday starting week 1: the Monday on or before M's date, or the one before if M is a Monday."""
    monday = monday_of(anchor_ts)
    return F.when(F.weekday(anchor_ts) == 0, F.date_sub(monday, 7)).otherwise(monday)


def monday_week(ts: Column, week1_monday: Column) -> Column:
    """Calendar weeks cut at midnight: 1 for [W, W+7d), 2 for [W-7d, W), else 3."""
    d = F.to_date(ts)
    return (
        F.when((d >= week1_monday) & (d < F.date_add(week1_monday, 7)), F.lit(1))
        .when((d >= F.date_sub(week1_monday, 7)) & (d < week1_monday), F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def week_index(ts: Column, latest_monday: Column) -> Column:
    """Whole Monday weeks back from the latest Monday, plus one; NULL time gives NULL."""
    return (F.floor(F.datediff(latest_monday, monday_of(ts)) / 7) + 1).cast("int")


def midpoint(calls: DataFrame) -> Column:
    """Earliest call_start plus half the calls' time span, floored to the microsecond."""
    span = calls.select(
        F.timestamp_add(
            "MICROSECOND",
            F.floor(F.timestamp_diff("MICROSECOND", F.min("call_start"), F.max("call_start")) / 2),
            F.min("call_start"),
        )
    )
    return span.scalar()


def half(ts: Column, mid: Column) -> Column:
    """1 at or after the midpoint, 2 before it, NULL for a NULL time."""
    return F.when(ts.isNull(), F.lit(None)).when(ts >= mid, F.lit(1)).otherwise(F.lit(2)).cast("int")


def business_period(ts: Column, schedule: dict | None = None) -> Column:
    """'before', 'during' or 'after' opening hours, judged on the hour of the time."""
    schedule = schedule or OPENING_HOURS
    wd = F.weekday(ts)
    hr = F.hour(ts)
    opening = None
    closing = None
    for day, (open_h, close_h) in sorted(schedule.items()):
        opening = (opening.when(wd == day, F.lit(open_h)) if opening is not None
                   else F.when(wd == day, F.lit(open_h)))
        closing = (closing.when(wd == day, F.lit(close_h)) if closing is not None
                   else F.when(wd == day, F.lit(close_h)))
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(hr < opening, F.lit("before"))
        .when(hr >= closing, F.lit("after"))
        .otherwise(F.lit("during"))
    )


def report_periods(calls: DataFrame, scheme: str = "day") -> DataFrame:
    """Period dimension of the two report weeks: week, dates, This/Last Week name and dd/MM/yyyy label.

    The two rows are derived from the calls' one-row anchor aggregate.
    """
    if scheme == "monday":
        anchor = calls.agg(monday_week_start(F.max("call_start")).alias("w1"))
        w1_start, w1_end = F.col("w1"), F.date_add("w1", 6)
    elif scheme == "day":
        anchor = calls.agg(F.max(F.to_date("call_start")).alias("d"))
        w1_start, w1_end = F.date_sub("d", 6), F.col("d")
    else:
        raise ValueError(f"unknown week scheme {scheme!r}")
    periods = anchor.select(F.explode(F.array(
        F.struct(F.lit(1).alias("week"), w1_start.alias("start_date"), w1_end.alias("end_date"),
                 F.lit("This Week").alias("name")),
        F.struct(F.lit(2).alias("week"), F.date_sub(w1_start, 7).alias("start_date"),
                 F.date_sub(w1_end, 7).alias("end_date"), F.lit("Last Week").alias("name")),
    )).alias("p")).select("p.*")
    return periods.withColumn(
        "label",
        F.concat_ws(" - ", F.date_format("start_date", "dd/MM/yyyy"), F.date_format("end_date", "dd/MM/yyyy")),
    ).withColumn("week", F.col("week").cast("int"))
