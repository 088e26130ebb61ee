"""From raw call-log lines to one cleaned row per inbound call.

The rollup runs in two aggregation levels over one hash partitioning by
call_id: legs are aggregated per (call_id, src_file), then per call_id the
group of the lowest src_file is kept.  A call's legs are few (a call id is
never a hot key; hot callers spread over many call ids), so one exchange of
the inbound legs serves both levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.config import ACTIVITY_JOINER, DIRECTION_JOINER, INBOUND_DIRECTIONS, STATUS_JOINER
from switchboard.functions.durations import strict_seconds
from switchboard.functions.text import leg_class
from switchboard.functions.times import day_name, monday_of, parse_call_time
from switchboard.operators.weeks import day_week, latest_call_date, with_anchor

CALL_COLUMNS = [
    "call_id", "call_start", "from_number", "to_number", "directions", "statuses",
    "ringing_total_sec", "talking_total_sec", "customer_type", "call_activity_details",
    "is_answered", "is_abandoned", "date", "day_name", "week", "week_start",
]


def timed_legs(raw_legs: DataFrame) -> DataFrame:
    """Legs whose call_time parses, with the parsed time as ``call_ts``; footer lines drop out."""
    return raw_legs.withColumn("call_ts", parse_call_time(F.col("call_time"))).where(F.col("call_ts").isNotNull())


def inbound_legs(raw_legs: DataFrame) -> DataFrame:
    """Timed legs of inbound direction with a call id, durations in seconds and leg class."""
    return (
        timed_legs(raw_legs)
        .where(F.col("direction").isin(*INBOUND_DIRECTIONS) & F.col("call_id").isNotNull())
        .select(
            "src_file", "row_ord", "call_id", "call_ts", "from_number", "to_number",
            "direction", "status", "activity",
            strict_seconds(F.col("ringing")).alias("ring_sec"),
            strict_seconds(F.col("talking")).alias("talk_sec"),
            leg_class(F.col("activity")).alias("leg_class"),
        )
    )


def _first_non_null(col: str, order: str = "row_ord"):
    """First non-NULL value by ``order``: rows holding NULL get a NULL ordering key."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def _sorted_set(col: str, joiner: str):
    return F.array_join(F.array_sort(F.collect_set(col)), joiner)


def per_file_calls(legs: DataFrame, activity: bool = True) -> DataFrame:
    """Roll inbound legs up per (call_id, src_file), without the activity text if ``activity`` is false.

    Earliest time; first non-NULL from/to number by row_ord; sorted distinct
    directions, statuses and activities; summed ring and talk seconds; and
    whether any leg is trade or retail.
    """
    text = [_sorted_set("activity", ACTIVITY_JOINER).alias("call_activity_details")] if activity else []
    return legs.groupBy("call_id", "src_file").agg(
        F.min("call_ts").alias("call_start"),
        _first_non_null("from_number").alias("from_number"),
        _first_non_null("to_number").alias("to_number"),
        _sorted_set("direction", DIRECTION_JOINER).alias("directions"),
        _sorted_set("status", STATUS_JOINER).alias("statuses"),
        F.sum("ring_sec").alias("ringing_total_sec"),
        F.sum("talk_sec").alias("talking_total_sec"),
        F.bool_or(F.col("leg_class") == "trade").alias("any_trade"),
        F.bool_or(F.col("leg_class") == "retail").alias("any_retail"),
        *text,
    )


def pick_lowest_file(per_file: DataFrame, default_type: str = "retail") -> DataFrame:
    """Per call_id, the per-file rollup of the lowest src_file, with its customer type.

    Trade if any leg is trade, else retail if any leg is retail, else
    ``default_type``.
    """
    fields = [c for c in per_file.columns if c not in ("call_id", "src_file")]
    chosen = per_file.groupBy("call_id").agg(
        F.min_by(F.struct(*fields), F.col("src_file")).alias("c")
    )
    return chosen.select(
        "call_id",
        *[F.col(f"c.{f}").alias(f) for f in fields if f not in ("any_trade", "any_retail")],
        F.when(F.col("c.any_trade"), F.lit("trade"))
        .when(F.col("c.any_retail"), F.lit("retail"))
        .otherwise(F.lit(default_type))
        .alias("customer_type"),
    )


def rollup_calls(legs: DataFrame, default_type: str = "retail", activity: bool = True) -> DataFrame:
    """Roll inbound legs up to calls, the lowest src_file's legs winning per call_id.

    The legs are hash-partitioned by call_id once; both aggregation levels
    (per call and file, then per call) are satisfied by that partitioning,
    so the plan has a single exchange.  Activity text, most of a leg's bytes,
    differs from leg to leg, so map-side partial aggregation would shrink
    little and a second exchange would move the text again.
    """
    return pick_lowest_file(per_file_calls(legs.repartition("call_id"), activity), default_type)


def add_outcomes(calls: DataFrame) -> DataFrame:
    """is_answered: talk > 0; is_abandoned: talk = 0 and ring > 0."""
    return calls.withColumn("is_answered", F.col("talking_total_sec") > 0).withColumn(
        "is_abandoned", (F.col("talking_total_sec") == 0) & (F.col("ringing_total_sec") > 0)
    )


def add_calendar(df: DataFrame, ts: str = "call_start") -> DataFrame:
    """date, English day name and Monday week_start of a time column."""
    return (
        df.withColumn("date", F.to_date(ts))
        .withColumn("day_name", day_name(F.col(ts)))
        .withColumn("week_start", monday_of(F.col(ts)))
    )


def calls_without_weeks(raw_legs: DataFrame, default_type: str = "retail", activity: bool = True) -> DataFrame:
    """Cleaned calls of the export lines, before week numbering."""
    return add_calendar(add_outcomes(rollup_calls(inbound_legs(raw_legs), default_type, activity)))


def number_day_weeks(calls: DataFrame, as_of=None) -> DataFrame:
    """Add ``week`` by whole days back from the latest call date (or from ``as_of``).

    With ``as_of`` (a date), calls after that day are removed first.
    """
    if as_of is not None:
        as_of_col = F.lit(as_of).cast("date")
        calls = calls.where(F.to_date("call_start") <= as_of_col)
        anchor = as_of_col
    else:
        anchor = latest_call_date(calls)
    return with_anchor(calls, anchor, lambda a: day_week(F.col("call_start"), a))


def build_calls(raw_legs: DataFrame, as_of=None) -> DataFrame:
    """The persisted calls table: one row per inbound call, week-numbered."""
    return number_day_weeks(calls_without_weeks(raw_legs), as_of).select(*CALL_COLUMNS)
