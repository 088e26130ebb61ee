"""How well callers are served: answers in time, callers who ring again, and callers spoken to after they gave up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.durations import strict_seconds
from switchboard.functions.phones import match_key, strip_float_residue
from switchboard.functions.times import monday_of
from switchboard.operators.calls import timed_legs

QUEUE_NUMBER = r"(?i)queue\s*\(([0-9]+)\)"
DAY = 86400


def caller_key(number: str) -> Column:
    """Match key of a number column, whatever its writing style; NULL if it names no caller."""
    key = match_key(strip_float_residue(F.col(number)))
    return F.when(~key.isin("", "anonymous"), key)


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def with_next_event(moments: DataFrame) -> DataFrame:
    """Add ``next``, the first ``event`` of the same ``caller`` at or after each row's ``at``.

    ``event`` is a struct that begins with its own time, which is also the
    row's ``at``; it is NULL on rows that are only looked up.  Each caller's
    weeks are searched apart, so that a very busy caller is spread over tasks;
    a week without a later event takes the first one of the weeks after it.
    """
    weekly = moments.withColumn("week_start", monday_of(F.col("at")))
    later = Window.partitionBy("caller", "week_start").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weeks_after = Window.partitionBy("caller").orderBy(F.desc("week_start")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = weekly.groupBy("caller", "week_start").agg(F.min("event").alias("first")).select(
        "caller", "week_start", F.min("first").over(weeks_after).alias("after"))
    return weekly.withColumn("next", F.min("event").over(later)).join(firsts, ["caller", "week_start"]).withColumn(
        "next", F.coalesce("next", "after")).drop("after", "week_start")


def queue_service_levels(calls: DataFrame, abandoned: DataFrame, seconds: int = 20) -> DataFrame:
    """Per week and queue: calls, answers, answers within ``seconds`` of ringing, abandons and their shares.

    A contact counts once in each queue that its text names, and under a NULL
    queue if it names none.
    """
    def queues(text: str) -> Column:
        return F.explode_outer(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(QUEUE_NUMBER), F.lit(1)))).alias("queue")

    answered = F.col("is_answered")
    contacts = calls.select(
        monday_of(F.col("call_start")).alias("week_start"), queues("call_activity_details"), F.lit(True).alias("call"),
        answered.alias("answered"), (answered & (F.col("ringing_total_sec") <= seconds)).alias("in_time"),
    ).unionByName(abandoned.where(F.col("call_start").isNotNull()).select(
        monday_of(F.col("call_start")).alias("week_start"), queues("queue"), *[F.lit(False).alias(c) for c in ("call", "answered", "in_time")]))
    return contacts.groupBy("week_start", "queue").agg(
        F.count_if("call").alias("calls"), F.count_if("answered").alias("answered"), F.count_if("in_time").alias("answered_in_time"),
        F.count_if(~F.col("call")).alias("abandons"), (100 * F.count_if("in_time") / F.count(F.lit(1))).alias("service_level_pct"),
        (100 * F.count_if(~F.col("call")) / F.count(F.lit(1))).alias("abandoned_pct"))


def repeat_contacts(calls: DataFrame, abandoned: DataFrame, days: int = 7) -> DataFrame:
    """Per week and customer type: answered calls, and those whose caller made contact again within ``days``.

    Calls too recent to have had that many days, and calls without a caller's
    number, are not judged.
    """
    start = F.col("call_start")
    times = calls.select(caller_key("from_number").alias("caller"), start.alias("at")).unionByName(
        abandoned.select(caller_key("caller_id").alias("caller"), start.alias("at"))).where("caller is not null and at is not null").distinct()
    latest = calls.select(F.max("call_start")).scalar()
    # A contact in the same second is none; times have whole seconds, so the search begins one later.
    judged = calls.where(F.col("is_answered") & (_seconds_between(start, latest) >= days * DAY)).groupBy(
        caller_key("from_number").alias("caller"), F.timestamp_add("SECOND", F.lit(1), start).alias("at"), "customer_type",
    ).agg(F.count(F.lit(1)).alias("answered")).where("caller is not null")
    found = with_next_event(judged.unionByName(times.withColumn("event", F.struct("at")), allowMissingColumns=True)).where("answered is not null")
    again = F.coalesce(_seconds_between(F.col("at"), F.col("next.at")) < days * DAY, F.lit(False))
    return found.groupBy(monday_of(F.timestamp_add("SECOND", F.lit(-1), F.col("at"))).alias("week_start"), "customer_type").agg(
        F.sum("answered").alias("answered"), F.sum(F.when(again, F.col("answered")).otherwise(0)).alias("repeated"),
    ).withColumn("repeated_pct", 100 * F.col("repeated") / F.col("answered"))


def abandon_recovery(abandoned: DataFrame, calls: DataFrame, raw_legs: DataFrame) -> DataFrame:
    """Per week and customer type: abandons, how their callers were spoken to later, if at all, and the median time to that.

    The first conversation counts: an answered call from the caller or an
    outbound leg to them with talk; at equal times the answered call.
    """
    spoken = calls.where("is_answered").select(caller_key("from_number").alias("caller"), F.col("call_start").alias("at"), F.lit(0).alias("back")).unionByName(
        timed_legs(raw_legs).where((F.col("direction") == "Outbound") & (strict_seconds(F.col("talking")) > 0))
        .select(caller_key("to_number").alias("caller"), F.col("call_ts").alias("at"), F.lit(1).alias("back")),
    ).where("caller is not null").groupBy("caller", "at").agg(F.min("back").alias("back"))
    waiting = abandoned.groupBy(caller_key("caller_id").alias("caller"), F.col("call_start").alias("at"), "customer_type").agg(
        F.count(F.lit(1)).alias("abandons")).where("caller is not null and at is not null")
    found = with_next_event(waiting.unionByName(
        spoken.select("caller", "at", F.struct("at", "back").alias("event")), allowMissingColumns=True)).where("abandons is not null")

    def those(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("abandons")).otherwise(0))

    return found.groupBy(monday_of(F.col("at")).alias("week_start"), "customer_type").agg(
        F.sum("abandons").alias("abandons"), those(F.col("next.back") == 0).alias("called_again"), those(F.col("next.back") == 1).alias("called_back"),
        those(F.col("next").isNull()).alias("unreached"),
        F.percentile(_seconds_between(F.col("at"), F.col("next.at")), F.lit(0.5), F.col("abandons")).alias("median_sec"))
