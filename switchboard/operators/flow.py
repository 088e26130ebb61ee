"""The ways of calls through the phone system, and of exported contacts into the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.phones import strip_float_residue
from switchboard.functions.times import monday_of
from switchboard.operators.calls import inbound_legs, timed_legs


def call_flow(raw_legs: DataFrame) -> DataFrame:
    """How often calls went from one station (dialled number, queue or extension) to the next, and how many of them stayed unanswered.

    Every route begins at 'start' and ends at 'end'.  Calls and their legs are
    those of the cleaned calls: the lowest file that has the call.
    """
    leg = F.struct("call_ts", "row_ord", F.col("to_number").alias("station"))
    routes = inbound_legs(raw_legs).select("call_id", "src_file", "talk_sec", leg.alias("leg")).repartition("call_id").groupBy("call_id", "src_file").agg(
        F.array_sort(F.collect_list("leg"))["station"].alias("stations"), (F.sum("talk_sec") == 0).alias("unanswered"),
    ).groupBy("call_id").agg(F.min_by(F.struct("stations", "unanswered"), "src_file").alias("r")).select("call_id", "r.*")
    step = F.explode(F.arrays_zip(F.concat(F.array(F.lit("start")), "stations").alias("from_station"),
                                  F.concat("stations", F.array(F.lit("end"))).alias("to_station")))
    # Counted within each call first, so that no distinct count is needed.
    per_call = routes.select("call_id", "unanswered", step.alias("s")).groupBy("call_id", "unanswered", "s").agg(F.count(F.lit(1)).alias("steps"))
    return per_call.groupBy("s.from_station", "s.to_station").agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("calls"), F.count_if("unanswered").alias("unanswered"))


def late_arrivals(raw_legs: DataFrame, raw_abandoned: DataFrame) -> DataFrame:
    """Per feed and week: how many of the week's contacts arrived with each weekly delivery, and how complete it was then.

    A file counts as delivered in the week of its latest line.  A contact
    arrives with the earliest delivery that holds it, however often it is
    delivered again.
    """
    def arrived(lines: DataFrame, contacts: DataFrame, feed: str, *key: str) -> DataFrame:
        delivered = timed_legs(lines).groupBy("src_file").agg(monday_of(F.max("call_ts")).alias("delivered_week"))
        # One row for each contact and file before the join.
        held = contacts.groupBy(*key, "src_file").agg(F.min("call_ts").alias("at"))
        return held.join(delivered, "src_file").groupBy(*key).agg(
            monday_of(F.min("at")).alias("week_start"), F.min("delivered_week").alias("delivered_week"),
        ).groupBy(F.lit(feed).alias("feed"), "week_start", "delivered_week").agg(F.count(F.lit(1)).alias("arrived"))

    abandons = timed_legs(raw_abandoned).withColumn("caller_id", strip_float_residue(F.col("caller_id")))
    weeks = arrived(raw_legs, inbound_legs(raw_legs), "calls", "call_id").unionByName(
        arrived(raw_abandoned, abandons, "abandoned", "caller_id", "call_time"))
    week = Window.partitionBy("feed", "week_start")

    def total(window: Window) -> Column:
        return F.sum("arrived").over(window)

    return weeks.select("*", total(week.orderBy("delivered_week")).alias("known"), total(week).alias("of")).select(
        "feed", "week_start", "delivered_week", "arrived", "known", (100 * F.col("known") / F.col("of")).alias("known_pct"))
