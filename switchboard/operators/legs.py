"""Leg-level jobs: deduplication variants, profiling and file overlap."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.config import ACTIVITY_JOINER, INBOUND_DIRECTIONS, STATUS_JOINER
from switchboard.functions.durations import strict_seconds
from switchboard.functions.times import day_name, monday_of
from switchboard.operators.calls import timed_legs
from switchboard.sources.tables import LEG_EXPORT_COLUMNS

STATUS_PRIORITY = {"Answered": 0, "Unanswered": 1}
# Seconds of a day, and files that are compared with as many others at once.
DAY = 86_400
FILES_BLOCK = 256


def dedup_by_status(raw_legs: DataFrame) -> DataFrame:
    """One inbound leg per (call_id, call time): Answered first, then Unanswered, then any other.

    Ties go to the smallest (src_file, row_ord).
    """
    legs = timed_legs(raw_legs).where(F.col("direction").isin(*INBOUND_DIRECTIONS) & F.col("call_id").isNotNull())
    priority = F.coalesce(
        F.when(F.col("status") == "Answered", F.lit(0)).when(F.col("status") == "Unanswered", F.lit(1)), F.lit(2))
    chosen = legs.groupBy("call_id", F.col("call_ts").alias("call_time")).agg(
        F.min_by(F.struct("src_file", "row_ord", "status"), F.struct(priority, F.col("src_file"), F.col("row_ord"))).alias("l")
    )
    return chosen.select("call_id", "call_time", "l.src_file", "l.row_ord", "l.status")


def leg_anomalies(raw_legs: DataFrame) -> DataFrame:
    """Status and direction value counts, answered legs without talk, and calls with mixed statuses or activities."""
    legs = timed_legs(raw_legs)
    # Value counts and the answered-without-talk count share one pass; a zero
    # seed row keeps the latter present when no leg qualifies.
    zero_talk = ((F.col("status") == "Answered") & (strict_seconds(F.col("talking")) == 0)).cast("bigint")
    rows = legs.select(F.explode(F.array(
        F.struct(F.lit("status").alias("check"), F.col("status").alias("value"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("direction").alias("check"), F.col("direction").alias("value"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("answered_zero_talk").alias("check"), F.lit("all").alias("value"),
                 F.coalesce(zero_talk, F.lit(0).cast("bigint")).alias("n")),
    )).alias("v")).select("v.*")
    seed = legs.sparkSession.range(1).select(F.lit("answered_zero_talk").alias("check"), F.lit("all").alias("value"),
                                             F.lit(0).cast("bigint").alias("n"))
    values = rows.unionByName(seed).groupBy("check", "value").agg(F.sum("n").cast("bigint").alias("count"))
    per_call = legs.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        (F.min("status") != F.max("status")).alias("statuses"), (F.min("activity") != F.max("activity")).alias("activities"))
    multi = per_call.agg(
        F.count_if("statuses").alias("multi_status"),
        F.count_if("activities").alias("multi_activity"),
    ).select(F.explode(F.array(
        F.struct(F.lit("multi_status").alias("check"), F.lit("all").alias("value"), F.col("multi_status").alias("count")),
        F.struct(F.lit("multi_activity").alias("check"), F.lit("all").alias("value"), F.col("multi_activity").alias("count")),
    )).alias("m")).select("m.*")
    return values.unionByName(multi)


def coverage_profile(raw_legs: DataFrame) -> DataFrame:
    """Time coverage of the export files per file, date, weekday, Monday week, file and date, and overall.

    One pass: each leg is expanded into its six (grain, key) rows; distinct
    call ids are counted per key with Spark's distinct-aggregate plan.
    """
    legs = timed_legs(raw_legs).select("src_file", "call_id", "call_ts")
    d = F.date_format("call_ts", "yyyy-MM-dd")
    keyed = legs.select("call_id", "call_ts", F.explode(F.array(
        F.struct(F.lit("file").alias("grain"), F.col("src_file").alias("key")),
        F.struct(F.lit("date").alias("grain"), d.alias("key")),
        F.struct(F.lit("weekday").alias("grain"), day_name(F.col("call_ts")).alias("key")),
        F.struct(F.lit("week").alias("grain"), F.date_format(monday_of(F.col("call_ts")), "yyyy-MM-dd").alias("key")),
        F.struct(F.lit("file_date").alias("grain"), F.concat_ws("|", F.col("src_file"), d).alias("key")),
        F.struct(F.lit("all").alias("grain"), F.lit("all").alias("key")),
    )).alias("g")).select("call_id", "call_ts", "g.*")
    agg = keyed.groupBy("grain", "key").agg(
        F.min("call_ts").alias("first_ts"), F.max("call_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("legs"), F.count_distinct("call_id").alias("calls"),
    )
    ranged = F.col("grain").isin("file", "all")
    return agg.select(
        "grain", "key",
        F.when(ranged, F.col("first_ts")).alias("first_ts"),
        F.when(ranged, F.col("last_ts")).alias("last_ts"),
        "legs", "calls",
        F.when(F.col("grain") == "all", F.datediff(F.to_date("last_ts"), F.to_date("first_ts"))).cast("int").alias("span_days"),
    )


def distinct_legs(raw_legs: DataFrame) -> DataFrame:
    """Distinct export lines over all files (footers left out), with copies and first file."""
    return (raw_legs.where(F.col("call_time") != "Totals")
            .groupBy(*LEG_EXPORT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("src_file").alias("first_file")))


def _first_by_line(col: str):
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct("src_file", "row_ord")))


def rollup_all_directions(raw_legs: DataFrame) -> DataFrame:
    """Legs of every direction and file rolled up per call id, with ring, talk and cost sums."""
    legs = timed_legs(raw_legs).where(F.col("call_id").isNotNull())
    cost = F.col("cost").try_cast("decimal(20,8)")  # rounded once, after the sum
    return legs.groupBy("call_id").agg(
        F.min("call_ts").alias("call_start"),
        _first_by_line("from_number").alias("from_number"),
        _first_by_line("to_number").alias("to_number"),
        _first_by_line("direction").alias("direction"),
        F.sum(strict_seconds(F.col("ringing"))).alias("ringing_total_sec"),
        F.sum(strict_seconds(F.col("talking"))).alias("talking_total_sec"),
        F.sum(cost).cast("decimal(12,2)").alias("cost"),
        F.array_join(F.array_sort(F.collect_set("status")), STATUS_JOINER).alias("statuses"),
        F.array_join(F.array_sort(F.collect_set("activity")), ACTIVITY_JOINER).alias("activities"),
    )


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _compare_days(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare each file of one block with each of the other on one day: common seconds, and each side's within both ranges."""
    one, other = (rows[rows["block"] == rows[side].iloc[0]] for side in ("one", "other"))
    apart, found = rows["one"].iloc[0] != rows["other"].iloc[0], []
    if len(one) and len(other):
        names, firsts, lasts = (other[c].to_numpy() for c in ("src_file", "first", "last"))
        theirs = [np.sort(s) for s in other["seconds"]]
        owner, pooled = np.repeat(np.arange(len(theirs)), [len(s) for s in theirs]), np.concatenate(theirs).astype(int)
        # Seconds of each of the others up to the start and the end of each file of the first block.
        before = np.array([np.searchsorted(s, one["first"], "left") for s in theirs])
        until = np.array([np.searchsorted(s, one["last"], "right") for s in theirs])
        for i, (name, first, last, seconds) in enumerate(zip(one["src_file"], one["first"], one["last"], one["seconds"])):
            ours, has = np.sort(seconds), np.zeros(DAY, dtype=bool)
            has[ours.astype(int)] = True
            shared = np.bincount(owner[has[pooled]], minlength=len(theirs))
            mine = np.searchsorted(ours, lasts, "right") - np.searchsorted(ours, firsts, "left")
            yours = until[:, i] - before[:, i]
            lower = names > name
            meet = (np.maximum(firsts, first) <= np.minimum(lasts, last)) & (lower | apart)
            found.append(pd.DataFrame({
                "file_a": np.where(lower, name, names)[meet], "file_b": np.where(lower, names, name)[meet], "shared": shared[meet],
                "in_a": np.where(lower, mine, yours)[meet], "in_b": np.where(lower, yours, mine)[meet]}))
    return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("file_a", "file_b", "shared", "in_a", "in_b")})


def file_overlap(raw_legs: DataFrame) -> DataFrame:
    """Pairs of export files whose time ranges overlap, with shared and one-sided timestamps.

    A file's distinct timestamps of a day are one row.  The files of a day are
    compared in blocks, so that a timestamp is copied once for each block and
    not for each overlapping file; a pair's counts are summed over its days.
    """
    legs = timed_legs(raw_legs).where(F.col("src_file").isNotNull()).select("src_file", "call_ts")
    bounds = legs.groupBy("src_file").agg(F.min("call_ts").alias("lo"), F.max("call_ts").alias("hi"))
    seconds = legs.groupBy("src_file", F.to_date("call_ts").alias("day")).agg(
        F.collect_set(_second_of_day(F.col("call_ts"))).alias("seconds"))
    # A file also takes part on the days within its range that it has no leg of.
    covered = bounds.select("src_file", "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day")).select(
        "src_file", "day",
        F.when(F.to_date("lo") == F.col("day"), _second_of_day(F.col("lo"))).otherwise(0).alias("first"),
        F.when(F.to_date("hi") == F.col("day"), _second_of_day(F.col("hi"))).otherwise(DAY - 1).alias("last"))
    blocks = covered.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / FILES_BLOCK).cast("int").alias("blocks"))
    dealt = (
        covered.join(seconds, ["src_file", "day"], "left").join(blocks, "day")
        .withColumn("seconds", F.coalesce("seconds", F.array().cast("array<int>")))
        .withColumn("block", F.pmod(F.xxhash64("src_file"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("day", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block",
                "src_file", "first", "last", "seconds")
    )
    counts = dealt.groupBy("day", "one", "other").applyInPandas(
        _compare_days, "file_a string, file_b string, shared bigint, in_a bigint, in_b bigint",
    ).groupBy("file_a", "file_b").agg(*[F.sum(c).alias(c) for c in ("shared", "in_a", "in_b")])
    a, b = (bounds.select(F.col("src_file").alias(f"file_{x}"), F.col("lo").alias(f"lo_{x}"), F.col("hi").alias(f"hi_{x}")) for x in "ab")
    return counts.join(a, "file_a").join(b, "file_b").where("lo_a < hi_b AND lo_b < hi_a").select(
        "file_a", "file_b", F.greatest("lo_a", "lo_b").alias("window_start"), F.least("hi_a", "hi_b").alias("window_end"),
        "shared", (F.col("in_a") - F.col("shared")).alias("only_a"), (F.col("in_b") - F.col("shared")).alias("only_b"))
