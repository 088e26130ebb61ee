"""Integrity and reconciliation checks of the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import metrics as m
from switchboard.operators import volumes as vol
from switchboard.plans.feeds import Feeds


def _long(df: DataFrame, figures: dict) -> DataFrame:
    """One-row aggregate ``df`` unpivoted to (check, value) text rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check"), v.cast("string").alias("value")) for k, v in figures.items()
    ])).alias("c")).select("c.check", "c.value")


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, duplicate keys, time range and week numbering of the cleaned feeds, as (check, value) rows.

    One aggregation per table: the calls are counted per call_id once, which
    gives the row count, the repeated ids, the time range and the smallest
    week together; the abandons likewise per (caller_id, call_start).
    """
    f = Feeds(spark, folder)
    per_id = f.calls.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("call_start").alias("lo"), F.max("call_start").alias("hi"),
        F.min("week").alias("wk"))
    calls = per_id.agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("dups"),
                       F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min("wk").alias("wk"))
    per_key = f.untyped_abandoned.groupBy("caller_id", "call_start").agg(F.count(F.lit(1)).alias("n"))
    abandons = per_key.agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("dups"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (
        _long(f.raw_legs.agg(F.count(F.lit(1)).alias("n")), {"raw_legs": F.col("n")})
        .unionByName(_long(f.raw_abandoned.agg(F.count(F.lit(1)).alias("n")), {"raw_abandoned": F.col("n")}))
        .unionByName(_long(calls, {
            "calls": F.coalesce(F.col("rows"), F.lit(0)),
            "duplicate_call_ids": F.col("dups"),
            "first_call": F.date_format("lo", fmt),
            "last_call": F.date_format("hi", fmt),
            "weeks_from_one": F.coalesce(F.col("wk") == 1, F.lit(False)),
        }))
        .unionByName(_long(abandons, {"abandoned": F.coalesce(F.col("rows"), F.lit(0)),
                                      "duplicate_abandon_keys": F.col("dups")}))
    )


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reported weekly figures against a direct recount and against the weekday sums."""
    f = Feeds(spark, folder)
    reported = vol.weekly_volumes(f.calls, f.abandoned).where(F.col("week").isNotNull())
    rc = f.calls.where(F.col("week").isin(1, 2)).select("week", "customer_type", F.lit(1).alias("c"), F.lit(0).alias("a"))
    ra = f.abandoned.where(F.col("week").isin(1, 2)).select("week", "customer_type", F.lit(0).alias("c"), F.lit(1).alias("a"))
    recount = rc.unionByName(ra).rollup("week", "customer_type").agg(
        F.sum("c").alias("r_calls"), F.sum("a").alias("r_abandoned")).where(F.col("week").isNotNull())
    daily = m.weekday_abandonment(f.calls, f.abandoned).groupBy("week").agg(
        F.sum("calls").alias("d_calls"), F.sum("abandoned").alias("d_abandoned")).withColumn(
        "customer_type", F.lit(None).cast("string"))
    keys = ["week", "customer_type"]

    def on(a, b):
        return (a["week"] == b["week"]) & a["customer_type"].eqNullSafe(b["customer_type"])

    j = (reported.join(recount, on(reported, recount), "left").drop(recount["week"]).drop(recount["customer_type"]))
    j = j.join(daily, on(j, daily), "left").drop(daily["week"]).drop(daily["customer_type"])
    rows = j.select(*keys, F.explode(F.array(
        F.struct(F.lit("calls").alias("metric"), F.col("calls").alias("reported"),
                 F.col("r_calls").alias("recount"), F.col("d_calls").alias("weekday_sum")),
        F.struct(F.lit("abandoned").alias("metric"), F.col("abandoned").alias("reported"),
                 F.col("r_abandoned").alias("recount"), F.col("d_abandoned").alias("weekday_sum")),
    )).alias("r")).select(*keys, "r.*")
    rec = F.coalesce(F.col("recount"), F.lit(0))
    agree = (F.col("reported") == rec) & F.coalesce(F.col("weekday_sum") == F.col("reported"), F.lit(True))
    return rows.select(*keys, "metric", F.col("reported").cast("bigint").alias("reported"),
                       rec.cast("bigint").alias("recount"), F.col("weekday_sum").cast("bigint").alias("weekday_sum"),
                       agree.alias("passed"))
