"""Stored weekly history, report snapshots and the report log.

Every merge is a pure function of (stored, incoming) returning the whole new
table; callers write it to a new location, never over the table being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.rates import half_up_change, half_up_percent

HISTORY_COLUMNS = [
    "week_start", "week_end", "total_calls", "retail_calls", "trade_calls", "abandoned_total",
    "retail_abandoned", "trade_abandoned", "report_generated_date",
]
SNAPSHOT_COLUMNS = [
    "report_date", "week_number", "week_label", "week_start_date", "week_end_date", "total_calls",
    "retail_calls", "trade_calls", "abandoned_calls", "answered_calls", "abandonment_rate",
    "retail_abandonment_rate", "trade_abandonment_rate", "created_at",
]
WEEK_STRUCT = "struct<start_date:date,end_date:date,retail:bigint,trade:bigint,abandoned:bigint,total:bigint>"


def week_figures(volumes: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per report week: period dates and the figures the history tables store.

    ``volumes`` is the nine-cell weekly volume table, ``periods`` the report
    period dimension (week, start_date, end_date).
    """
    v = volumes.where(F.col("week").isNotNull())

    def pick(type_value, measure):
        cond = F.col("customer_type").isNull() if type_value is None else (F.col("customer_type") == type_value)
        return F.max(F.when(cond, F.col(measure)))

    figures = v.groupBy("week").agg(
        pick(None, "total").alias("total"),
        pick("retail", "calls").alias("retail_calls"),
        pick("trade", "calls").alias("trade_calls"),
        pick(None, "abandoned").alias("abandoned"),
        pick("retail", "abandoned").alias("retail_abandoned"),
        pick("trade", "abandoned").alias("trade_abandoned"),
        pick(None, "answered").alias("answered"),
        pick(None, "calls").alias("calls"),
    )
    return periods.select("week", "start_date", "end_date").join(figures, "week", "left")


def incoming_history_row(figures: DataFrame, run_time) -> DataFrame:
    """This week's figures shaped as a weekly-history row stamped with ``run_time``."""
    return figures.where(F.col("week") == 1).select(
        F.col("start_date").alias("week_start"), F.col("end_date").alias("week_end"),
        F.col("total").alias("total_calls"), "retail_calls", "trade_calls",
        F.col("abandoned").alias("abandoned_total"), "retail_abandoned", "trade_abandoned",
        F.lit(run_time).cast("timestamp_ntz").alias("report_generated_date"),
    )


def upsert_weekly(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows of the incoming weeks are replaced; all other rows, duplicates included, stay."""
    kept = history.join(incoming.select("week_start", "week_end"), ["week_start", "week_end"], "left_anti")
    return kept.select(*history.columns).unionByName(incoming.select(*HISTORY_COLUMNS), allowMissingColumns=True)


def incoming_snapshots(figures: DataFrame, report_date, run_time) -> DataFrame:
    """Two snapshot rows (This Week, Last Week) with per-week rates to two decimals half-up."""
    def rate(ab, calls):
        return half_up_percent(F.col(ab), F.col(calls) + F.col(ab), digits=2).cast("decimal(5,2)")

    return figures.select(
        F.lit(report_date).cast("date").alias("report_date"),
        F.col("week").cast("int").alias("week_number"),
        F.when(F.col("week") == 1, F.lit("This Week")).otherwise(F.lit("Last Week")).alias("week_label"),
        F.col("start_date").alias("week_start_date"), F.col("end_date").alias("week_end_date"),
        F.col("total").cast("int").alias("total_calls"), F.col("retail_calls").cast("int").alias("retail_calls"),
        F.col("trade_calls").cast("int").alias("trade_calls"), F.col("abandoned").cast("int").alias("abandoned_calls"),
        F.col("answered").cast("int").alias("answered_calls"),
        rate("abandoned", "calls").alias("abandonment_rate"),
        rate("retail_abandoned", "retail_calls").alias("retail_abandonment_rate"),
        rate("trade_abandoned", "trade_calls").alias("trade_abandonment_rate"),
        F.lit(run_time).cast("timestamp_ntz").alias("created_at"),
    )


def upsert_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new (report_date, week_number) keys; a stored key takes the incoming dates, counts
    and rates but keeps its week_label and created_at."""
    keys = ["report_date", "week_number"]
    s = stored.select(*SNAPSHOT_COLUMNS).alias("s")
    i = incoming.select(*SNAPSHOT_COLUMNS).alias("i")
    merged = s.join(i, keys, "full")
    replaced = [c for c in SNAPSHOT_COLUMNS if c not in keys + ["week_label", "created_at"]]
    has_in = F.col("i.week_label").isNotNull()
    return merged.select(
        *keys,
        F.coalesce(F.col("s.week_label"), F.col("i.week_label")).alias("week_label"),
        *[F.when(has_in, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in replaced],
        F.coalesce(F.col("s.created_at"), F.col("i.created_at")).alias("created_at"),
    ).select(*SNAPSHOT_COLUMNS)


def log_entry(log: DataFrame, figures: DataFrame, report_date) -> DataFrame:
    """The new report-log entry: next entry_seq, this week and last week as nested structs."""
    def week_struct(w: int) -> Column:
        f = figures.where(F.col("week") == w)
        return f.select(F.struct(
            F.col("start_date").alias("start_date"), F.col("end_date").alias("end_date"),
            F.col("retail_calls").cast("bigint").alias("retail"), F.col("trade_calls").cast("bigint").alias("trade"),
            F.col("abandoned").cast("bigint").alias("abandoned"), F.col("total").cast("bigint").alias("total"),
        )).scalar()

    next_seq = log.select(F.coalesce(F.max("entry_seq") + 1, F.lit(0)).cast("bigint")).scalar()
    spark = log.sparkSession
    return spark.range(1).select(
        next_seq.alias("entry_seq"), F.lit(report_date).cast("date").alias("report_date"),
        week_struct(1).cast(WEEK_STRUCT).alias("this_week"), week_struct(2).cast(WEEK_STRUCT).alias("last_week"),
    )


def report_log_weeks(log: DataFrame) -> DataFrame:
    """One row per log entry and non-NULL week struct, with slot this_week or last_week."""
    slots = log.select("entry_seq", "report_date", F.explode(F.array(
        F.struct(F.lit("this_week").alias("slot"), F.col("this_week").alias("w")),
        F.struct(F.lit("last_week").alias("slot"), F.col("last_week").alias("w")),
    )).alias("s")).where(F.col("s.w").isNotNull())
    return slots.select("entry_seq", "report_date", F.col("s.slot").alias("slot"),
                        *[F.col(f"s.w.{c}").alias(c) for c in
                          ("start_date", "end_date", "retail", "trade", "abandoned", "total")])


def first_reports(log: DataFrame) -> DataFrame:
    """Per this-week period, the figures of the first entry (smallest entry_seq) reporting it."""
    tw = log.where(F.col("this_week").isNotNull())
    return tw.groupBy(F.col("this_week.start_date").alias("start_date"), F.col("this_week.end_date").alias("end_date")).agg(
        F.min_by(F.col("this_week"), F.col("entry_seq")).alias("ref"))


def latest_per_week(history: DataFrame) -> DataFrame:
    """One history row per (week_start, week_end): the latest report_generated_date wins.

    Of equal dates the row stored last wins, if the history says where each
    was stored (``stored_at``), else that with the larger values.
    """
    others = [c for c in HISTORY_COLUMNS if c not in ("week_start", "week_end")]
    ties = ["stored_at"] if "stored_at" in history.columns else [c for c in others if c != "report_generated_date"]
    best = history.groupBy("week_start", "week_end").agg(
        F.max_by(F.struct(*others), F.struct("report_generated_date", *ties)).alias("r"))
    return best.select("week_start", "week_end", *[F.col(f"r.{c}").alias(c) for c in others])


def week_over_week(history: DataFrame) -> DataFrame:
    """Percent change of total, retail, trade and abandoned from each stored week to the next.

    One row per stored (week_start, week_end) and metric.  previous is the
    metric of the nearest earlier week_start; when several periods share that
    start, the one reported last (then the longest) stands for it.  The
    history holds one row per report week, so the window over week starts is
    small.
    """
    weekly = latest_per_week(history)
    metrics = {"total": "total_calls", "retail": "retail_calls", "trade": "trade_calls",
               "abandoned": "abandoned_total"}

    def long(df: DataFrame, value_prefix: str = "") -> DataFrame:
        return df.select("week_start", F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(f"{value_prefix}{col}").alias("now"))
            for name, col in metrics.items()])).alias("m")).select("week_start", "m.metric", "m.now")

    per_start = weekly.groupBy("week_start").agg(
        F.max_by(F.struct(*metrics.values()), F.struct("report_generated_date", "week_end")).alias("r"))
    w = Window.partitionBy("metric").orderBy("week_start")
    prev = (long(per_start, "r.").withColumn("previous", F.lag("now").over(w))
            .select("week_start", "metric", "previous"))
    rows = long(weekly).join(prev, ["week_start", "metric"])
    return rows.select("week_start", "metric", F.col("now").cast("bigint").alias("now"),
                       F.col("previous").cast("bigint").alias("previous"),
                       half_up_change(F.col("now"), F.col("previous")).alias("pct"))


def previous_report(snapshots: DataFrame, skip: int = 1) -> DataFrame:
    """The This Week snapshot ``skip`` places after the newest, by report date then creation time."""
    return (snapshots.where(F.col("week_label") == "This Week")
            .orderBy(F.col("report_date").desc(), F.col("created_at").desc())
            .offset(skip).limit(1)
            .select("report_date", "week_start_date", "week_end_date", "total_calls", "retail_calls",
                    "trade_calls", "abandoned_calls", "abandonment_rate"))


def freeze_last_week(figures: DataFrame, history: DataFrame) -> DataFrame:
    """Last week's counts replaced by the latest stored history row of exactly that week, if any."""
    stored = latest_per_week(history).select(
        F.col("week_start").alias("start_date"), F.col("week_end").alias("end_date"),
        F.col("retail_calls").alias("h_retail"), F.col("trade_calls").alias("h_trade"),
        F.col("retail_abandoned").alias("h_ra"), F.col("trade_abandoned").alias("h_ta"),
        F.lit(True).alias("h_found"))
    j = figures.join(stored, ["start_date", "end_date"], "left")
    frozen = (F.col("week") == 2) & F.coalesce(F.col("h_found"), F.lit(False))

    def pick(h, c):
        return F.when(frozen, F.col(h)).otherwise(F.col(c)).cast("bigint")

    out = j.select(
        F.col("week").cast("int").alias("week"), F.col("start_date").alias("week_start"),
        F.col("end_date").alias("week_end"),
        pick("h_retail", "retail_calls").alias("retail_calls"), pick("h_trade", "trade_calls").alias("trade_calls"),
        pick("h_ra", "retail_abandoned").alias("retail_abandoned"), pick("h_ta", "trade_abandoned").alias("trade_abandoned"),
        frozen.alias("frozen"),
    )
    out = out.withColumn("abandoned", F.col("retail_abandoned") + F.col("trade_abandoned")).withColumn(
        "total", F.col("retail_calls") + F.col("trade_calls") + F.col("abandoned"))
    return out.select(
        "week", "week_start", "week_end", "retail_calls", "trade_calls", "retail_abandoned", "trade_abandoned",
        "abandoned", "total",
        half_up_percent(F.col("abandoned"), F.col("total")).alias("rate"),
        half_up_percent(F.col("retail_abandoned"), F.col("retail_calls") + F.col("retail_abandoned")).alias("retail_rate"),
        half_up_percent(F.col("trade_abandoned"), F.col("trade_calls") + F.col("trade_abandoned")).alias("trade_rate"),
        "frozen",
    )
