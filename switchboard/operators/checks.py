"""Data-quality checks returning (check, key, expected, actual, passed) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.history import first_reports, report_log_weeks


class PublicationBlocked(RuntimeError):
    """A blocking check failed, so the report must not be published."""


def assert_publishable(checks: DataFrame) -> None:
    """Raise when any blocking check failed."""
    failed = checks.where(F.col("blocking") & ~F.col("passed")).select("check", "key").limit(20).collect()
    if failed:
        raise PublicationBlocked("blocking checks failed: " + ", ".join(f"{r['check']}[{r['key']}]" for r in failed))


def check_history_arithmetic(history: DataFrame) -> DataFrame:
    """Every stored history row: parts add up to the total, and abandon parts to the abandon total."""
    key = F.concat_ws("|", F.col("week_start").cast("string"), F.col("report_generated_date").cast("string"))
    rows = history.select(key.alias("key"), F.explode(F.array(
        F.struct(F.lit("total").alias("check"),
                 (F.col("retail_calls") + F.col("trade_calls") + F.col("abandoned_total")).alias("expected"),
                 F.col("total_calls").alias("actual")),
        F.struct(F.lit("abandoned").alias("check"),
                 (F.col("retail_abandoned") + F.col("trade_abandoned")).alias("expected"),
                 F.col("abandoned_total").alias("actual")),
    )).alias("c"))
    return rows.select("c.check", "key", F.col("c.expected").cast("bigint").alias("expected"),
                       F.col("c.actual").cast("bigint").alias("actual"),
                       F.coalesce(F.col("c.expected") == F.col("c.actual"), F.lit(False)).alias("passed"))


def check_periods(history: DataFrame) -> DataFrame:
    """Stored periods are seven days long and end before the next period starts.

    Runs over the distinct stored periods (one per reported week).
    """
    periods = history.select("week_start", "week_end").distinct()
    nxt = periods.withColumn("next_start", F.lead("week_start").over(Window.orderBy("week_start", "week_end")))
    key = F.date_format("week_start", "yyyy-MM-dd")
    length = nxt.select(F.lit("length").alias("check"), key.alias("key"), F.lit("6").alias("expected"),
                        F.datediff("week_end", "week_start").cast("string").alias("actual"),
                        (F.datediff("week_end", "week_start") == 6).alias("passed"))
    order = nxt.select(F.lit("order").alias("check"), key.alias("key"),
                       F.date_format("next_start", "yyyy-MM-dd").alias("expected"),
                       F.date_format("week_end", "yyyy-MM-dd").alias("actual"),
                       F.coalesce(F.col("week_end") < F.col("next_start"), F.lit(True)).alias("passed"))
    return length.unionByName(order)


def check_history_drift(log: DataFrame) -> DataFrame:
    """Each logged last week against the first entry that reported that week as this week."""
    lw = report_log_weeks(log).where(F.col("slot") == "last_week")
    refs = first_reports(log)
    j = lw.join(refs, ["start_date", "end_date"])
    rows = j.select("entry_seq", "start_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"ref.{m}").alias("expected"), F.col(m).alias("actual"))
        for m in ("retail", "trade", "abandoned", "total")
    ])).alias("m"))
    return rows.select("entry_seq", "m.metric", "start_date", F.col("m.expected").cast("bigint").alias("expected"),
                       F.col("m.actual").cast("bigint").alias("actual"),
                       (F.col("m.actual") - F.col("m.expected")).cast("bigint").alias("diff"),
                       F.coalesce(F.col("m.actual") == F.col("m.expected"), F.lit(False)).alias("passed"))


def validate_report(volumes: DataFrame, periods: DataFrame, log: DataFrame) -> DataFrame:
    """Arithmetic of the two report weeks (blocking) and last week's drift against the report log."""
    v = volumes

    def cell(week, ctype, measure):
        wc = F.col("week").isNull() if week is None else (F.col("week") == week)
        tc = F.col("customer_type").isNull() if ctype is None else (F.col("customer_type") == ctype)
        return F.max(F.when(wc & tc, F.col(measure)))

    flat = v.agg(
        *[cell(w, t, "calls").alias(f"calls_{w}_{t}") for w in (1, 2) for t in ("retail", "trade")],
        *[cell(w, None, m).alias(f"{m}_{w}") for w in (1, 2, None) for m in ("abandoned", "total")],
        F.array_sort(F.collect_set(F.when(F.col("week").isNotNull() & (F.col("total") > 0), F.col("week")))).alias("weeks"),
    )
    parts = []
    for w in (1, 2):
        s = F.col(f"calls_{w}_retail") + F.col(f"calls_{w}_trade") + F.col(f"abandoned_{w}")
        parts.append(F.struct(F.lit("parts_sum").alias("check"), F.lit(str(w)).alias("key"),
                              s.cast("string").alias("expected"), F.col(f"total_{w}").cast("string").alias("actual"),
                              (s == F.col(f"total_{w}")).alias("passed"), F.lit(True).alias("blocking")))
    wsum = F.col("total_1") + F.col("total_2")
    parts.append(F.struct(F.lit("weeks_sum").alias("check"), F.lit("all").alias("key"),
                          wsum.cast("string").alias("expected"), F.col("total_None").cast("string").alias("actual"),
                          (wsum == F.col("total_None")).alias("passed"), F.lit(True).alias("blocking")))
    weeks_text = F.array_join(F.transform("weeks", lambda x: x.cast("string")), ",")
    parts.append(F.struct(F.lit("no_stray_week").alias("check"), F.lit("all").alias("key"),
                          F.lit("1,2").alias("expected"), weeks_text.alias("actual"),
                          F.forall("weeks", lambda x: x.isin(1, 2)).alias("passed"), F.lit(True).alias("blocking")))
    arithmetic = flat.select(F.explode(F.array(*parts)).alias("c")).select("c.*")

    last = periods.where(F.col("week") == 2).select("week", "start_date", "end_date")
    computed = v.where((F.col("week") == 2)).groupBy("week").agg(
        *[cell(2, t, "calls").alias(f"c_{t}") for t in ("retail", "trade")],
        *[cell(2, None, m_).alias(f"c_{m_}") for m_ in ("abandoned", "total")])
    ref = first_reports(log)
    base = last.join(ref, ["start_date", "end_date"], "left").join(computed, "week", "left")
    metric_rows = []
    for m in ("retail", "trade", "abandoned", "total"):
        metric_rows.append(F.struct(F.lit(f"drift_{m}").alias("check"), F.lit("2").alias("key"),
                                    F.col(f"ref.{m}").cast("string").alias("expected"),
                                    F.col(f"c_{m}").cast("string").alias("actual"),
                                    F.coalesce(F.col(f"ref.{m}") == F.col(f"c_{m}"), F.col("ref").isNull()).alias("passed"),
                                    F.lit(False).alias("blocking")))
    drift = base.select(F.explode(F.array(*metric_rows)).alias("c")).select("c.*")
    return arithmetic.unionByName(drift)
