"""The composed weekly report and the CSV export of both feeds.

The weekly report builds the cleaned calls and abandons once, writes them to
the shared work folder partitioned by report week and reads them back, so
every section below starts from stored tables (no section re-runs the leg
rollup, a lost executor only recomputes from the stored files, and sections
over the two report weeks read only their partitions).  Each section is written as its own
table beside them; the job returns one long table of the report's figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import checks as chk
from switchboard.operators import directory as d
from switchboard.operators import history as h
from switchboard.operators import metrics as m
from switchboard.operators import volumes as vol
from switchboard.operators.weeks import report_periods
from switchboard.plans.feeds import Feeds, stored
from switchboard.plans.history import RUN_TIME, stored_history
from switchboard.plans.store import Store
from switchboard.session import work_path
from switchboard.sources.tables import LOGGED_REPORTS, TRADE_NUMBERS, WEEK_HISTORY, WEEK_SNAPSHOTS

# CSV options that keep every value as written: no trimming on write, quoted
# multi-line values read back whole, and NULL written as \N so that it stays
# apart from the empty string.
_CSV_COMMON = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "nullValue": "\\N"}
_CSV_WRITE = dict(_CSV_COMMON)
_CSV_READ = dict(_CSV_COMMON, multiLine="true")


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def _newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest export below a path, 0 without any; only names are read."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return files.agg(F.max(F.regexp_extract("path", r"/version=(\d+)/", 1).try_cast("int"))).first()[0] or 0


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder as the next version below ``path``; earlier ones stay.

    A text that would read like the mark of NULL gets one more backslash.
    """
    escaped = _texts(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    version = _newest_version(df.sparkSession, path) + 1
    escaped.write.mode("errorifexists").options(**_CSV_WRITE).csv(f"{path}/version={version}")


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the newest version that ``write_csv`` wrote below ``path``, with the schema it was written from."""
    written = spark.read.options(**_CSV_READ).schema(schema).csv(f"{path}/version={_newest_version(spark, path)}")
    return _texts(written, lambda c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1"))


def export_cleaned_feeds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write cleaned calls, cleaned abandons and both raw feeds, all weeks, as header CSV folders.

    Outputs go to ``target`` (a new folder below the shared work folder when
    not given), one sub-folder per output.  Each run writes a complete new
    version, which readers then take instead of the one before.  The returned
    row counts are read back, so they confirm what was written.
    """
    f = Feeds(spark, folder, activity=True)
    base = (target or work_path(spark, "exports")).rstrip("/")
    outputs = {
        "calls": f.calls,
        "abandoned": f.abandoned,
        "raw_legs": f.raw_legs,
        "raw_abandoned": f.raw_abandoned,
    }
    counts = []
    for name, df in outputs.items():
        path = f"{base}/{name}"
        write_csv(df, path)
        counts.append(read_csv(spark, path, df.schema).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.col("rows").cast("bigint").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _stored(spark: SparkSession, df: DataFrame, base: str, name: str, partition_by: str | None = None) -> DataFrame:
    path = f"{base}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _long(df: DataFrame, section: str, measures, week: str | None = "week",
          customer_type: str | None = None, item: str | None = None) -> DataFrame:
    """Unpivot a section's numeric measures to (section, week, customer_type, item, metric, value)."""
    ids = [
        F.lit(section).alias("section"),
        (F.col(week) if week else F.lit(None)).cast("int").alias("week"),
        (F.col(customer_type) if customer_type else F.lit(None)).cast("string").alias("customer_type"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
    ]
    pairs = F.explode(F.array(*[F.struct(F.lit(mc).alias("metric"), F.col(mc).cast("double").alias("value"))
                                for mc in measures])).alias("p")
    return df.select(*ids, pairs).select("section", "week", "customer_type", "item", "p.metric", "p.value")


def weekly_report(spark: SparkSession, folder: str, report_dir: str | None = None,
                  run_time: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """The full weekly report as stored section tables plus one long figure table.

    Sections: volumes, rates, mean ring and talk, weekday abandonment, time to
    abandon, journeys, terminations, agent availability, out-of-hours demand,
    the trade abandon list, last week frozen to the stored history, and the
    validation checks.  When a blocking check fails, ``PublicationBlocked`` is
    raised before any section or history is written; the checks are stored.
    History, snapshots and report log are those of ``store``, a folder that
    reports share, and get this report's rows there.
    """
    f = Feeds(spark, folder, activity=True)
    # A new folder per run; a given report_dir must not hold a report yet.
    base = (report_dir or work_path(spark, "weekly_report")).rstrip("/")
    # Stored by report week: sections that only need weeks 1 and 2 skip the
    # older history (week 3) by partition pruning.
    calls = _stored(spark, f.calls, base, "calls", partition_by="week")
    abandoned = f.abandoned

    periods = _stored(spark, report_periods(calls), base, "periods")
    volumes = _stored(spark, vol.weekly_volumes(calls, abandoned), base, "volumes")
    kept = Store(spark, store or work_path(spark, "store"))
    history, snapshots = kept.table(WEEK_HISTORY, stored_history(f)), kept.table(WEEK_SNAPSHOTS, f.table(WEEK_SNAPSHOTS))
    log = kept.table(LOGGED_REPORTS, f.table(LOGGED_REPORTS))
    checks = _stored(spark, chk.validate_report(volumes, periods, log), base, "validation")
    chk.assert_publishable(checks)

    rates = vol.abandonment_rates(volumes)
    avg = m.avg_wait_talk(calls)
    weekday = m.weekday_abandonment(calls, abandoned)
    tta = m.time_to_abandon(abandoned)
    journeys = m.journey_counts(calls)
    terminations = m.termination_counts(calls)
    availability = m.agent_availability(abandoned)
    hours = m.out_of_hours(calls, abandoned)
    trade_list = d.abandoned_trade_customers(abandoned, d.trade_directory_lookup(f.table(TRADE_NUMBERS)))
    figures = h.week_figures(volumes, periods)
    frozen = h.freeze_last_week(figures, history)

    sections = {
        "rates": rates, "avg_wait_talk": avg, "weekday_abandonment": weekday, "time_to_abandon": tta,
        "journeys": journeys, "terminations": terminations, "agent_availability": availability,
        "out_of_hours": hours, "trade_abandons": trade_list, "frozen_weeks": frozen,
    }
    s = {name: _stored(spark, df, base, name) for name, df in sections.items()}

    report_date = F.date_add(periods.where("week = 1").select("end_date").scalar(), 1)
    kept.commit({
        WEEK_HISTORY: h.upsert_weekly(history, h.incoming_history_row(figures, run_time)),
        WEEK_SNAPSHOTS: h.upsert_snapshots(snapshots, h.incoming_snapshots(figures, report_date, run_time)),
    }, {LOGGED_REPORTS: (log, h.log_entry(log, figures, report_date))})

    long = (
        _long(volumes, "volumes", ["calls", "answered", "abandoned", "total"], customer_type="customer_type")
        .unionByName(_long(s["rates"], "rates", ["rate"], customer_type="customer_type"))
        .unionByName(_long(s["avg_wait_talk"], "avg_wait_talk", ["calls", "avg_ring_sec", "avg_talk_sec"],
                           customer_type="customer_type"))
        .unionByName(_long(s["weekday_abandonment"], "weekday_abandonment",
                           ["abandoned", "min_wait_sec", "avg_wait_sec", "max_wait_sec", "calls", "answered",
                            "other", "total"], item="day_name"))
        .unionByName(_long(s["time_to_abandon"], "time_to_abandon", ["abandons", "avg_wait_sec", "peak_day_count"]))
        .unionByName(_long(s["journeys"], "journeys", ["calls", "queue", "out_of_office", "voice_agent"]))
        .unionByName(_long(s["terminations"], "terminations", ["calls"], item="ended_by"))
        .unionByName(_long(s["agent_availability"], "agent_availability",
                           ["logged_in", "logged_out", "zero_polling", "out_before", "out_during", "out_after"]))
        .unionByName(_long(s["out_of_hours"], "out_of_hours", ["before", "after", "out_of_hours"]))
        .unionByName(_long(s["trade_abandons"].groupBy("week").count(), "trade_abandons", ["count"]))
        .unionByName(_long(s["frozen_weeks"], "frozen_weeks",
                           ["retail_calls", "trade_calls", "abandoned", "total", "rate", "retail_rate", "trade_rate"]))
        .unionByName(_long(checks.withColumn("ok", F.col("passed").cast("int")), "validation", ["ok"], week=None,
                           item="check"))
        .unionByName(spark.range(1).select(
            F.lit("published").alias("section"), F.lit(None).cast("int").alias("week"),
            F.lit(None).cast("string").alias("customer_type"), F.lit(None).cast("string").alias("item"),
            F.lit("published").alias("metric"), F.lit(1.0).alias("value")))
    )
    return long


def _figures(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """A row for each numeric column of a section; ``item`` names its keys besides the week, then the column."""
    measures = [c for c, kind in df.dtypes if c not in ("week", *keys) and kind in ("int", "bigint", "double")]
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in measures]))
    return df.select("week", *keys, value.alias("figure")).select(
        F.lit(section).alias("section"), F.col("week").cast("int").alias("week"),
        F.concat_ws("/", *[F.coalesce(k, F.lit("all")) for k in keys], "figure.name").alias("item"), "figure.value")


def past_week_report(spark: SparkSession, folder: str, as_of: str = "2026-02-01") -> DataFrame:
    """All sections of the report as they would have stood on a past date, one row for each figure.

    Later calls and abandons change nothing, and trade callers are known only
    from calls up to then.  Stored history is neither read nor changed.
    """
    f = Feeds(spark, folder, as_of=as_of, activity=True)
    # Earlier weeks have named the trade callers; the sections need two.
    calls, abandoned = stored(f.calls.where("week < 3"), "report-calls"), f.abandoned
    volumes = stored(vol.weekly_volumes(calls, abandoned), "report-volumes")
    sections = {
        "weekly_volumes": (volumes, ["customer_type"]),
        "abandonment_rates": (vol.abandonment_rates(volumes), ["customer_type"]),
        "avg_wait_talk": (m.avg_wait_talk(calls), ["customer_type"]),
        "weekday_abandonment": (m.weekday_abandonment(calls, abandoned), ["day_name"]),
        "time_to_abandon": (m.time_to_abandon(abandoned), []),
        "journey_counts": (m.journey_counts(calls), []),
        "termination_counts": (m.termination_counts(calls), ["ended_by"]),
        "agent_availability": (m.agent_availability(abandoned), []),
        "out_of_hours": (m.out_of_hours(calls, abandoned), []),
    }
    return reduce(DataFrame.unionByName, [_figures(name, df, keys) for name, (df, keys) in sections.items()])
