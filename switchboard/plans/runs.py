"""Weekly reports one after the other, each building on what the ones before it saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import history as h
from switchboard.operators import runs
from switchboard.operators.checks import PublicationBlocked
from switchboard.plans.feeds import Feeds, stored
from switchboard.plans.history import stored_history
from switchboard.plans.store import Store
from switchboard.session import work_path
from switchboard.sources.tables import LOGGED_REPORTS, WEEK_HISTORY, WEEK_SNAPSHOTS


def save_reports(f: Feeds, store: Store, figures: DataFrame) -> DataFrame:
    """Freeze each report's last week, then save history, snapshots and log entries of all reports as one version.

    Reports from the first one on whose counts don't add up are not saved, and
    ``PublicationBlocked`` names it.
    """
    blocked = runs.out_of_balance(figures).agg(F.min("report_date")).first()[0]
    if blocked:
        figures = figures.where(F.col("report_date") < F.lit(blocked))
    history = store.table(WEEK_HISTORY, stored_history(f))
    told = stored(runs.frozen_weeks(figures, history), "weekly-reports")
    # Reports come out the morning after their last day.
    run_time = F.col("report_date").cast("timestamp_ntz") + F.expr("interval 33 hours")
    snapshots, log = store.table(WEEK_SNAPSHOTS, f.table(WEEK_SNAPSHOTS)), store.table(LOGGED_REPORTS, f.table(LOGGED_REPORTS))
    store.commit({
        WEEK_HISTORY: h.upsert_weekly(history, h.incoming_history_row(told, run_time)),
        WEEK_SNAPSHOTS: h.upsert_snapshots(snapshots, h.incoming_snapshots(told, F.col("report_date"), run_time)),
    }, {LOGGED_REPORTS: (log, runs.log_entries(log, told))})
    if blocked:
        raise PublicationBlocked(f"the counts of the report of {blocked} don't add up")
    return told


def run_weekly_reports(spark: SparkSession, folder: str, report_dates: list[str] | None = None, store: str | None = None) -> DataFrame:
    """The two weeks of each report of ``report_dates``, by default every Sunday with calls before and after it.

    ``store`` is a folder that runs share; a new one starts from the stored
    tables of ``folder``.  A report's last week keeps the counts with which it
    was first reported.
    """
    f = Feeds(spark, folder)
    dates = runs.sundays(f.unweeked_calls) if report_dates is None else spark.createDataFrame(
        [(d,) for d in report_dates], "report_date string").select(F.col("report_date").cast("date"))
    figures = stored(runs.figures_as_of(f.unweeked_calls, f.untagged_abandoned, dates), "report-figures")
    told = save_reports(f, Store(spark, store or work_path(spark, "store")), figures)
    return told.select("report_date", "week", F.col("start_date").alias("week_start"), F.col("end_date").alias("week_end"),
                       *runs.COUNTS, "total", "frozen")
