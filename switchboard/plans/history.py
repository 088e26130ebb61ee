"""Jobs over the stored weekly history, snapshots and report log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import checks as chk
from switchboard.operators import history as h
from switchboard.operators import volumes as vol
from switchboard.operators.weeks import report_periods
from switchboard.plans.feeds import Feeds, stored
from switchboard.plans.store import Store
from switchboard.session import work_path
from switchboard.sources.report_pages import backfill_rows, mine_report_metrics as mine
from switchboard.sources.tables import LOGGED_REPORTS, REPORT_PAGES, WEEK_HISTORY, WEEK_SNAPSHOTS

# Stamp of what a run stores, unless it is given its own.
RUN_TIME = "2026-02-10 09:00:00"


def _figures(f: Feeds) -> DataFrame:
    return h.week_figures(vol.weekly_volumes(f.calls, f.abandoned), report_periods(f.unweeked_calls))


def _default_report_date(f: Feeds):
    """The day after the latest call, the usual report date."""
    return F.date_add(f.unweeked_calls.select(F.max(F.to_date("call_start"))).scalar(), 1)


def stored_history(f: Feeds) -> DataFrame:
    """The folder's weekly history with ``stored_at``, its order of storage, which decides between rows of one time."""
    return f.table(WEEK_HISTORY).withColumn("stored_at", F.struct("_metadata.file_path", "_metadata.row_index"))


def check_history_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored week's parts add up to its totals."""
    return chk.check_history_arithmetic(Feeds(spark, folder).table(WEEK_HISTORY))


def check_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report periods are seven days long and do not overlap the next one."""
    return chk.check_periods(Feeds(spark, folder).table(WEEK_HISTORY))


def check_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Logged last weeks against the first entry that reported them as this week."""
    return chk.check_history_drift(Feeds(spark, folder).table(LOGGED_REPORTS))


def report_log_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The nested report log flattened to one row per entry and week."""
    return h.report_log_weeks(Feeds(spark, folder).table(LOGGED_REPORTS))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of the stored weekly counts from each week to the next."""
    return h.week_over_week(Feeds(spark, folder).table(WEEK_HISTORY))


def previous_report(spark: SparkSession, folder: str, skip: int = 1) -> DataFrame:
    """The snapshot of the report before the newest one."""
    return h.previous_report(Feeds(spark, folder).table(WEEK_SNAPSHOTS), skip)


def save_weekly_history(spark: SparkSession, folder: str, run_time: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """Upsert this week's totals into the weekly history and return its new version.

    The history is the newest in ``store``, a folder that runs share; the
    first run starts from the stored table of ``folder``.  Without a store the
    version is kept below the shared work folder, for this run alone.
    """
    f = Feeds(spark, folder)
    kept = Store(spark, store or work_path(spark, "store"))
    history = kept.table(WEEK_HISTORY, stored_history(f))
    kept.commit({WEEK_HISTORY: h.upsert_weekly(history, h.incoming_history_row(_figures(f), run_time))})
    return kept.table(WEEK_HISTORY, history).select(*h.HISTORY_COLUMNS)


def store_report_snapshots(spark: SparkSession, folder: str, report_date: str | None = None,
                           run_time: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """Upsert this report's two snapshot rows and return the table's new version in ``store``."""
    f = Feeds(spark, folder)
    kept = Store(spark, store or work_path(spark, "store"))
    rd = F.lit(report_date).cast("date") if report_date else _default_report_date(f)
    snapshots = kept.table(WEEK_SNAPSHOTS, f.table(WEEK_SNAPSHOTS))
    kept.commit({WEEK_SNAPSHOTS: h.upsert_snapshots(snapshots, h.incoming_snapshots(_figures(f), rd, run_time))})
    return kept.table(WEEK_SNAPSHOTS, snapshots)


def append_report_log(spark: SparkSession, folder: str, report_date: str | None = None, store: str | None = None) -> DataFrame:
    """Append this report's two weeks as one nested entry to the report log in ``store`` and return the log.

    The first run carries the log of ``folder`` there; later ones write their
    entry alone.
    """
    f = Feeds(spark, folder)
    kept = Store(spark, store or work_path(spark, "store"))
    rd = F.lit(report_date).cast("date") if report_date else _default_report_date(f)
    log = kept.table(LOGGED_REPORTS, f.table(LOGGED_REPORTS))
    kept.commit({}, {LOGGED_REPORTS: (log, h.log_entry(log, _figures(f), rd))})
    return kept.table(LOGGED_REPORTS, log)


def freeze_last_week(spark: SparkSession, folder: str) -> DataFrame:
    """Last week's counts frozen to the stored history when it was already reported; rates re-derived."""
    f = Feeds(spark, folder)
    return h.freeze_last_week(_figures(f), stored_history(f))


def validate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report-week arithmetic (blocking) and last-week drift against the report log."""
    f = Feeds(spark, folder)
    volumes = vol.weekly_volumes(f.calls, f.abandoned)
    return chk.validate_report(volumes, report_periods(f.unweeked_calls), f.table(LOGGED_REPORTS))


def mine_report_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """This Week and Last Week figures read from each earlier HTML report."""
    return mine(Feeds(spark, folder).table(REPORT_PAGES)).drop("section_order")


def backfill_history(spark: SparkSession, folder: str, run_time: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """Weekly totals rebuilt from earlier reports, the newest report winning each week.

    The rows also replace those of their weeks in the weekly history, of which
    ``store`` gets a new version.
    """
    f = Feeds(spark, folder)
    rows = stored(backfill_rows(f.table(REPORT_PAGES)), "backfilled-weeks")
    kept = Store(spark, store or work_path(spark, "store"))
    stamped = rows.withColumn("report_generated_date", F.lit(run_time).cast("timestamp_ntz"))
    kept.commit({WEEK_HISTORY: h.upsert_weekly(kept.table(WEEK_HISTORY, stored_history(f)), stamped)})
    return rows
