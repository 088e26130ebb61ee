"""The composed weekly report: its sections agree with the single jobs, and blocking checks stop publication."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from switchboard.operators.checks import PublicationBlocked, assert_publishable
from switchboard.plans import core, report
from switchboard.plans.store import Store


def test_weekly_report_sections_agree_with_jobs(spark, odd_dir):
    out_dir = tempfile.mkdtemp(prefix="report-test-")
    long = report.weekly_report(spark, odd_dir, report_dir=out_dir, store=f"{out_dir}/store")
    figures = {(r["week"], r["customer_type"], r["metric"]): r["value"]
               for r in long.where(F.col("section") == "volumes").collect()}
    for r in core.weekly_volumes(spark, odd_dir).collect():
        for metric in ("calls", "answered", "abandoned", "total"):
            assert figures[(r["week"], r["customer_type"], metric)] == r[metric]
    published = long.where(F.col("section") == "published").collect()
    assert len(published) == 1 and published[0]["value"] == 1.0
    stored = Store(spark, f"{out_dir}/store")
    assert set(stored.folders) == {"week_history", "week_snapshots", "logged_reports"}
    trade = spark.read.parquet(f"{out_dir}/trade_abandons")
    assert trade.where(~F.col("week").isin(1, 2)).count() == 0


def test_failed_blocking_check_stops_publication(spark):
    # A planted arithmetic mismatch, made up for the test.
    checks = spark.createDataFrame(
        [("parts_sum", "1", "10", "11", False, True), ("drift_total", "2", "5", "6", False, False)],
        "check string, key string, expected string, actual string, passed boolean, blocking boolean")
    with pytest.raises(PublicationBlocked):
        assert_publishable(checks)
    assert_publishable(checks.where(F.col("check") != "parts_sum"))


def test_blocked_report_stores_nothing_but_its_checks(spark, odd_dir, monkeypatch, tmp_path):
    failed = spark.createDataFrame([("parts_sum", "1", "10", "11", False, True)],  # made up for the test
                                   "check string, key string, expected string, actual string, passed boolean, blocking boolean")
    monkeypatch.setattr(report.chk, "validate_report", lambda *_: failed)
    with pytest.raises(PublicationBlocked):
        report.weekly_report(spark, odd_dir, report_dir=str(tmp_path / "report"), store=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists() and not (tmp_path / "report" / "rates").exists()
