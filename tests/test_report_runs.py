"""Successive reports on one store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.operators.checks import PublicationBlocked
from switchboard.plans import core
from switchboard.plans.feeds import Feeds
from switchboard.plans.runs import run_weekly_reports, save_reports
from switchboard.plans.store import Store


def test_reports_build_on_each_other_and_reruns_agree(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    rows = run_weekly_reports(spark, small_dir, store=store).collect()
    by_week = {(r["report_date"], r["week"]): r for r in rows}
    dates = sorted({r["report_date"] for r in rows})
    assert len(rows) == 2 * len(dates) > 20 and all(d.weekday() == 6 for d in dates)
    counts = ["week_start", "week_end", "retail_calls", "trade_calls", "retail_abandoned", "trade_abandoned", "total"]
    for before, after in zip(dates, dates[1:]):
        assert [by_week[after, 2][c] for c in counts] == [by_week[before, 1][c] for c in counts] and by_week[after, 2]["frozen"]
    assert not any(r["frozen"] for r in rows if r["week"] == 1)

    replay = {r["customer_type"]: r for r in core.report_as_of(spark, small_dir, str(dates[8])).where("week = 1").collect()}
    one = by_week[dates[8], 1]
    assert (one["retail_calls"], one["trade_calls"]) == (replay["retail"]["calls"], replay["trade"]["calls"])
    assert (one["retail_abandoned"], one["trade_abandoned"]) == (replay["retail"]["abandoned"], replay["trade"]["abandoned"])

    logged = Store(spark, store).table("logged_reports", spark.read.parquet(f"{small_dir}/logged_reports.parquet"))
    newest = logged.orderBy(F.desc("entry_seq")).first()
    assert newest["report_date"] == dates[-1] and newest["this_week"]["total"] == by_week[dates[-1], 1]["total"]
    assert sorted(map(tuple, run_weekly_reports(spark, small_dir, store=store).collect())) == sorted(map(tuple, rows))


def test_a_blocked_report_saves_nothing_and_earlier_ones_stay(spark, small_dir, tmp_path):
    # Made-up counts: the second report lacks a contact.
    day = dt.date(2031, 1, 5)
    rows = [(day + dt.timedelta(7 * i), w, day + dt.timedelta(7 * (i - w) + 1), day + dt.timedelta(7 * (i - w + 1)), 5, 3, 1, 1, 7, 10 + i)
            for i in range(2) for w in (1, 2)]
    figures = spark.createDataFrame(rows, "report_date date, week int, start_date date, end_date date, retail_calls bigint, trade_calls bigint, "
                                          "retail_abandoned bigint, trade_abandoned bigint, answered bigint, contacts bigint")
    feeds, path = Feeds(spark, small_dir), str(tmp_path / "store")
    with pytest.raises(PublicationBlocked, match="2031-01-12"):
        save_reports(feeds, Store(spark, path), figures)
    initial = feeds.table("week_snapshots")
    saved = Store(spark, path).table("week_snapshots", initial).where("report_date > '2030-01-01'")
    assert {r["report_date"] for r in saved.collect()} == {day}


def test_a_store_shows_all_tables_of_a_run_or_none(spark, tmp_path):
    path, one = str(tmp_path / "store"), spark.range(1)
    first, late = Store(spark, path), Store(spark, path)
    first.commit({"a": spark.range(2)}, {"b": (one, one)})
    with pytest.raises(RuntimeError, match="another run"):
        late.commit({"a": spark.range(9)})
    again = Store(spark, path)
    assert (again.version, again.table("a", one).count(), again.table("b", one).count(), again.table("c", one).count()) == (1, 2, 2, 1)
