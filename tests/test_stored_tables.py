"""Stored tables carry forward, late files are ingested, and odd values are parsed or refused one by one.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.abandoned import int_or_null
from switchboard.operators.history import latest_per_week
from switchboard.operators.legs import rollup_all_directions
from switchboard.operators.privacy import redact_activity
from switchboard.plans import history
from switchboard.plans.store import Store
from switchboard.streaming.ingest import ABANDONED_SCHEMA, LEG_SCHEMA, ingest_files, read_calls

PAGE = """<html><style>This Week (01/01/2020 to 07/01/2020): Received 9 calls</style><h2>this week ({first} to {last}): Received
<b>1,200</b> calls total.</h2><li>- Retail: 900 calls</li><li>- Trade: 200 calls</li><li>- Abandoned: 100 calls{split}</li></html>"""


def test_history_keeps_what_earlier_runs_stored(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    before = spark.read.parquet(f"{small_dir}/week_history.parquet").count()
    first = history.save_weekly_history(spark, small_dir, "2026-02-10 09:00:00", store).collect()
    second = history.save_weekly_history(spark, small_dir, "2026-02-11 09:00:00", store).collect()
    assert len(second) == len(first) >= before
    stamps = {r["report_generated_date"] for r in second}
    assert dt.datetime(2026, 2, 11, 9) in stamps and dt.datetime(2026, 2, 10, 9) not in stamps
    history.backfill_history(spark, small_dir, store=store)
    assert Store(spark, store).version == 3


def test_report_log_gets_an_entry_with_every_run(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    once = history.append_report_log(spark, small_dir, "2026-02-09", store).count()
    log = history.append_report_log(spark, small_dir, "2026-02-16", store)
    assert log.count() == once + 1
    assert log.select("entry_seq").distinct().count() == once + 1


def test_last_stored_row_wins_a_tie(spark):
    row = (dt.date(2026, 1, 5), dt.date(2026, 1, 11))
    rows = [(*row, n, n, n, n, n, n, dt.datetime(2026, 1, 12), at) for n, at in ((9, 0), (1, 1))]
    schema = ("week_start date, week_end date, total_calls long, retail_calls long, trade_calls long, abandoned_total long, "
              "retail_abandoned long, trade_abandoned long, report_generated_date timestamp_ntz, stored_at int")
    assert latest_per_week(spark.createDataFrame(rows, schema)).first()["total_calls"] == 1


def test_files_with_old_time_stamps_are_ingested(spark, tmp_path):
    def land(name: str, call_id: str) -> None:
        row = [(name, "2026-01-05 09:00:00", call_id, "0871234567", "501", "Inbound", "Answered", "0:00:05", "0:01:00", "x", None, 0)]
        target = tmp_path / "legs" / name
        spark.createDataFrame(row, LEG_SCHEMA).coalesce(1).write.parquet(str(target))
        for file in target.iterdir():
            os.utime(file, (file.stat().st_mtime - 30 * 86400,) * 2 if name == "late" else None)

    spark.createDataFrame([], ABANDONED_SCHEMA).write.parquet(str(tmp_path / "abandoned"))
    for name in ("early", "late"):
        land(name, name)
        ingest_files(spark, str(tmp_path / "legs"), str(tmp_path / "abandoned"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert {r["call_id"] for r in read_calls(spark, str(tmp_path / "out")).collect()} == {"early", "late"}


@pytest.mark.parametrize("text, want", [("99999999999", None), (" 12 ", 12), ("1.5", None), ("-3", -3)])
def test_integers_that_do_not_fit_are_null(spark, text, want):
    assert spark.createDataFrame([(text,)], "a string").select(int_or_null(F.col("a"))).first()[0] == want


def test_costs_are_rounded_after_the_sum(spark):
    rows = [("f", i, "2026-01-05 09:00:00", "1", None, None, "Outbound", None, "99999999999999999999:00:00", None, None, "0.005") for i in range(2)]
    legs = spark.createDataFrame(rows, "src_file string, row_ord long, call_time string, call_id string, from_number string, to_number string, "
                                       "direction string, status string, ringing string, talking string, activity string, cost string")
    got = rollup_all_directions(legs).first()
    assert float(got["cost"]) == 0.01 and got["ringing_total_sec"] == 0


def test_redaction_leaves_system_parties_whole(spark):
    texts = {"Ended by Queue then Ended by Tom": "Ended by Queue then Ended by Tom",
             "Ended by Tom: x | Ended by Queue": "Ended by [AGENT]: x | Ended by Queue",
             "a | Ended by Ann | Ended by Ben": "a | Ended by [AGENT] | Ended by [AGENT]"}
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    assert {r[0]: r[1] for r in df.select("a", redact_activity(F.col("a"))).collect()} == texts
