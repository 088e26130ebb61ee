"""CSV exports with different headers.  All lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.functions.times import parse_call_time
from switchboard.plans import core, metrics, report
from switchboard.plans.imports import import_csv_exports, load_csv_exports
from switchboard.sources.csv_exports import read_abandoned, read_legs

HEADER = "Call Time,Call ID,From,To,Direction,Status,Ringing,Talking,Call Activity Details,Cost"


@pytest.fixture
def exports(tmp_path):
    files = {
        "CallLogLastWeek_0101_a.csv": f'{HEADER}\n2026-01-05 09:00:00,1,087,501,Inbound,Answered,00:00:05,00:01:00,"a, ""b""\n\\n → é ",0.5\n'
                                      "Totals,,,,,,00:00:05,00:01:00\n",
        "CallLogLastWeek_0102_b.csv": "﻿ Cost ,Unknown,Call ID, Call Time\r\n1.5,x, 2 ,2026-01-06 09:00:00\r\n,,3,\" \"\r\n",
        "CallLogLastWeek_0103_empty.csv": "",
        "CallLogLastWeek_0104_other.csv": "these,are\nno,calls\n",
        "CallLogLastWeek_0105_torn.csv": "Call ID,Call Time\n4,2026-01-05 09:00:00\n5,2026-01-05 09:00:00,more\n",
        "AbandonedCalls_0101.csv": "Position,Caller ID,Call Time\n1,087.0,2026-01-05 10:00:00\n1,087.0,2026-01-05 10:00:00\n",
        "notes.csv": f"{HEADER}\n1,2,3,4,5,6,7,8,9,10\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_values_come_back_as_written_whatever_the_header(spark, exports):
    read = read_legs(spark, exports)
    rows = {(r["src_file"][16:20], r["call_id"]): r for r in read.lines.collect()}
    assert set(rows) == {("0101", "1"), ("0101", None), ("0102", " 2 "), ("0102", "3")}
    assert rows["0101", "1"]["activity"] == 'a, "b"\n\\n → é ' and rows["0101", "1"]["cost"] == "0.5"
    assert (rows["0101", None]["call_time"], rows["0101", None]["talking"], rows["0101", None]["cost"]) == ("Totals", "00:01:00", None)
    assert (rows["0102", " 2 "]["call_time"], rows["0102", " 2 "]["cost"], rows["0102", " 2 "]["from_number"]) == ("2026-01-06 09:00:00", "1.5", None)
    assert (rows["0102", "3"]["call_time"], rows["0102", "3"]["cost"]) == (" ", None)
    assert {r["src_file"][16:20] for r in read.skipped.collect()} == {"0104", "0105"}


def test_both_feeds_in_one_table(spark, exports):
    both = import_csv_exports(spark, exports)
    assert {(r["feed"], r["count"]) for r in both.groupBy("feed").count().collect()} == {("calls", 4), ("abandoned", 2)}
    assert [r["caller_id"] for r in both.where("feed = 'abandoned'").collect()] == ["087.0", "087.0"]


def test_loaded_exports_feed_the_jobs(spark, exports, tmp_path):
    folder = str(tmp_path / "tables")
    assert load_csv_exports(spark, exports, folder).count() == 2
    calls = core.build_calls(spark, folder).collect()
    assert [(r["call_id"], r["customer_type"], r["week"]) for r in calls] == [("1", "retail", 1)]
    assert core.build_abandoned(spark, folder).count() == 1


def test_jobs_run_without_legs_or_abandons(spark, exports, tmp_path):
    (tmp_path / "none").mkdir()
    assert read_abandoned(spark, str(tmp_path / "none")).lines.columns[:3] == ["src_file", "row_ord", "call_time"]
    for name, files in (("legs", "CallLogLastWeek_0101_a.csv"), ("abandons", "AbandonedCalls_0101.csv"), ("neither", None)):
        part = tmp_path / f"only-{name}"
        part.mkdir()
        if files:
            (part / files).write_bytes((tmp_path / files).read_bytes())
        folder = str(tmp_path / f"tables-{name}")
        load_csv_exports(spark, str(part), folder)
        assert core.build_calls(spark, folder).count() == (name == "legs")
        assert core.build_abandoned(spark, folder).count() == (name == "abandons")
        assert core.weekly_volumes(spark, folder).count() == 9
        assert metrics.weekday_abandonment(spark, folder).count() == 14
        assert report.export_cleaned_feeds(spark, folder).count() == 4


def test_times_end_where_the_line_ends(spark):
    texts = spark.createDataFrame([("2026-01-05 09:00:00\n",), ("2026-01-05 09:00:00",)], "t string")
    assert texts.where(parse_call_time(F.col("t")).isNotNull()).count() == 1
