"""Erased numbers are gone from every raw table, and nothing else is."""

from __future__ import annotations

import tempfile

from switchboard.operators.erasure import Listed, erase_from_legs, erase_from_mail
from switchboard.plans.erasure import erase_callers
from switchboard.sources.tables import RAW_LEGS, TRADE_NUMBERS, read_table

LISTED = Listed(["871111111", "", "anonymous"])


def test_all_legs_of_a_hit_call_lose_their_activity(spark):
    # Legs made up for the test.
    rows = [("1", "+353 87 111 1111", "500", "Inbound: x"), ("1", None, "501", "Answered"), ("1", None, "502", None),
            ("2", "0872222222", "500", "Inbound: 0871111111 → Sales"), (None, "0871111111.0", "500", None), (None, None, None, "Inbound: y"),
            ("3", "anonymous", "", "Inbound: anonymous")]
    got = erase_from_legs(spark.createDataFrame(rows, "call_id string, from_number string, to_number string, activity string"), LISTED)
    assert sorted(map(tuple, got.drop("gone").collect()), key=str) == sorted([
        ("1", "anonymous", "500", None, True), ("1", None, "501", None, True), ("1", None, "502", None, False),
        ("2", "0872222222", "500", None, True), (None, "anonymous", "500", None, True), (None, None, None, "Inbound: y", False),
        ("3", "anonymous", "", "Inbound: anonymous", False)], key=str)


def test_mail_keeps_all_other_lines_as_they_are(spark):
    # Feed lines made up for the test: the number stands at 154.
    line, other = " " * 153 + "087 111 1111\r", "12A" + " " * 150 + "0873333333"
    bodies = [f"{line}\n{line}\n\n{other}\n{line}\n", f"head\n{other}", None, ""]
    got = erase_from_mail(spark.createDataFrame([(b,) for b in bodies], "body string"), LISTED).collect()
    assert [(r["body"], r["changed"]) for r in got] == [(f"{line}\n\n{other}\n", True), (bodies[1], False), (None, False), ("", False)]


def test_second_run_changes_nothing(spark, odd_dir):
    busiest = read_table(spark, odd_dir, RAW_LEGS).where("from_number like '0%'").groupBy("from_number").count().orderBy("count", ascending=False).first()[0]
    numbers = [busiest, read_table(spark, odd_dir, TRADE_NUMBERS).first()["phone_number"]]
    base = tempfile.mkdtemp(prefix="erasure-test-")
    first = {r["table_name"]: r for r in erase_callers(spark, odd_dir, numbers, f"{base}/once").collect()}
    assert first["call_legs"]["rows_changed"] > 0 and first["trade_numbers"]["rows_removed"] > 0
    for name, row in first.items():
        assert read_table(spark, f"{base}/once", name).count() == row["rows_before"] - row["rows_removed"]
        assert read_table(spark, odd_dir, name).count() == row["rows_before"]
    again = erase_callers(spark, f"{base}/once", numbers, f"{base}/twice").collect()
    assert [(r["rows_removed"], r["rows_changed"]) for r in again] == [(0, 0)] * 5
