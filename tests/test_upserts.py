"""History, snapshot, call and customer-vehicle merges: rules on hand-built rows and idempotence."""

from __future__ import annotations

import datetime as dt

from switchboard.operators import history as h
from switchboard.plans import directory, history
from switchboard.sources import mail

D = dt.date
T = dt.datetime


def test_upsert_weekly_replaces_only_the_incoming_week(spark):
    # History rows made up for the test, with one week stored twice.
    cols = h.HISTORY_COLUMNS
    stored = spark.createDataFrame([
        (D(2026, 1, 5), D(2026, 1, 11), 10, 5, 3, 2, 1, 1, T(2026, 1, 12, 9)),
        (D(2026, 1, 5), D(2026, 1, 11), 11, 5, 4, 2, 1, 1, T(2026, 1, 13, 9)),
        (D(2026, 1, 12), D(2026, 1, 18), 20, 10, 6, 4, 3, 1, T(2026, 1, 19, 9)),
        (D(2026, 1, 12), D(2026, 1, 18), 20, 10, 6, 4, 3, 1, T(2026, 1, 19, 9)),
    ], "week_start date, week_end date, total_calls bigint, retail_calls bigint, trade_calls bigint, "
       "abandoned_total bigint, retail_abandoned bigint, trade_abandoned bigint, report_generated_date timestamp_ntz")
    incoming = spark.createDataFrame([(D(2026, 1, 5), D(2026, 1, 11), 12, 6, 4, 2, 2, 0, T(2026, 2, 1, 9))], stored.schema)
    once = h.upsert_weekly(stored, incoming)
    twice = h.upsert_weekly(once, incoming)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = once.select(*cols).collect()
    assert len(rows) == 3
    assert [r["total_calls"] for r in rows if r["week_start"] == D(2026, 1, 5)] == [12]


def test_save_weekly_history_twice_gives_the_same_table(spark, small_dir):
    first = history.save_weekly_history(spark, small_dir, run_time="2026-02-10 09:00:00").collect()
    second = history.save_weekly_history(spark, small_dir, run_time="2026-02-10 09:00:00").collect()
    assert sorted(first) == sorted(second)


def test_snapshot_conflict_keeps_label_and_creation_time(spark):
    schema = ("report_date date, week_number int, week_label string, week_start_date date, week_end_date date, "
              "total_calls int, retail_calls int, trade_calls int, abandoned_calls int, answered_calls int, "
              "abandonment_rate decimal(5,2), retail_abandonment_rate decimal(5,2), trade_abandonment_rate decimal(5,2), "
              "created_at timestamp_ntz")
    # Snapshot rows made up for the test.
    stored = spark.createDataFrame([
        (D(2026, 2, 9), 1, "this week", None, None, 1, 1, 0, 0, 1, None, None, None, T(2026, 2, 9, 8)),
        (D(2026, 2, 2), 1, "This Week", None, None, 5, 3, 1, 1, 3, None, None, None, T(2026, 2, 2, 8)),
    ], schema)
    from decimal import Decimal
    incoming = spark.createDataFrame([
        (D(2026, 2, 9), 1, "This Week", D(2026, 2, 2), D(2026, 2, 8), 9, 5, 2, 2, 6, Decimal("22.22"),
         Decimal("28.57"), Decimal("0.00"), T(2026, 2, 10, 9)),
        (D(2026, 2, 9), 2, "Last Week", D(2026, 1, 26), D(2026, 2, 1), 8, 4, 2, 2, 5, Decimal("25.00"),
         Decimal("33.33"), Decimal("0.00"), T(2026, 2, 10, 9)),
    ], schema)
    out = {(r["report_date"], r["week_number"]): r for r in h.upsert_snapshots(stored, incoming).collect()}
    assert len(out) == 3
    kept = out[(D(2026, 2, 9), 1)]
    assert kept["week_label"] == "this week" and kept["created_at"] == T(2026, 2, 9, 8)
    assert kept["total_calls"] == 9 and kept["week_start_date"] == D(2026, 2, 2)
    assert out[(D(2026, 2, 9), 2)]["created_at"] == T(2026, 2, 10, 9)
    assert out[(D(2026, 2, 2), 1)]["total_calls"] == 5


def test_call_merge_replaces_three_columns_even_with_null(spark):
    schema = ("call_id string, call_start timestamp_ntz, from_number string, customer_type string, week int, "
              "call_activity_details string")
    # Call rows made up for the test.
    stored = spark.createDataFrame([("1", T(2026, 1, 5, 9), "0871", "retail", 1, "a"),
                                    ("2", T(2026, 1, 5, 10), "0872", "retail", 2, "b")], schema)
    incoming = spark.createDataFrame([("2", T(2026, 1, 6, 10), "0999", "trade", 1, None),
                                      ("3", T(2026, 1, 7, 10), "0873", "retail", 1, "c")], schema)
    out = {r["call_id"]: r for r in directory.merge_call_versions(stored, incoming).collect()}
    assert set(out) == {"1", "2", "3"}
    assert out["2"]["customer_type"] == "trade" and out["2"]["week"] == 1 and out["2"]["call_activity_details"] is None
    assert out["2"]["from_number"] == "0872" and out["2"]["call_start"] == T(2026, 1, 5, 10)
    again = directory.merge_call_versions(directory.merge_call_versions(stored, incoming), incoming)
    assert sorted(again.collect()) == sorted(out.values())


def test_load_enriched_calls_into_its_own_output_changes_nothing(spark, small_dir):
    first = directory.load_enriched_calls(spark, small_dir)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    second = directory.load_enriched_calls(spark, small_dir, target=path)
    assert sorted(first.collect()) == sorted(second.collect())


def test_customer_vehicle_upsert_is_whole_row_replace(spark):
    cols = ", ".join(f"{c} {'bigint' if c in mail.INT_FIELDS else ('date' if 'date' in c else 'string')}"
                     for c in mail.FEED_COLUMNS)
    base = {c: None for c in mail.FEED_COLUMNS}

    def row(**kw):
        return tuple({**base, **kw}[c] for c in mail.FEED_COLUMNS)

    stored = spark.createDataFrame([row(customer_number=1, vehicle_number=10, model="A", variant="x"),
                                    row(customer_number=2, vehicle_number=20, model="B")], cols)
    incoming = spark.createDataFrame([row(customer_number=1, vehicle_number=10, model="C")], cols)
    out = {(r["customer_number"], r["vehicle_number"]): r for r in mail.upsert_customer_vehicles(stored, incoming).collect()}
    assert out[(1, 10)]["model"] == "C" and out[(1, 10)]["variant"] is None
    assert out[(2, 20)]["model"] == "B"
