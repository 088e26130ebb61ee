"""Customers by shared numbers, their contacts, and the forecast.  All names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from switchboard.operators.customers import client_customer_groups
from switchboard.operators.forecast import forecast_contacts
from switchboard.plans import core, customers, metrics, report
from switchboard.plans.feeds import Feeds, stored

CLIENTS = "customer_name string, account_telephone_number string, sales_telephone_number string, mobile_number string"
CALLS = "from_number string, call_start timestamp_ntz, is_answered boolean"
ABANDONS = "caller_id string, call_start timestamp_ntz"
NOON = dt.datetime(2026, 1, 5, 12)


def plain_key(phone: str | None) -> str | None:
    key = re.sub(r"[ \-.()]", "", re.sub(r"\.0$", "", phone or ""))
    key = re.sub("^0", "", re.sub(r"^(\+353|00353|353)", "", key))
    return None if key in ("", "anonymous") else key


def test_a_long_chain_of_shared_numbers_is_one_customer(spark):
    chain = [(f"Firm {i % 3} ", f"087{1000 + i}", f"+353 87 {1001 + i}", None) for i in range(1000)]
    rows = chain + [("Alone", None, "", "01 555.0"), ("Alone", "01 555.0", None, None), ("Nobody", "anonymous", "", None), ("", "0871000", None, None)]
    random.Random(3).shuffle(rows)
    calls = [("00353871500", NOON, True), ("0871500", NOON, False), ("anonymous", NOON, True), (None, NOON, True), ("1555", NOON, True)]
    got = client_customer_groups(spark.createDataFrame(rows, CLIENTS).repartition(5), spark.createDataFrame(calls, CALLS),
                                 spark.createDataFrame([("87 2000.0", NOON), ("999", NOON)], ABANDONS), stored)
    assert sorted(map(tuple, got.collect())) == [("1555", 1, ["Alone"], 1, 1, 0), ("871000", 1001, ["Firm 0", "Firm 1", "Firm 2"], 2, 1, 1)]
    empty = spark.createDataFrame([], CLIENTS)
    assert client_customer_groups(empty, spark.createDataFrame(calls, CALLS), spark.createDataFrame([], ABANDONS), stored).collect() == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_groups_and_contacts_equal_a_plain_recount(spark, which, request):
    folder = request.getfixturevalue(which)
    f = Feeds(spark, folder)
    calls = [(plain_key(r[0]), r[1], r[2]) for r in f.unweeked_calls.select("from_number", "is_answered", "call_start").collect()]
    abandons = [(plain_key(r[0]), r[1]) for r in f.untagged_abandoned.select("caller_id", "call_start").collect()]
    groups: list[set] = []
    for row in spark.read.parquet(f"{folder}/client_accounts.parquet").collect():
        keys = {plain_key(row[c]) for c in ("account_telephone_number", "sales_telephone_number", "mobile_number")} - {None}
        touched = [g for g in groups if g & keys]
        if keys:
            groups = [g for g in groups if not g & keys] + [keys.union(*touched)]
    want = {(min(g), len(g), sum(k in g for k, *_ in calls), sum(k in g and a for k, a, _ in calls), sum(k in g for k, _ in abandons)) for g in groups}
    got = customers.client_customer_groups(spark, folder).collect()
    assert {(r["customer_key"], r["phones"], r["calls"], r["answered"], r["abandons"]) for r in got} == want and len(got) == len(want)

    vehicles = customers.stored(customers.mail.latest_customer_vehicles(customers.mail.parse_lines(f.table("mail_messages"))), "vehicles").collect()
    for row in customers.vehicle_customer_contacts(spark, folder).collect():
        mine = [v for v in vehicles if v["customer_number"] == row["customer_number"]]
        keys = {plain_key(v["telephone_number"]) for v in mine} - {None}
        times = [t for k, _, t in calls if k in keys] + [t for k, t in abandons if k in keys and t]
        assert (row["vehicles"], row["bought"]) == (len(mine), any(v["invoice_date"] for v in mine))
        assert (row["calls"], row["abandons"]) == (sum(k in keys for k, *_ in calls), sum(k in keys for k, _ in abandons))
        assert row["last_contact"] == max(times, default=None)


def test_labels_are_counted_once_for_each_call(spark, small_dir):
    rows = customers.classification_agreement(spark, small_dir).collect()
    calls = core.build_calls(spark, small_dir)
    assert sum(r["calls"] for r in rows) == calls.count() and len({tuple(r[:4]) for r in rows}) == len(rows)
    assert {label for r in rows for label in r[:4]} <= {"Retail", "Trade Customer", None}
    assert all(r["agree"] == (len({label for label in r[:4] if label}) <= 1) for r in rows)
    trade = sum(r["calls"] for r in rows if r["by_activity"] == "Trade Customer")
    assert trade == calls.where("customer_type = 'trade'").count()


def test_a_past_report_on_the_latest_day_is_the_report(spark, small_dir):
    latest = str(core.build_calls(spark, small_dir).agg(F.max("date")).first()[0])
    rows = report.past_week_report(spark, small_dir, latest).collect()
    figures = {(r["section"], r["week"], r["item"]): r["value"] for r in rows}
    assert len(figures) == len(rows) and len({r["section"] for r in rows}) == 9
    for name, job, keys in (("weekly_volumes", core.weekly_volumes, ["customer_type"]), ("weekday_abandonment", metrics.weekday_abandonment, ["day_name"]),
                            ("journey_counts", metrics.journey_counts, []), ("out_of_hours", metrics.out_of_hours, [])):
        for r in job(spark, small_dir).collect():
            for c, value in r.asDict().items():
                if c not in ("week", *keys) and isinstance(value, (int, float)) and not isinstance(value, bool):
                    assert figures[name, r["week"], "/".join([*(r[k] or "all" for k in keys), c])] == value


def test_forecast_beats_last_weeks_counts_and_ignores_what_comes_later(spark, mid_dir):
    rows = customers.forecast_contacts(spark, mid_dir).orderBy("hour_start").collect()
    assert len(rows) == 168 and all(r["forecast"] >= 0 and r["actual"] is not None for r in rows)
    first = rows[0]["hour_start"]
    f = Feeds(spark, mid_dir)
    times = f.unweeked_calls.select(F.col("call_start").alias("ts")).unionByName(f.untagged_abandoned.select(F.col("call_start").alias("ts")))
    hours = {r[0]: r[1] for r in times.where("ts is not null").groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz")).count().collect()}
    assert [r["actual"] for r in rows] == [hours.get(r["hour_start"], 0) for r in rows]
    last_week = sum((r["actual"] - hours.get(r["hour_start"] - dt.timedelta(7), 0)) ** 2 for r in rows)
    assert sum((r["actual"] - r["forecast"]) ** 2 for r in rows) < last_week

    day = F.lit((first - dt.timedelta(1)).date())
    alone = forecast_contacts(times.where(F.col("ts") < F.lit(first)), day).orderBy("hour_start").collect()
    assert [r["forecast"] for r in alone] == [r["forecast"] for r in rows] and {r["actual"] for r in alone} == {None}
    assert {r["forecast"] for r in forecast_contacts(times.limit(0), day).collect()} == {0.0}
