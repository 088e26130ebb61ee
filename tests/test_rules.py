"""Column rules on hand-written values: rounding, durations, phone keys, times, enders and the fixed-width feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.functions.durations import lenient_seconds, strict_seconds
from switchboard.functions.phones import caller_number, digits_key, match_key, national_key
from switchboard.functions.rates import half_up_change, half_up_percent
from switchboard.functions.text import leg_class, terminator_kind
from switchboard.functions.times import parse_call_time
from switchboard.operators.weeks import business_period, day_week


def one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("n,d,want", [(625, 10000, 6.3), (15, 10000, 0.2), (1, 3, 33.3), (2, 3, 66.7), (0, 0, 0.0),
                                      (5, 0, 0.0), (-1, 8, -12.5)])
def test_half_up_percent(spark, n, d, want):
    assert one(spark, half_up_percent(F.col("n"), F.col("d")), n, d, schema="n bigint, d bigint") == want


@pytest.mark.parametrize("now,prev,want", [(5, 0, 100.0), (0, 0, 0.0), (90, 100, -10.0), (101, 100, 1.0), (3, None, None)])
def test_half_up_change(spark, now, prev, want):
    assert one(spark, half_up_change(F.col("n"), F.col("p")), now, prev, schema="n bigint, p bigint") == want


@pytest.mark.parametrize("text,strict,lenient", [("1:02:03", 3723, 3723), ("123:00:01", 442801, 442801),
                                                 ("2:05", 0, 125), ("45", 0, 45), ("", 0, None), ("n/a", 0, None),
                                                 ("-", 0, None), (None, 0, None), ("1:2:3:4", 0, None)])
def test_durations(spark, text, strict, lenient):
    assert one(spark, strict_seconds(F.col("a")), text) == strict
    assert one(spark, lenient_seconds(F.col("a")), text) == lenient


# Made-up numbers for the test.
@pytest.mark.parametrize("text,match,national,digits", [
    ("087 123 4567", "871234567", "0871234567", "0871234567"),
    ("+353 87 123 4567", "871234567", "0871234567", "353871234567"),
    ("00353871234567", "871234567", "00353871234567", "00353871234567"),
    ("353871234567", "871234567", "0871234567", "353871234567"),
    ("087-123-4567", "871234567", "0871234567", "0871234567"),
    ("871234567.0", "8712345670", "871234567", "871234567"),
    ("anonymous", "anonymous", "anonymous", ""),
])
def test_phone_keys(spark, text, match, national, digits):
    assert one(spark, match_key(F.col("a")), text) == match
    assert one(spark, national_key(F.col("a")), text) == national
    assert one(spark, digits_key(F.col("a")), text) == digits


@pytest.mark.parametrize("text,want", [("0871234567", "0871234567"), ("Sales (501)", "501"), ("Ext: 204", "204"),
                                       ("Admin Main DID", None), ("(abc) : 12", "12")])
def test_caller_number(spark, text, want):
    assert one(spark, caller_number(F.col("a")), text) == want


@pytest.mark.parametrize("text,want", [("2026-01-05 09:00:00", dt.datetime(2026, 1, 5, 9)),
                                       ("2026-01-05T09:00:00", dt.datetime(2026, 1, 5, 9)),
                                       ("2026-02-30 09:00:00", None), ("2026-01-05 09:00:60", None), ("Totals", None), ("", None), ("N/A", None),
                                       ("05/01/2026 09:00:00", None), ("2026", None)])
def test_call_time(spark, text, want):
    assert one(spark, parse_call_time(F.col("a")), text) == want


@pytest.mark.parametrize("text,want", [
    ("Inbound: 0871234567 → Sales Queue (501)", "retail"), ("Inbound: Acme Ltd → x", "trade"),
    ("Inbound: anonymous", "trade"), ("Inbound: +353871234567", "trade"), ("Inbound:   (501)", None), ("Inbound: (501)", None), ("Inbound: Acme\nLtd → x", "trade"),
    ("Outbound call", None), (None, None), ("Inbound:\t Byrne & Co (12)", "trade")])
def test_leg_class(spark, text, want):
    assert one(spark, leg_class(F.col("a")), text) == want


@pytest.mark.parametrize("text,want", [("Ended by Doe, Jane", "Agent"), ("Ended by Doe, Jane (204)", "Customer"),
                                       ("Ended by 204", "Agent"), ("x | Ended by Voice Agent", "System"),
                                       ("no end", "Unknown"), (None, "Unknown"), ("Ended by 0871234567: y", "Customer")])
def test_terminator_kind(spark, text, want):
    assert one(spark, terminator_kind(F.col("a")), text) == want


@pytest.mark.parametrize("ts,want", [
    (dt.datetime(2026, 1, 5, 7, 59), "before"), (dt.datetime(2026, 1, 5, 8, 0), "during"),
    (dt.datetime(2026, 1, 5, 20, 0), "after"), (dt.datetime(2026, 1, 10, 17, 59), "during"),
    (dt.datetime(2026, 1, 10, 18, 0), "after"), (dt.datetime(2026, 1, 11, 9, 59), "before"),
    (dt.datetime(2026, 1, 11, 15, 0), "during"), (dt.datetime(2026, 1, 11, 16, 0), "after"), (None, None)])
def test_business_period(spark, ts, want):
    assert one(spark, business_period(F.col("a")), ts, schema="a timestamp_ntz") == want


@pytest.mark.parametrize("day,want", [(dt.date(2026, 2, 8), 1), (dt.date(2026, 2, 2), 1), (dt.date(2026, 2, 1), 2),
                                      (dt.date(2026, 1, 26), 2), (dt.date(2026, 1, 25), 3), (dt.date(2026, 2, 9), 3)])
def test_day_weeks(spark, day, want):
    expr = day_week(F.col("a"), F.lit(dt.date(2026, 2, 8)))
    assert one(spark, expr, dt.datetime.combine(day, dt.time(12)), schema="a timestamp_ntz") == want
