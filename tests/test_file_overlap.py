"""Overlap of export files: against a plain statement of the rule, and how often timestamps are copied."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from switchboard.operators import legs


@pytest.mark.parametrize("block", [3, 256])
def test_overlap_of_many_files(spark, monkeypatch, block):
    monkeypatch.setattr(legs, "FILES_BLOCK", block)
    rng = random.Random(4)
    files = {}  # made-up exports: of a few hours or days, some without calls on a day in between
    for n in range(14):
        start = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(60))
        files[f"f{n:02d}"] = {start + dt.timedelta(minutes=10 * rng.randrange(1, 6 * (4 if n % 3 else 70))) for _ in range(1 if n == 5 else 12)}
    rows = [(name, i, ts.strftime("%Y-%m-%d %H:%M:%S")) for name, stamps in files.items() for i, ts in enumerate([*stamps, *stamps])]
    want = {}
    for a in files:
        for b in files:
            if a < b and min(files[a]) < max(files[b]) and min(files[b]) < max(files[a]):
                lo, hi = max(min(files[a]), min(files[b])), min(max(files[a]), max(files[b]))
                x, y = ({t for t in files[f] if lo <= t <= hi} for f in (a, b))
                want[a, b] = (lo, hi, len(x & y), len(x - y), len(y - x))
    raw = spark.createDataFrame(rows, "src_file string, row_ord bigint, call_time string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in legs.file_overlap(raw).collect()}
    assert got == want


def test_files_are_compared_in_blocks(spark):
    """No step has a row for each timestamp and overlapping file."""
    raw = spark.createDataFrame([("a", 1, "2026-01-01 10:00:00")], "src_file string, row_ord bigint, call_time string")
    plan = legs.file_overlap(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "bool_or" not in plan
