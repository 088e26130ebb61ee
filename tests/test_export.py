"""CSV exports read back to exactly the rows they were written from."""

from __future__ import annotations

import tempfile

from switchboard.plans.feeds import Feeds
from switchboard.plans.report import export_cleaned_feeds, read_csv, write_csv


def test_export_round_trip(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="export-test-")
    counts = {r["output"]: r["rows"] for r in export_cleaned_feeds(spark, odd_dir, target).collect()}
    f = Feeds(spark, odd_dir, activity=True)
    sources = {"calls": f.calls, "abandoned": f.abandoned, "raw_legs": f.raw_legs, "raw_abandoned": f.raw_abandoned}
    assert set(counts) == set(sources)
    for name, df in sources.items():
        back = read_csv(spark, f"{target}/{name}", df.schema)
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0, name
        assert df.exceptAll(back).count() == 0, name


def test_text_like_the_null_mark_and_a_second_export(spark, tmp_path):
    path = str(tmp_path / "out")
    # Made-up values that look like the mark of NULL.
    first = spark.createDataFrame([("\\N", 1), (None, 2), ("", 3), ("\\\\N", None), ("N\n", 5)], "a string, b int")
    for df in (first, first.limit(2), first.limit(0)):
        write_csv(df, path)
        assert sorted(map(repr, read_csv(spark, path, df.schema).collect())) == sorted(map(repr, df.collect()))
