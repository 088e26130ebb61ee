"""Process-once ingestion equals the batch rollup, across waves, restarts and re-deliveries."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from switchboard.operators.abandoned import clean_abandoned
from switchboard.operators.calls import add_outcomes, calls_without_weeks
from switchboard.plans.store import Store
from switchboard.streaming.ingest import INGESTED_CALL_COLUMNS, compact_tables, ingest_files, read_abandoned, read_calls

LEG_COLS = ("src_file string, row_ord bigint, call_time string, call_id string, from_number string, "
            "to_number string, direction string, status string, ringing string, talking string, activity string, "
            "cost string")
AB_COLS = ("src_file string, row_ord bigint, call_time string, caller_id string, queue string, "
           "waiting_time string, agent_state string, polling_attempts string, position string")

# Export lines made up for the test: call 1 is re-delivered whole in a later file,
# call 2 has a leg arriving a file late, call 3 only exists in the last file,
# and every file ends with a footer.
LEGS = [
    ("f_a.csv", 0, "2026-01-05 09:00:00", "1", "0871111111", "500", "Inbound", "Answered", "0:00:05", "0:01:00",
     "Inbound: 0871111111 → Sales Queue (501)", None),
    ("f_a.csv", 1, "2026-01-05 09:05:00", "2", None, "500", "Inbound Queue", "Unanswered", "0:00:30", "0:00:00",
     "Inbound: Acme Ltd → Sales Queue (501)", None),
    ("f_a.csv", 2, "Totals", None, None, None, None, None, "0:00:35", "0:01:00", None, None),
    ("f_b.csv", 0, "2026-01-05 09:00:00", "1", "0871111111", "500", "Inbound", "Answered", "0:00:05", "0:01:00",
     "Inbound: 0871111111 → Sales Queue (501)", None),
    ("f_b.csv", 1, "2026-01-05 09:06:00", "2", "0219999999", "501", "Inbound", "Answered", "0:00:02", "0:02:00",
     "Inbound: Acme Ltd → Answered by Byrne, Aoife (204)", None),
    ("f_b.csv", 2, "Totals", None, None, None, None, None, "0:00:07", "0:03:00", None, None),
    ("f_c.csv", 0, "2026-01-06T10:00:00", "3", "+353 87 222 2222", "500", "Inbound", "Missed", "n/a", "-",
     "Inbound: anonymous", None),
    ("f_c.csv", 1, "2026-01-06 10:01:00", "3", None, "500", "Outbound", "Answered", "0:00:01", "0:00:10", None, None),
    ("f_c.csv", 2, "Totals", None, None, None, None, None, None, None, None, None),
]
ABANDONS = [
    ("a_a.csv", 0, "2026-01-05 09:10:00", "871111111.0", "Sales Queue (501)", "0:00:40", "Logged In", "2", "1"),
    ("a_a.csv", 1, "2026-01-05 09:10:00", "871111111.0", "Sales Queue (501)", "0:00:40", "Logged In", "2", "1"),
    ("a_b.csv", 0, "2026-01-05 09:10:00", "871111111", "Sales Queue (501)", "0:00:41", "Logged In", "2", "1"),
    ("a_b.csv", 1, "2026-01-06 21:00:00", "anonymous", None, "", "Logged Out", "", None),
    ("a_c.csv", 0, "2026-01-06 21:00:00", "anonymous", None, "0:01:00", "Logged Out", "0", "3"),
]


def _land(spark, rows, cols, folder, files):
    df = spark.createDataFrame([r for r in rows if r[0] in files], cols)
    (df.withColumn("delivery", F.col("src_file")).repartition("delivery")
     .write.mode("append").partitionBy("delivery").parquet(folder))


def test_ingest_equals_batch_across_waves_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="ingest-test-")
    args = dict(legs_landing=f"{base}/landing/legs", abandoned_landing=f"{base}/landing/abandoned",
                target=f"{base}/tables", checkpoint=f"{base}/checkpoint", files_per_batch=1)
    _land(spark, LEGS, LEG_COLS, args["legs_landing"], {"f_b.csv"})
    _land(spark, ABANDONS, AB_COLS, args["abandoned_landing"], {"a_b.csv"})
    ingest_files(spark, **args)
    _land(spark, LEGS, LEG_COLS, args["legs_landing"], {"f_a.csv", "f_c.csv"})
    _land(spark, ABANDONS, AB_COLS, args["abandoned_landing"], {"a_a.csv", "a_c.csv"})
    ingest_files(spark, **args)
    ingest_files(spark, **args)

    legs = spark.createDataFrame(LEGS, LEG_COLS)
    expected = add_outcomes(calls_without_weeks(legs).drop("is_answered", "is_abandoned")).select(*INGESTED_CALL_COLUMNS)
    got = read_calls(spark, args["target"])
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == 3

    expected_ab = clean_abandoned(spark.createDataFrame(ABANDONS, AB_COLS))
    got_ab = read_abandoned(spark, args["target"]).select(*expected_ab.columns)
    assert sorted(got_ab.collect(), key=str) == sorted(expected_ab.collect(), key=str)
    # The float-residue copy and the plain copy of one abandon are the same key; file a_a wins.
    first = got_ab.where(F.col("caller_id") == "871111111").collect()
    assert len(first) == 1 and first[0]["src_file"] == "a_a.csv" and first[0]["wait_sec"] == 40


def test_replayed_batch_changes_nothing(spark):
    from switchboard.operators.calls import inbound_legs, per_file_calls
    from switchboard.streaming.ingest import _append_batch

    base = tempfile.mkdtemp(prefix="ingest-replay-")
    args = dict(legs_landing=f"{base}/landing/legs", abandoned_landing=f"{base}/landing/abandoned",
                target=f"{base}/tables", checkpoint=f"{base}/checkpoint")
    _land(spark, LEGS, LEG_COLS, args["legs_landing"], {"f_a.csv", "f_b.csv", "f_c.csv"})
    _land(spark, ABANDONS, AB_COLS, args["abandoned_landing"], {"a_a.csv", "a_b.csv", "a_c.csv"})
    ingest_files(spark, **args)
    before = sorted(read_calls(spark, args["target"]).collect())
    # The same batch handled again after a crash appends the same rows once more.
    legs = spark.createDataFrame(LEGS, LEG_COLS)
    _append_batch(per_file_calls(inbound_legs(legs)), 0, f"{args['target']}/calls")
    assert sorted(read_calls(spark, args["target"]).collect()) == before


def test_merged_tables_hold_one_row_per_call_and_take_later_files(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="ingest-merge-")
    args = dict(legs_landing=f"{base}/landing/legs", abandoned_landing=f"{base}/landing/abandoned",
                target=f"{base}/tables", checkpoint=f"{base}/checkpoint", files_per_batch=1)

    def tables():
        return [sorted(read(spark, args["target"]).collect(), key=str) for read in (read_calls, read_abandoned)]

    _land(spark, LEGS, LEG_COLS, args["legs_landing"], {"f_b.csv", "f_c.csv"})
    _land(spark, ABANDONS, AB_COLS, args["abandoned_landing"], {"a_b.csv", "a_c.csv"})
    ingest_files(spark, **args)
    before = tables()
    # A merge that ends before its last step changes nothing.
    with monkeypatch.context() as broken:
        broken.setattr(Store, "_newest", lambda self: (99, {}) if getattr(self, "version", None) == 0 else (0, {}))
        with pytest.raises(RuntimeError):
            compact_tables(spark, args["target"])
    assert tables() == before
    compact_tables(spark, args["target"])
    assert tables() == before
    store = Store(spark, f"{args['target']}/merged")
    rows = spark.read.parquet(f"{store.path}/{store.folders['calls'][0]}")
    assert rows.count() == rows.select("call_id").distinct().count() == 3

    # The file that comes last has the first name, so its lines win, also over merged ones.
    _land(spark, LEGS, LEG_COLS, args["legs_landing"], {"f_a.csv"})
    _land(spark, ABANDONS, AB_COLS, args["abandoned_landing"], {"a_a.csv"})
    ingest_files(spark, **args)
    calls = add_outcomes(calls_without_weeks(spark.createDataFrame(LEGS, LEG_COLS)).drop("is_answered", "is_abandoned"))
    abandoned = clean_abandoned(spark.createDataFrame(ABANDONS, AB_COLS))
    expected = [sorted(df.collect(), key=str) for df in (calls.select(*INGESTED_CALL_COLUMNS), abandoned)]
    assert tables() == expected
    compact_tables(spark, args["target"])
    assert tables() == expected
