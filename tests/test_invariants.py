"""Invariants: results do not depend on the shuffle partition count, and a re-delivered export changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from switchboard.plans import core


def _rows(df):
    return sorted(df.collect(), key=str)


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((_rows(core.weekly_volumes(spark, odd_dir)), _rows(core.build_abandoned(spark, odd_dir)),
                            _rows(core.build_calls(spark, odd_dir))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_redelivered_files_change_nothing(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="redelivery-test-")
    legs = spark.read.parquet(f"{odd_dir}/call_legs.parquet")
    ab = spark.read.parquet(f"{odd_dir}/abandoned_calls.parquet")
    first_leg_file = legs.agg(F.min("src_file")).first()[0]
    first_ab_file = ab.agg(F.min("src_file")).first()[0]
    # Whole files delivered again under names that sort after every existing export.
    legs.unionByName(legs.where(F.col("src_file") == first_leg_file).withColumn("src_file", F.lit("zz_redelivered.csv"))) \
        .write.parquet(f"{folder}/call_legs.parquet")
    ab.unionByName(ab.where(F.col("src_file") == first_ab_file).withColumn("src_file", F.lit("zz_redelivered.csv"))) \
        .write.parquet(f"{folder}/abandoned_calls.parquet")
    assert _rows(core.build_calls(spark, folder)) == _rows(core.build_calls(spark, odd_dir))
    assert _rows(core.build_abandoned(spark, folder)) == _rows(core.build_abandoned(spark, odd_dir))
