"""Bring the phone system's CSV exports into the tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.sources.csv_exports import read_abandoned, read_legs
from switchboard.sources.tables import RAW_ABANDONED, RAW_LEGS, table_path


def import_csv_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Every line of the call-log and abandoned-call exports of a folder, all values as text.

    ``feed`` is ``calls`` or ``abandoned``; the columns of the other feed are
    NULL.  Files that can't be read are logged and skipped.
    """
    legs = read_legs(spark, exports).lines.select(F.lit("calls").alias("feed"), "*")
    abandoned = read_abandoned(spark, exports).lines.select(F.lit("abandoned").alias("feed"), "*")
    return legs.unionByName(abandoned, allowMissingColumns=True).drop("row_ord")


def load_csv_exports(spark: SparkSession, exports: str, folder: str) -> DataFrame:
    """Write both feeds' exports as the raw tables of a new ``folder`` and return the files that were skipped."""
    legs, abandoned = read_legs(spark, exports), read_abandoned(spark, exports)
    legs.lines.write.parquet(table_path(folder, RAW_LEGS))
    abandoned.lines.write.parquet(table_path(folder, RAW_ABANDONED))
    return legs.skipped.unionByName(abandoned.skipped)
