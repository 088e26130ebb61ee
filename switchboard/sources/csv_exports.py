"""The phone system's CSV exports, read by column name.

A folder holds one file for each export.  Files name their columns in a header,
in any order and not always all of them, so the headers are read first and the
files of one layout together.  Every value stays the text that was exported.
"""

from __future__ import annotations

import csv
import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

# The exports' own column names.
LEG_HEADERS = {
    "Call Time": "call_time", "Call ID": "call_id", "From": "from_number", "To": "to_number", "Direction": "direction",
    "Status": "status", "Ringing": "ringing", "Talking": "talking", "Call Activity Details": "activity", "Cost": "cost",
}
ABANDONED_HEADERS = {
    "Call Time": "call_time", "Caller ID": "caller_id", "Queue": "queue", "Waiting Time": "waiting_time",
    "Agent State": "agent_state", "Polling Attempts": "polling_attempts", "Position": "position",
}
LEG_FILES, ABANDONED_FILES = "CallLogLastWeek_*.csv", "AbandonedCalls*.csv"

# Quotes are doubled inside quoted values; blanks and line breaks are part of a value.
OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
DAMAGED = "_damaged"


@dataclass
class Exports:
    """The lines of a folder's readable files, and why others were skipped (``src_file``, ``reason``)."""

    lines: DataFrame
    skipped: DataFrame


def _headers(spark: SparkSession, folder: str, files: str) -> list[tuple[str, str]]:
    """Path and first line of every file that isn't empty; a row for each comes to the driver, as in any listing."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", files).text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    return [(unquote(r["path"]), r["header"]) for r in text.groupBy("path").agg(F.min_by("value", "place").alias("header")).collect()]


def _columns(header: str) -> list[str]:
    """The column names of a header line as written; a repeated one gets its place added."""
    names = next(csv.reader([header.removeprefix("\ufeff").removesuffix("\r")]), [])
    return [name if name not in names[:i] else f"{name} {i}" for i, name in enumerate(names)]


def _value(column: str, is_last: bool, crlf: bool) -> Column:
    """A field as written; an empty one is NULL."""
    text = F.col("`" + column.replace("`", "``") + "`")
    return F.nullif(F.regexp_replace(text, r"\r\z", "") if is_last and crlf else text, F.lit(""))


def read_exports(spark: SparkSession, folder: str, files: str, known: dict[str, str]) -> Exports:
    """Read all files of ``folder`` that match ``files``, with the columns that ``known`` maps from header names.

    Each data line is one row with ``src_file`` and ``row_ord``, which rises
    within a file.  A column that a file lacks is NULL, an unknown one is
    ignored, and so is a short line's missing end.  A file without any known
    column, or with a line of more values than columns, is skipped as a whole
    and reported.  Without files, both tables are empty.
    """
    layouts: dict[str, list[str]] = {}
    skipped: list[tuple[str, str]] = []
    for path, header in _headers(spark, folder, files):
        if any(name.strip() in known for name in _columns(header)):
            layouts.setdefault(header, []).append(path)
        else:
            skipped.append((path.rsplit("/", 1)[-1], "no known column in its first line"))

    ours = list(known.values())
    schema = ", ".join(["src_file string", "row_ord bigint", *[f"{c} string" for c in ours]])
    lines = spark.createDataFrame([], schema).withColumn(DAMAGED, F.lit(False))
    for header, paths in layouts.items():
        columns, crlf = _columns(header), header.endswith("\r")
        layout = StructType([StructField(c, StringType()) for c in [*columns, DAMAGED]])
        raw = spark.read.options(**OPTIONS, header="true", multiLine="true", columnNameOfCorruptRecord=DAMAGED).schema(layout).csv(paths)
        values = {name: _value(c, c == columns[-1], crlf) for c in columns if (name := known.get(c.strip()))}
        lines = lines.unionByName(raw.select(
            F.col("_metadata.file_name").alias("src_file"), F.monotonically_increasing_id().alias("row_ord"),
            *[values.get(c, F.lit(None).cast("string")).alias(c) for c in ours],
            # A line with fewer values is marked, too, but its last field is empty.
            (F.col(DAMAGED).isNotNull() & _value(columns[-1], False, crlf).isNotNull()).alias(DAMAGED)))

    damaged = lines.where(DAMAGED).select("src_file").distinct()
    for row in damaged.collect():
        skipped.append((row["src_file"], "a line has more values than the header"))
    for name, reason in skipped:
        log.warning("skipped %s: %s", name, reason)
    names = [name for name, reason in skipped]
    return Exports(lines.where(~F.col("src_file").isin(names)).drop(DAMAGED) if names else lines.drop(DAMAGED),
                   spark.createDataFrame(skipped, "src_file string, reason string"))


def read_legs(spark: SparkSession, folder: str) -> Exports:
    """The call-log exports of a folder."""
    return read_exports(spark, folder, LEG_FILES, LEG_HEADERS)


def read_abandoned(spark: SparkSession, folder: str) -> Exports:
    """The abandoned-call exports of a folder."""
    return read_exports(spark, folder, ABANDONED_FILES, ABANDONED_HEADERS)
