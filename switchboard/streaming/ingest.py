"""Process-once ingestion of landed export files into the calls and abandoned tables.

Landed call-log and abandoned exports are read as Structured Streaming file
sources with a fixed schema; a file is the delivery unit and is never split
across micro-batches.  Each micro-batch is reduced on its own, inside
``foreachBatch``, to the rows that can still win after any later delivery:

* calls: one rolled-up row per (call_id, src_file) of the batch;
* abandons: the first export line per (caller_id, call_time) of the batch.

Those rows are appended to the table's folder under ``batch_id=N``; a batch
replayed after a crash only appends copies.  The tables are read through
``read_calls`` and ``read_abandoned``, which keep the lowest src_file per
call_id and the first line per abandon key, exactly as a batch run over all
files does, and so also collapse any copies.  The streaming checkpoint
records which files were handled, so a restart, or a run with no new files,
adds nothing; processed files can be archived by the source (``cleanSource``).
No streaming state is kept.

``compact_tables`` merges the batches so far into tables of one row per key.
They become current with one small record, written last: readers see the old
tables or the new ones, and a run that fails changes nothing.  Later batches
are read beside them until the next merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from switchboard.operators.abandoned import dedup_abandoned, typed_abandoned
from switchboard.operators.calls import add_outcomes, inbound_legs, per_file_calls, pick_lowest_file
from switchboard.plans.store import Store

LEG_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (
        "src_file", "call_time", "call_id", "from_number", "to_number", "direction", "status",
        "ringing", "talking", "activity", "cost")]
    + [StructField("row_ord", LongType())]
)
ABANDONED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (
        "src_file", "call_time", "caller_id", "queue", "waiting_time", "agent_state",
        "polling_attempts", "position")]
    + [StructField("row_ord", LongType())]
)

# Up to which batch each table is merged.
MERGED_BATCHES = "name string, last_batch bigint"

INGESTED_CALL_COLUMNS = [
    "call_id", "call_start", "from_number", "customer_type", "ringing_total_sec", "talking_total_sec",
    "is_answered", "is_abandoned",
]


def _append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch's rows under ``batch_id=N``.

    A batch replayed after a crash appends the same rows again; the readers
    keep one row per key, so copies change nothing and nothing is deleted.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy("batch_id").parquet(path))


def _stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None,
            archive: str | None) -> DataFrame:
    # A file counts as new however old its time stamp is; by default the source skips late ones.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.parquet(landing)


def ingest_files(spark: SparkSession, legs_landing: str, abandoned_landing: str, target: str,
                 checkpoint: str, files_per_batch: int | None = None, archive: str | None = None) -> None:
    """Handle every landed file not yet handled, then stop (``availableNow``).

    ``target`` holds the ``calls`` and ``abandoned`` table folders;
    ``checkpoint`` the streams' progress.  With ``archive`` set, processed
    files are moved below it by the file source.
    """
    calls_path, abandoned_path = f"{target}/calls", f"{target}/abandoned"

    def legs_batch(batch: DataFrame, batch_id: int) -> None:
        _append_batch(per_file_calls(inbound_legs(batch)), batch_id, calls_path)

    def abandoned_batch(batch: DataFrame, batch_id: int) -> None:
        _append_batch(dedup_abandoned(batch), batch_id, abandoned_path)

    legs_query = (_stream(spark, legs_landing, LEG_SCHEMA, files_per_batch,
                          f"{archive}/legs" if archive else None)
                  .writeStream.foreachBatch(legs_batch)
                  .option("checkpointLocation", f"{checkpoint}/legs").trigger(availableNow=True).start())
    abandoned_query = (_stream(spark, abandoned_landing, ABANDONED_SCHEMA, files_per_batch,
                               f"{archive}/abandoned" if archive else None)
                       .writeStream.foreachBatch(abandoned_batch)
                       .option("checkpointLocation", f"{checkpoint}/abandoned").trigger(availableNow=True).start())
    legs_query.awaitTermination()
    abandoned_query.awaitTermination()


def _current_rows(spark: SparkSession, target: str, store: Store, name: str) -> DataFrame:
    """The merged rows of a table and those of all batches since."""
    none = spark.createDataFrame([], MERGED_BATCHES)
    merged = {r["name"]: r["last_batch"] for r in store.table("merged_batches", none).collect()}  # one row per table
    rows = spark.read.parquet(f"{target}/{name}").where(F.col("batch_id") > merged.get(name, -1)).drop("batch_id")
    return store.table(name, rows.limit(0)).unionByName(rows)


def _merged(spark: SparkSession, target: str) -> Store:
    return Store(spark, f"{target}/merged")


def compact_tables(spark: SparkSession, target: str) -> None:
    """Merge all batches into one row per call and one per abandon, as a new version of both tables.

    Meant to run between ingestions.  A row keeps its ``src_file``, so that a
    file that arrives later can still win.
    """
    store = _merged(spark, target)
    last = [(name, spark.read.parquet(f"{target}/{name}").agg(F.max("batch_id").cast("bigint")).first()[0]) for name in ("calls", "abandoned")]
    calls = _current_rows(spark, target, store, "calls")
    lowest = calls.groupBy("call_id").agg(F.min_by(F.struct(*calls.columns), "src_file").alias("c")).select("c.*")
    abandoned = dedup_abandoned(_current_rows(spark, target, store, "abandoned"), strip=False)
    store.commit({"calls": lowest, "abandoned": abandoned, "merged_batches": spark.createDataFrame(last, MERGED_BATCHES)})


def read_calls(spark: SparkSession, target: str) -> DataFrame:
    """The current calls table: per call_id the rolled-up row of the lowest src_file."""
    stored = _current_rows(spark, target, _merged(spark, target), "calls")
    return add_outcomes(pick_lowest_file(stored)).select(*INGESTED_CALL_COLUMNS)


def read_abandoned(spark: SparkSession, target: str) -> DataFrame:
    """The current abandoned table: first line per (caller_id, call_time), cleaned, untagged and unweeked."""
    stored = _current_rows(spark, target, _merged(spark, target), "abandoned")
    return typed_abandoned(dedup_abandoned(stored, strip=False))
