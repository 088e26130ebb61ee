"""Small table helpers that the training-data operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import work_path

# A side is broadcast only after its stored rows were counted and are at most this many.
BROADCAST_ROWS = 100_000
# The folders that ``stored`` wrote in this run, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    The work behind ``df`` then runs once, its result stays the same however
    often it is read, and a lost executor costs only the tasks that it ran.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``stored`` returned in this run and that nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` (stored) with a broadcast hint if its counted rows allow one."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
