"""Stored tables that carry forward from run to run.

A store is a folder.  Each run writes its tables to folders of their own and
then one small record that names the folders of every current table: the next
version.  Readers go by the newest record, so they see all tables of a run or
none, and a run that fails leaves nothing behind that anyone reads.  Nothing
stored is ever rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "version bigint, tables map<string,array<string>>"


class Store:
    """The tables of a store as its newest version has them when the object is made.

    One run at a time can add a version; of two that start from the same one,
    the later to commit fails and saves nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.version, self.folders = self._newest()

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        try:
            newest = self.spark.read.schema(RECORDS).parquet(f"{self.path}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return (newest["version"], newest["tables"]) if newest else (0, {})

    def table(self, name: str, initial: DataFrame) -> DataFrame:
        """A stored table; ``initial`` as long as the store doesn't have it."""
        if name not in self.folders:
            return initial
        return self.spark.read.schema(initial.schema).parquet(*[f"{self.path}/{f}" for f in self.folders[name]])

    def _written(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def commit(self, replaced: dict[str, DataFrame], appended: dict[str, tuple[DataFrame, DataFrame]] | None = None) -> None:
        """Add a version in which ``replaced`` tables are new and ``appended`` ones, given as (initial, more), are longer."""
        folders = self.folders | {name: [self._written(name, df)] for name, df in replaced.items()}
        for name, (initial, more) in (appended or {}).items():
            before = folders.get(name) or [self._written(name, initial)]
            folders[name] = [*before, self._written(name, more)]
        if self._newest()[0] != self.version:
            raise RuntimeError(f"another run has changed {self.path}")
        self.version, self.folders = self.version + 1, folders
        self.spark.createDataFrame([(self.version, folders)], RECORDS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
