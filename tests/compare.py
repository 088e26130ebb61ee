"""Run a Spark job and its DuckDB restatement and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(spark_df, folder: str, sql: str):
    """Rows of the Spark DataFrame equal the DuckDB result as a multiset, columns by name."""
    cols, drows = duck_rows(folder, sql)
    scols = spark_df.columns
    assert sorted(cols) == sorted(scols), (cols, scols)
    srows = [tuple(_norm(r[c]) for c in scols) for r in spark_df.collect()]
    idx = [cols.index(c) for c in scols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    cs, cd = Counter(srows), Counter(drows)
    only_spark = list((cs - cd).elements())[:5]
    only_duck = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(srows)} spark rows vs {len(drows)} duckdb rows; spark only {only_spark}; duckdb only {only_duck}"
