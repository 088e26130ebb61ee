"""Exact top-k search by inner product over a vector-approximation file.

Every component is also stored as the number of its cell, one byte, on a scale
of its dimension.  For a query, the cells bound each vector's score from both
sides.  A scan of the cells alone, a block of queries against a block of
vectors at a time, keeps the vectors whose upper bound reaches the kth best
lower bound; only those are then read exactly.  No vector that belongs to the
result can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import stored

CELLS = 255
# Queries and vectors that are compared at once.
QUERY_BLOCK = 512
VECTOR_BLOCK = 4096
MOST = 2**63 - 1


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, in double arithmetic."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _cells(low: np.ndarray, width: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks of cell numbers, with the row numbers that they belong to."""
    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), VECTOR_BLOCK):
                some = rows.iloc[at : at + VECTOR_BLOCK]
                exact = np.stack(some["vector"]).astype(np.float64)
                cell = np.clip((exact - low) // width, 0, CELLS - 1).astype(np.uint8)
                yield pd.DataFrame({"rows": [some["row"].to_numpy(dtype="<i8").tobytes()], "cells": [cell.tobytes()]})

    return quantise


def _scan(low: np.ndarray, width: np.ndarray, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each pair of blocks, the vectors of each query that the cells don't rule out within the block."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for pair in pairs.itertuples():
                queries = np.stack(pair.queries).astype(np.float64)
                query_rows = np.asarray(pair.query_rows)
                rows = np.frombuffer(pair.rows, dtype="<i8")
                cell = np.frombuffer(pair.cells, dtype=np.uint8).reshape(len(rows), -1)
                middle = low + (cell + 0.5) * width
                # The exact score is this far from that of the cells' middles at most; a little more for rounding.
                slack = np.abs(queries) @ width / 2 * (1 + 1e-9) + 1e-6
                score = queries @ middle.T
                score[query_rows[:, None] == rows] = -np.inf
                kth = min(k, len(rows)) - 1
                best = -np.partition(-score, kth, axis=1)[:, kth] - slack
                query, vector = np.nonzero((score + slack[:, None] >= best[:, None]) & (score > -np.inf))
                yield pd.DataFrame({
                    "query_row": query_rows[query], "row": rows[vector],
                    "least": score[query, vector] - slack[query], "most": score[query, vector] + slack[query]})

    return scan


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the
    queries, which are compared with every row but their own.  Components
    become whole numbers, floor(``scale`` * x), so scores are exact; ties go to
    the lower ``vec_id``.

    Vectors that are null or hold a null or non-finite component take no part.
    All others need one length.  Rows that repeat count each for itself; a
    query with fewer than ``k`` others gets all of them; without queries the
    result is empty.
    """
    table = stored(vectors.where(usable(F.col("embedding"))).select(
        "vec_id", whole_components(F.col("embedding"), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    ends = table.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.min("x"), F.max("x")).orderBy("at").collect()
    low = np.array([r[1] for r in ends], dtype=np.float64)
    width = np.maximum((np.array([r[2] for r in ends], dtype=np.float64) - low) / CELLS * (1 + 1e-9), 1.0)

    blocks = stored(table.select("row", "vector").mapInPandas(_cells(low, width), "rows binary, cells binary"), "vector-cells")
    queries = table.where("is_query")
    of_block = F.pmod(F.xxhash64("row"), F.lit(max(1, -(-queries.count() // QUERY_BLOCK))))
    query_blocks = queries.groupBy(of_block.alias("block")).agg(F.collect_list(F.struct("row", "vector")).alias("q")).select(
        F.col("q.row").alias("query_rows"), F.col("q.vector").alias("queries"))
    # Pairs of blocks, not of rows: a pair stands for two million products.
    near = stored(blocks.crossJoin(query_blocks).mapInPandas(
        _scan(low, width, k), "query_row bigint, row bigint, least double, most double"), "near-vectors")
    by_least = Window.partitionBy("query_row").orderBy(F.desc("least"), "row")
    sure = near.withColumn("place", F.row_number().over(by_least)).where(F.col("place") <= k).groupBy("query_row").agg(
        F.min("least").alias("kth"), F.count(F.lit(1)).alias("found"))
    left = near.join(sure, "query_row").where((F.col("most") >= F.col("kth")) | (F.col("found") < k)).select("query_row", "row")
    # Wide enough for any components; what a bigint can't hold counts as its limit in the result.
    wide = "decimal(19,0)"
    products = F.zip_with("q.vector", "v.vector", lambda a, b: a.cast(wide) * b.cast(wide))
    exact = F.aggregate(products, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x).cast("decimal(38,0)"))
    scored = (
        left.join(table.alias("v"), "row")
        .join(queries.select(F.col("row").alias("query_row"), F.struct("vec_id", "vector").alias("q")), "query_row")
        .select("query_row", F.col("q.vec_id").alias("query_id"), "v.vec_id", exact.alias("score"))
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.least(F.greatest("score", F.lit(-MOST)), F.lit(MOST)).cast("bigint").alias("score"))
