"""Centroid clustering in whole numbers, over dictionaries of subvectors.

Vectors are stored once in blocks.  A block cuts its vectors into short
subvectors and keeps every distinct one once, so each vector becomes a row of
codes and nothing is lost.  A round then measures each distinct subvector
against each centroid once; a vector's squared distance is the sum of what its
codes say.  Only sums and counts for each cluster leave a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.tables import stored
from switchboard.llm.vector_search import usable, whole_components

# Components of a subvector.
WIDTH = 2
# Vectors of a block; a block's dictionaries can't hold more subvectors each.
BLOCK = 8192
# Distances and sums beyond the range of a bigint count as its limit.
MOST = 2**63 - 1

BLOCK_SCHEMA = "ids array<bigint>, codes binary, sizes array<int>, entries array<bigint>"


def encode_block(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (a row for each vector) and the distinct subvectors that they stand for, by block of components."""
    found = [np.unique(vectors[:, at : at + WIDTH], axis=0, return_inverse=True) for at in range(0, vectors.shape[1], WIDTH)]
    return np.stack([codes.reshape(-1) for _, codes in found], axis=1).astype("<u2"), [entries for entries, _ in found]


def distances(codes: np.ndarray, dictionaries: list[np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    reach = max(max((int(abs(x).max()) for x in dictionaries), default=0), int(abs(centroids).max()))
    # Python's own whole numbers where 64 bits could overflow.
    kind = np.int64 if 4 * reach * reach * centroids.shape[1] <= MOST else object
    total = np.zeros((len(codes), len(centroids)), dtype=kind)
    for i, entries in enumerate(dictionaries):
        parts = centroids[:, i * WIDTH : i * WIDTH + WIDTH].astype(kind)
        partial = sum((entries[:, [j]].astype(kind) - parts[:, j]) ** 2 for j in range(entries.shape[1]))
        total += partial[codes[:, i]]
    return total


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for at in range(0, len(rows), BLOCK):
            some = rows.iloc[at : at + BLOCK]
            codes, dictionaries = encode_block(np.stack(some["vector"]))
            yield pd.DataFrame({
                "ids": [[None if pd.isna(i) else int(i) for i in some["vec_id"]]], "codes": [codes.tobytes()],
                "sizes": [[len(d) for d in dictionaries]], "entries": [np.concatenate([d.reshape(-1) for d in dictionaries])]})


def _nearest(block: pd.Series, centroids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """A stored block's codes and dictionaries, each vector's nearest centroid (ties: the first) and its squared distance."""
    sizes, size = np.asarray(block["sizes"]), centroids.shape[1]
    widths = np.minimum(WIDTH, size - WIDTH * np.arange(len(sizes)))
    cut = np.split(np.asarray(block["entries"]), np.cumsum(sizes * widths)[:-1])
    dictionaries = [entries.reshape(-1, width) for entries, width in zip(cut, widths)]
    codes = np.frombuffer(block["codes"], dtype="<u2").reshape(-1, len(sizes))
    far = distances(codes, dictionaries, centroids)
    cluster = far.argmin(axis=1)
    return codes, dictionaries, cluster, far[np.arange(len(far)), cluster]


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sum of each component, and number of vectors, for every cluster of a task's blocks."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for _, block in blocks.iterrows():
                codes, dictionaries, cluster, _ = _nearest(block, centroids)
                for c in np.unique(cluster):
                    mine = codes[cluster == c]
                    # Each distinct subvector times how often the cluster has it.
                    sums = [(np.bincount(mine[:, i], minlength=len(d))[:, None].astype(object) * d).sum(axis=0) for i, d in enumerate(dictionaries)]
                    yield pd.DataFrame({"cluster": c, "at": np.arange(centroids.shape[1]), "total": [str(x) for x in np.concatenate(sums)],
                                        "members": len(mine)})

    return add


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for _, block in blocks.iterrows():
                _, _, cluster, distance = _nearest(block, centroids)
                yield pd.DataFrame({"vec_id": pd.array([None if pd.isna(i) else int(i) for i in block["ids"]], dtype="Int64"),
                                    "cluster": cluster, "distance": np.minimum(distance, MOST).astype(np.int64)})

    return assign


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    sums = blocks.mapInPandas(_sums(centroids), "cluster int, at int, total string, members bigint").groupBy("cluster", "at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    moved = centroids.copy()
    for row in sums.collect():  # a row for each component of each centroid
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["members"]
    return moved


def within_bigint(total: Column) -> Column:
    return F.least(total, F.lit(MOST)).cast("bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign ``vectors`` (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Components become whole numbers, floor(``scale`` * x), so every step is
    exact and reruns agree.  The first centroids are the vectors whose hash of
    ``seed`` and ``vec_id`` is lowest.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), its sums over the cluster (``cluster_inertia``) and
    over all vectors (``inertia``), and ``centroid_sha256``, a hash of the final
    centroid's components.

    Vectors that are null, have another number of components than ``size``, or
    hold a null or non-finite one are left out.  Rows that repeat count each
    for itself, and a vector without a ``vec_id`` is clustered, too.  With fewer
    vectors than ``clusters`` there are as many clusters as vectors, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    kept = stored(vectors.where(usable(F.col("embedding")) & (F.size("embedding") == size)).select(
        "vec_id", whole_components(F.col("embedding"), scale).alias("vector")), "whole-vectors")
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, size)
    blocks = stored(kept.mapInPandas(_encode, BLOCK_SCHEMA), "vector-codes")
    for _ in range(rounds if first else 0):
        centroids = next_centroids(blocks, centroids)

    assigned = stored(blocks.mapInPandas(_assigned(centroids), "vec_id bigint, cluster int, distance bigint"), "clusters")
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    by_cluster = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    over_all = by_cluster.agg(F.sum("total").alias("over_all"))
    # Both sides have a row for each cluster at most.
    told = by_cluster.crossJoin(over_all).join(vectors.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", within_bigint(F.col("total")).alias("cluster_inertia"),
        within_bigint(F.col("over_all")).alias("inertia"), "centroid_sha256")
