from __future__ import annotations

import hashlib

import numpy as np

from switchboard.llm.clustering import cluster_vectors, distances, encode_block

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> list[tuple]:
    """The same clustering with every distance measured component by component."""
    ids, vectors = [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]]
    for step in range(rounds + 1):
        far = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // n if (n := (cluster == c).sum()) else old for c, old in enumerate(centroids)])
    least = far.min(axis=1)
    return sorted((i, int(c), int(d), int(least[cluster == c].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in zip(ids, cluster, least))


def test_clusters_equal_a_plain_restatement(spark):
    vectors = np.random.default_rng(4).normal(0, 0.2, (500, 7)).round(2)
    vectors[50:90] = vectors[50]
    good = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.1] * 6), (902, [None] + [0.1] * 6), (903, [float("nan")] * 7), (904, [float("-inf")] * 7), (905, [])]
    table = spark.createDataFrame([(*r, "clash") for r in good + odd], SCHEMA).repartition(3)
    got = cluster_vectors(table, clusters=12, rounds=3, size=7).collect()
    assert sorted(tuple(r) for r in got) == plain_clusters(good, 12, 3)


def test_few_large_or_no_vectors(spark):
    rows = [(None, [3.0, 0.0], "a"), (1, [1e8, -1e12], "b"), (1, [1e8, -1e12], "b"), (2, [0.5, 0.5], None)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=9, size=2).collect()
    assert len(got) == 4 and {r["distance"] for r in got} == {0} and {r["inertia"] for r in got} == {0}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_subvector_codes_lose_nothing_and_large_distances_are_exact():
    vectors = np.array([[5, -7, 2**40], [5, -7, 0], [0, 1, 2**40]])
    codes, dictionaries = encode_block(vectors)
    assert np.array_equal(np.concatenate([d[codes[:, i]] for i, d in enumerate(dictionaries)], axis=1), vectors)
    assert distances(codes, dictionaries, np.array([[0, 0, -(2**40)]])).tolist() == [[74 + 2**82], [74 + 2**80], [1 + 2**82]]
