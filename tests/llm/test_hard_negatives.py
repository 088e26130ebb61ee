from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from switchboard.llm.cover_tree import CoverTree, Window
from switchboard.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string, row string"


def plain_negatives(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    """The same by comparing all rows with each anchor."""
    whole = [np.floor(np.array(v) * 256).astype(int) for _, v, _ in rows]
    out = []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-int(whole[a] @ whole[i]), rows[i][0], rows[i][2] == label) for i in range(len(rows)) if i != a)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(n, i) for n, i, same in scored if not same and 30 * -score <= 100 * -n <= 90 * -score][:negatives]
            out += [(anchor, positive, rank + 1, i, -score, -n) for rank, (n, i) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(0, 0.1, (400, 6)) + rng.normal(0, 0.2, (5, 6))[rng.integers(0, 5, 400)]).round(2)
    good = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    good += [(20, good[20][1], good[20][2]), (401, good[20][1], 9)]
    odd = [(500, None, 1), (600, [0.1] * 6, None), (700, [float("nan")] * 6, 1), (800, [None] * 6, 1), (900, [], 1), (1000, [0.5, 0.5], 1)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in good + odd], SCHEMA).repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=4).collect()
    want = plain_negatives(good, 20, 3, 4)
    assert want and sorted(tuple(r) for r in got) == want


def test_few_or_no_vectors(spark):
    rows = [(None, [1.0, 0.0], 1, "", ""), (1, [1.0, 0.0], 1, "", ""), (None, [0.5, 0.0], 2, "", ""), (4, [-1.0, 0.0], 2, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 1).collect()] == [(1, None, 1, None, 65536, 32768)]
    assert hard_negatives(table, F.col("vec_id") == 4).collect() == []  # its one positive points the other way
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_tree_skips_what_no_window_reaches():
    rng = np.random.default_rng(1)
    centres = np.eye(8)[rng.integers(0, 8, 4000)] * 1000
    vectors = (centres + rng.normal(0, 20, (4000, 8))).astype(np.int64)
    ids = np.arange(4000)
    tree = CoverTree(vectors, ids, ids, ids % 3)
    read = []
    exact = tree._exact
    tree._exact = lambda at, *rest: read.append(at.stop - at.start) or exact(at, *rest)
    window = Window(300_000, 950_000, 5, False)
    tree.search(vectors[0], 0, 0, [window])
    scores = vectors @ vectors[0]
    fits = [i for i in np.lexsort((ids, -scores)) if i % 3 and 300_000 <= scores[i] <= 950_000][:5]
    assert [i for _, i, _ in window.best] == fits
    assert sum(read) < 1500


def test_products_beyond_64_bits_keep_their_order():
    vectors = np.array([[2**40, 2**40], [-(2**40), 0], [3, 4]])
    tree = CoverTree(vectors, np.arange(3), np.arange(3), np.zeros(3, dtype=int))
    window = Window(-(2**63) + 1, 2**63 - 1, 3, True)
    tree.search(np.array([2**30, 1]), -1, 0, [window])
    assert [i for _, i, _ in window.best] == [0, 2, 1]


def test_queries_read_a_tree_together():
    rng = np.random.default_rng(2)
    vectors, labels, ids = rng.integers(-100, 100, (2000, 32)), rng.integers(0, 3, 2000), np.arange(2000)
    low, high = np.tile([0, 9, 20_000], (300, 1)), np.tile([90_000, 8, 50_000], (300, 1))  # the second window is empty
    tree = CoverTree(vectors, ids, ids, labels)
    read, exact = [], tree._exact
    tree._exact = lambda at, *rest: read.append(at) or exact(at, *rest)
    query, window, place, score = tree.search_all(vectors[:300], ids[:300], labels[:300], low, high, 4, False)
    want = []
    for q in range(300):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)) if labels[i] != labels[q]]
        want += [(q, w, i, scores[i]) for w in range(3) for i in [i for i in order if low[q, w] <= scores[i] <= high[q, w]][:4]]
    assert sorted(zip(query, window, tree.ids[place], score)) == sorted(want)
    assert len(read) < 2 * tree.leaf.sum()  # not once for each query and leaf, which would be 300 times as often
