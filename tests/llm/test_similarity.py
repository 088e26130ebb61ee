from __future__ import annotations

import random

import numpy as np
import pandas as pd

from switchboard.llm import similarity_join
from switchboard.llm.components import connected_components
from switchboard.llm.fingerprints import containment, merge, merge_fingerprints, resemblance, shingle_count, sketch
from switchboard.llm.shingles import shingle_set
from switchboard.llm.similarity_join import similar_documents
from tests.llm.conftest import prose


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    return len(np.intersect1d(a, b)) / max(1, len(np.union1d(a, b)))


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_components_of_paths_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 200), (200, 201), (300, 300)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200}


def test_classes_and_links_equal_all_pairs(spark):
    texts = [edited(prose(s, 300), changes, 31 * s + changes) for s in range(12) for changes in (0, 2, 5, 6, 7, 8, 12, 40)]
    texts += [texts[0], texts[1], "one", "one", "two words"]
    sets = [shingle_set(t) for t in texts]
    alike = np.array([[jaccard(a, b) >= 0.8 for b in sets] for a in sets])
    lowest = np.arange(len(texts))
    for _ in texts:
        lowest = np.where(alike, lowest, len(texts)).min(axis=1)
    kinds = [s.tobytes() for s in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    for row in similar_documents(docs).collect():
        i = row["doc_id"]
        assert row["class_id"] == lowest[i] and row["first"] == (lowest[i] == i)
        assert row["copies"] == kinds.count(kinds[i])
        assert row["links"] == len({kinds[j] for j in np.flatnonzero(alike[i])} - {kinds[i]})


def test_odd_rows_of_the_join(odd_documents, no_documents):
    rows = similar_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["class_id"] for r in rows if not (r["text"] or "").strip()} == {100}
    assert {r["class_id"] for r in rows if r["doc_id"] in (3, 103, 104)} == {3}
    assert sum(r["first"] for r in rows if r["doc_id"] == 5) == 1
    assert len({r["class_id"] for r in rows}) == sum(r["first"] for r in rows)
    assert similar_documents(no_documents).collect() == []


def test_fingerprints_estimate_likeness_and_merge():
    a, b = prose(1, 2000), prose(2, 2000)
    mixed = a[: len(a) // 2] + b[: len(b) // 2]
    assert abs(resemblance(sketch(a), sketch(mixed)) - jaccard(shingle_set(a), shingle_set(mixed))) < 0.15
    assert abs(containment(sketch(mixed), sketch(a + " " + b)) - 1) < 0.15
    assert abs(shingle_count(sketch(a)) / 1996 - 1) < 0.3
    assert merge([sketch(a), None, sketch(b)]) == merge([sketch(b), sketch(a)])
    short = "one two three four five six"
    assert shingle_count(sketch(short)) == 2 and resemblance(sketch(short), sketch(short + " seven")) == 2 / 3
    assert sketch(None) == sketch("") == "" and resemblance("", "") == 1 and resemblance("", sketch(a)) == 0
    assert containment("", sketch(a)) == 1 and shingle_count("") == 0


def test_fingerprints_merge_across_partitions(spark):
    rows = [("x" if i % 2 else None, sketch(prose(i, 100))) for i in range(20)]
    df = spark.createDataFrame(rows, "source string, fingerprint string").repartition(4)
    got = {r["source"]: r["fingerprint"] for r in merge_fingerprints(df, "source").collect()}
    assert got == {s: merge([f for of, f in rows if of == s]) for s in ("x", None)}
    assert merge_fingerprints(df.limit(0), "source").collect() == []


def test_sets_meet_in_a_leaf_of_any_size():
    # 3000 pairs with a similarity of 0.82, all in one leaf.
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**63, (3000, 180), dtype=np.uint64)
    sets = [np.append(c, rng.integers(0, 2**63, 20, dtype=np.uint64)) for c in common for _ in range(2)]
    order = rng.permutation(len(sets))
    rows = pd.DataFrame({"leaf": 1, "set_id": order, "sketch": [similarity_join.sketch(sets[i]).tobytes() for i in order]})
    links = pd.concat(similarity_join._compare_leaves(iter([rows.iloc[:2500], rows.iloc[2500:]])))
    labels = np.arange(len(sets))
    for _ in range(20):
        for a, b in ((links["a"], links["b"]), (links["b"], links["a"])):
            np.minimum.at(labels, a.to_numpy(), labels[b.to_numpy()])
    met = np.mean(labels[::2] == labels[1::2])
    assert met > 0.97 and len(np.unique(labels)) > 2900


def alike_by_turns(pairs: int) -> pd.DataFrame:
    """Sketches (made up) of one leaf, in which sets ``i`` and ``i + pairs`` agree in every other place only."""
    rng = np.random.default_rng(6)
    one = rng.integers(0, 256, (pairs, similarity_join.SKETCH), dtype=np.uint8)
    other = one.copy()
    other[:, 1::2] += 1
    return pd.DataFrame({"leaf": 1, "set_id": np.arange(2 * pairs), "sketch": [s.tobytes() for s in np.concatenate([one, other])]})


def test_all_sets_of_a_large_leaf_are_compared():
    links = pd.concat(similarity_join._compare_leaves(iter([alike_by_turns(1500)])))
    assert {(min(a, b), max(a, b)) for a, b in zip(links["a"], links["b"])} == {(i, i + 1500) for i in range(1500)}


def test_a_very_large_leaf_is_spread_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "LEAF", 64)
    rows = [(int(r.set_id), [int(r.leaf)], bytearray(r.sketch)) for r in alike_by_turns(150).itertuples()]
    clusters = similarity_join.candidate_clusters(spark.createDataFrame(rows, "set_id bigint, leaves array<bigint>, sketch binary"))
    assert {(r["set_id"], r["cluster"]) for r in clusters.collect()} == {(i, i % 150) for i in range(300)}
