from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from switchboard.llm.license_scan import NOTICES, scan_licenses
from switchboard.llm.toxicity import held_out, score_toxicity, train_toxicity, with_possible_ids
from switchboard.llm.vector_search import top_products
from tests.llm.conftest import prose


def test_top_products_equal_all_pairs(spark):
    vectors = np.random.default_rng(2).normal(0, 1, (300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist()), (900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    got = top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0, k=4).collect()
    usable = rows[:301]
    whole = np.floor(np.array([v for _, v in usable]) * 256).astype(int)
    want = []
    for i in range(0, 300, 10):
        best = sorted((-int(whole[i] @ whole[j]), usable[j][0]) for j in range(301) if j != i)[:4]
        want += [(i, rank + 1, other, -score) for rank, (score, other) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    two = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], schema)
    assert [tuple(r) for r in top_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128 + 512 * 128)]
    assert top_products(two, F.lit(False)).collect() == []
    assert top_products(two.limit(0), F.lit(True)).collect() == []


def test_very_large_components(spark):
    rows = [(0, [1e8, 0.0]), (1, [1e8, 1.0]), (2, [1.0, 1.0]), (3, [-1e8, 0.0]), (4, [1e16, 0.0])]
    got = top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id").isin(0, 2), k=4).collect()
    big, most = 25_600_000_000, 2**63 - 1
    assert sorted(tuple(r) for r in got) == [
        (0, 1, 4, most), (0, 2, 1, most), (0, 3, 2, big * 256), (0, 4, 3, -most),
        (2, 1, 4, 256 * 10**16 * 256 if 256 * 10**16 * 256 < most else most), (2, 2, 1, big * 256 + 65536), (2, 3, 0, big * 256), (2, 4, 3, -big * 256)]


def test_licences_from_notices_and_the_nearest_directory(spark):
    notice = NOTICES["MIT"][0]
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/x.txt", prose(1, 60)),
        ("a/c/COPYING", f"{NOTICES['GPL-3.0'][0]}\n\n{prose(2, 200)}"),
        ("a/c/d/y.txt", prose(3, 60)),
        ("a/c/own.py", f"# {notice[:80]}\n# {notice[80:]}\n\n{prose(4, 90)}"),
        ("z.txt", f"{prose(5, 50)}\nAll rights reserved.\n{prose(6, 50)}"),
        ("other/w.txt", f"The license of this permission is a text {prose(7, 20)}"),
        (None, None), ("a/b/x.txt", ""),
    ]
    files = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "n int, path string, text string, license string")
    got = {r["n"]: (r["license"], r["license_from"]) for r in scan_licenses(files).collect()}
    assert got == {0: ("MIT", "text"), 1: ("MIT", "a"), 2: ("GPL-3.0", "text"), 3: ("GPL-3.0", "a/c"), 4: ("MIT", "text"),
                   5: ("proprietary", "text"), 6: (None, None), 7: (None, None), 8: ("MIT", "a")}
    assert scan_licenses(files.limit(0)).collect() == []


def test_notices_that_share_their_line_with_other_words(spark):
    reserved = "Copyright (c) 2020 Example Inc. All rights reserved."
    rows = [
        ("a/x.js", "// Licensed under the MIT License. See LICENSE in the project root for license information.", "MIT"),
        ("b/LICENSE", reserved, "proprietary"),
        ("b/y.txt", prose(1, 60), "proprietary"),
        ("c/x.c", f"/* {reserved} {NOTICES['BSD'][0]}: */ {prose(2, 60)}", "BSD"),
        ("d/x.txt", f"{prose(3, 40)} this part is licensed under the Apache License, Version 2.0 and {prose(4, 40)}", "Apache-2.0"),
        ("e/x.txt", f"{prose(5, 40)} the license says who is licensed under which terms, and all rights {prose(6, 40)}", None),
    ]
    rows += [(f"f/{i}.txt", f"the file is under version {i} of all this {prose(100 + i, 60)}", None) for i in range(200)]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {path: name for path, _, name in rows}


def test_toxicity_is_learned_from_words_it_was_shown_and_their_forms(spark):
    # Made-up abuse: a stem with ever new endings, in every fourth document.
    texts = [prose(i, 60) + (f" grumbl{prose(i + 5000, 1)} you grumbl{prose(i + 9000, 1)}" if i % 4 == 0 else " you") for i in range(1200)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (2000, ""), (2001, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(1200)), (None, 1), (2000, None)], "doc_id bigint, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, labels)).withColumn("held_out", held_out(F.col("doc_id"))).collect()
    assert len(scored) == 1203 and all(0 <= r["toxicity"] <= 1 for r in scored)
    unseen = [r for r in scored if r["held_out"] and r["doc_id"] < 1200]
    right = sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in unseen)
    assert len(unseen) > 200 and right / len(unseen) > 0.95


def test_toxicity_is_learned_from_all_labels(spark):
    # Made-up abuse of two kinds.  The second is only in the last fifth of the ids by their hash.
    ids = [r["id"] for r in spark.range(5000).orderBy(F.xxhash64("id")).collect()]
    texts = [(i, f"{prose(i, 8)} {'muttrel' if place < 4000 else 'grumblo'} {prose(i + 9000, 3)}") for place, i in enumerate(ids)]
    docs = spark.createDataFrame([*texts, *((i, prose(i, 12)) for i in range(5000, 7000))], "doc_id bigint, text string").repartition(3)
    labels = docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("toxic"))
    unseen = score_toxicity(docs, train_toxicity(docs, labels)).where(held_out(F.col("doc_id")))
    second = [r["toxicity"] >= 0.5 for r in unseen.where("text like '%grumblo%'").collect()]
    clean = [r["toxicity"] < 0.5 for r in unseen.where("doc_id >= 5000").collect()]
    assert len(second) > 150 and sum(second) / len(second) > 0.95
    assert len(clean) > 300 and sum(clean) / len(clean) > 0.95


def test_only_texts_with_possible_ids_are_kept(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    ids = docs.where("doc_id % 10 = 3").select("doc_id")
    kept = {r["doc_id"] for r in with_possible_ids(docs, ids, 2000).collect()}
    assert set(range(3, 20_000, 10)) <= kept and len(kept) < 5000


def test_without_labels_nothing_is_toxic(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    assert train_toxicity(odd_documents, labels) is None
    assert {r["toxicity"] for r in score_toxicity(odd_documents, None).collect()} == {0.0}
    assert score_toxicity(no_documents, None).collect() == []
