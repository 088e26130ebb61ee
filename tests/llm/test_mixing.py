from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from switchboard.llm.mixing import mix_sources, mixed_texts, source_targets


def test_targets_share_out_what_exhausted_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2.0).collect()}
    # 1800 words at weights 3, 1, 2: a and b stop at 200, so c gets the other 1400.
    assert got == pytest.approx({"a": 200, "b": 200, "c": 1400, None: 0})


def test_mix_is_exact_and_reruns_agree(odd_documents):
    mixed = mix_sources(odd_documents)
    rows = mixed.collect()
    assert len(rows) == odd_documents.count()
    assert {"lang", "shard", "first"} <= set(mixed.columns)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        assert row["size"] == len(words) and 0 <= row["taken"] <= 2 * row["size"]
    for source in {r["source"] for r in rows}:
        mine = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in mine) == mine[0]["source_size"]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 3
    again = {(r["doc_id"], r["text"], r["taken"]) for r in mix_sources(odd_documents.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["text"], r["taken"]) for r in rows}


def test_texts_of_the_mix_hold_the_words_taken(odd_documents):
    mixed = mix_sources(odd_documents)
    texts = mixed_texts(mixed)
    want = mixed.agg(F.sum("taken")).first()[0]
    assert sum(len((r["text"] or "").split()) for r in texts.collect()) == want
    originals = {r["doc_id"]: set() for r in odd_documents.collect()}
    for r in odd_documents.collect():
        originals[r["doc_id"]].add(r["text"])
    assert all(any((o or "").startswith(r["text"]) for o in originals[r["doc_id"]]) for r in texts.collect())


def test_empty_table(no_documents):
    assert mixed_texts(mix_sources(no_documents)).collect() == []
