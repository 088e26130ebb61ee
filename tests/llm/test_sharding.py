from __future__ import annotations

from collections import Counter

from switchboard.llm.sharding import shard_documents, write_shards


def test_slots_are_gapless_and_growth_moves_rows_only_to_the_new_shard(odd_documents):
    rows = shard_documents(odd_documents, [1.0] * 5).collect()
    assert len(rows) == odd_documents.count()
    for shard in range(5):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1


def test_weights_set_the_shares(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    counts = Counter(r["shard"] for r in shard_documents(ids, [1.0, 3.0]).select("shard").collect())
    assert 0.73 < counts[1] / 20_000 < 0.77


def test_written_shards_read_back(spark, odd_documents, tmp_path):
    write_shards(shard_documents(odd_documents.select("doc_id", "text"), [1.0] * 3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == odd_documents.count()


def test_empty_table(no_documents):
    assert shard_documents(no_documents).collect() == []
