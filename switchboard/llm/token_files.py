"""Store a corpus as token ids: one wavelet matrix for each shard of documents.

A token folder is a Parquet table with a row for each shard.  The row holds the
ids of consecutive documents as compressed bit-planes, together with the
documents' ids and ends, so one row answers access, counting and lookup of
tokens without the rest.  Spark writes and commits the files, so the folder can
lie in any store and a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tokens import END_ID, encoder
from switchboard.llm.wavelet import WaveletMatrix

# A shard is closed once it holds this many tokens; a document is never split.
SHARD_TOKENS = 1 << 21
# Texts that go through the tokenizer at once; more of them share more words.
BATCH = 1024

SHARD_SCHEMA = (
    "part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "planes binary, ones binary, zeros array<bigint>"
)


def shard_row(part: int, part_start: int, doc_ids: list, texts_ids: list[bytes], levels: int) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(texts_ids), dtype="<u4")
    matrix = WaveletMatrix.build(ids, levels)
    ends = np.cumsum([len(t) // 4 for t in texts_ids])
    return pd.DataFrame({
        "part": [part], "part_start": [part_start], "n_tokens": [len(ids)], "doc_ids": [doc_ids], "doc_ends": [ends],
        "planes": [matrix.planes.tobytes()], "ones": [matrix.ones.astype("<u4").tobytes()], "zeros": [matrix.zeros]})


def _encode_shards(tokenizer: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_encoder = encoder(tokenizer)
        levels = max(END_ID, text_encoder.size - 1).bit_length()
        part, done = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for rows in batches:
            for at in range(0, len(rows), BATCH):
                some = rows.iloc[at : at + BATCH]
                new = text_encoder.encode(some["text"])
                ids += new
                doc_ids += [None if pd.isna(d) else int(d) for d in some["doc_id"]]
                held += sum(map(len, new)) // 4
                if held >= SHARD_TOKENS:
                    yield shard_row(part, done, doc_ids, ids, levels)
                    done, doc_ids, ids, held = done + held, [], [], 0
        if doc_ids:
            yield shard_row(part, done, doc_ids, ids, levels)

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into a new folder, in ascending order of ``doc_id``.

    Each document ends with END_ID; a null or empty text is that id alone.
    Rows without a ``doc_id`` come first, rows that share one follow each other.
    An empty table gives a folder without shards.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(_encode_shards(tokenizer), SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a token folder, with ``start``, the number of tokens before each.

    A shard knows its start within its part, the rows of one writing task; a
    sum over the parts gives the rest.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def matrix_of(shard: pd.Series) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    return WaveletMatrix.from_bytes(shard["n_tokens"], shard["planes"], shard["ones"], shard["zeros"])


def _decode_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, shard in rows.iterrows():
            raw = matrix_of(shard).decode().astype("<u4").tobytes()
            ends = np.asarray(shard["doc_ends"])
            starts = np.concatenate([[0], ends[:-1]])
            yield pd.DataFrame({
                "doc_id": pd.array(shard["doc_ids"], dtype="Int64"), "start": shard["start"] + starts,
                "n_tokens": ends - starts, "ids": [raw[4 * a : 4 * b] for a, b in zip(starts, ends)]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit)."""
    return read_shards(spark, path).mapInPandas(_decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
