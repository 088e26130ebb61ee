"""Pack documents into training sequences of one length with little padding.

A document longer than a sequence fills whole ones first; what is left, and
every shorter document, is a piece.  Which lengths go together is a
cutting-stock problem over the histogram of piece lengths, which Spark counts
and whose size doesn't depend on the corpus.  The resulting patterns are then
assigned to the documents: pieces are ranked within their length, and a rank
decides the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.cutting_stock import cut_stock
from switchboard.llm.tables import stored
from switchboard.llm.tokens import encoder
from switchboard.operators.ordering import rank_within

SEQUENCE_TOKENS = 2048
# Piece lengths are counted in steps of this many tokens, rounded up.
STEP = 8
BATCH = 256

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary"


def _pieces(tokenizer: str, length: int, with_ids: bool, narrow: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_encoder = encoder(tokenizer)
        if narrow and text_encoder.size > 1 << 16:
            raise ValueError(f"the ids of {tokenizer} don't fit into 16 bits")

        def kept(part: bytes) -> bytes | None:
            if narrow:
                part = np.frombuffer(part, dtype="<u4").astype("<u2").tobytes()
            return part if with_ids else None

        for rows in batches:
            for at in range(0, len(rows), BATCH):
                some = rows.iloc[at : at + BATCH]
                out = [
                    (doc_id, start // 4, len(part) // 4, len(ids) // 4, zlib.crc32(part), kept(part))
                    for doc_id, ids in zip(some["doc_id"].astype("Int64"), text_encoder.encode(some["text"]))
                    for start in range(0, len(ids), 4 * length)
                    for part in [ids[start : start + 4 * length]]
                ]
                frame = pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])
                yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True, narrow: bool = False) -> DataFrame:
    """Every whole text of ``docs`` (``doc_id``, ``text``) as pieces of at most ``length`` tokens, an end token included.

    ``start`` counts the document's tokens before the piece.  ``ids``
    (little-endian unsigned 32-bit, or 16-bit if ``narrow``) can be left out
    where only places matter; ``ids_crc32`` is that of the 32-bit ids.
    A null or empty text is its end token.
    """
    return docs.select("doc_id", "text").mapInPandas(_pieces(tokenizer, length, with_ids, narrow), PIECE_SCHEMA)


def sequence_plan(spark: SparkSession, histogram: np.ndarray, capacity: int) -> DataFrame:
    """Which ranks of each length bin go to which sequences.

    A pattern with ``take`` pieces of a bin, used by ``times`` sequences from
    ``first_sequence`` on, takes ``take * times`` ranks from ``first_rank`` on.
    At most a few rows for each pattern, and no more patterns than bins plus
    the rounding's rest.
    """
    rows, next_rank, sequence = [], np.ones(capacity + 1, dtype=np.int64), 0
    for pattern, times in [*cut_stock(np.append(histogram[:capacity], 0), capacity)]:
        for size in np.flatnonzero(pattern):
            ranks = int(pattern[size]) * times
            rows.append((int(size), int(next_rank[size]), int(next_rank[size]) + ranks, sequence, times))
            next_rank[size] += ranks
        sequence += times
    if full := int(histogram[capacity]):
        rows.append((capacity, 1, full + 1, sequence, full))
    return spark.createDataFrame(rows, "size int, first_rank bigint, end_rank bigint, first_sequence bigint, times bigint")


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens (column ``length``).

    Offsets in a sequence have no gaps; all padding is at its end.  Columns of
    those two names are replaced, all others kept.  Pieces may repeat and tie
    in any column; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col("length").cast("bigint").alias("tokens"), F.monotonically_increasing_id().alias("uid")), "pieces", "zstd")
    sized = pieces.select("uid", "tokens", F.ceil(F.col("tokens") / step).cast("int").alias("size"))
    capacity = length // step
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in sized.groupBy("size").count().collect():  # at most ``capacity`` rows
        histogram[row["size"]] = row["count"]
    plan = sequence_plan(spark, histogram, capacity)
    ranked = rank_within(sized, "size", [F.xxhash64("uid")], "rank")
    place = F.col("first_sequence") + (F.col("rank") - F.col("first_rank")) % F.col("times")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("tokens"), "uid")
    placed = (
        ranked.join(F.broadcast(plan), "size").where("rank >= first_rank and rank < end_rank")
        .select("uid", "tokens", place.alias("sequence_id"))
        .select("uid", "sequence_id", (F.sum("tokens").over(in_sequence) - F.col("tokens")).alias("offset"))
    )
    return pieces.join(placed, "uid").select("piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, without padding, from packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))
