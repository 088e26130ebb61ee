"""Deal records to weighted shards by rendezvous hashing.

Each record scores every shard with a hash of its key and the shard's number
and goes to the highest score.  A shard's scores don't depend on how many
others there are, so a new shard only takes the records that it now wins, and
no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.ordering import rank_within

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number (from 0) of the shard that wins ``key``; a shard of weight 2 wins twice as many keys as one of 1.

    With u uniform in (0, 1), -weight / ln(u) is highest for a shard with a
    probability in proportion to its weight.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def score(s: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11)  # 53 bits: exact as a double
        return F.struct((-s["weight"] / F.log((bits + F.lit(0.5)) / F.lit(2.0**53))).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard, gapless from 0) and ``grown_shard``.

    ``grown_shard`` is the shard after one more, of ``new_weight``, joins.
    ``docs`` needs ``doc_id``; columns of those three names are replaced.

    The shard depends on ``doc_id`` and the weights alone: rows that share an
    id, or have none, share a shard.  Slots follow a hash of the id, so that a
    shard is also shuffled; an empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    placed = docs.select(
        F.struct("*").alias("doc"), "doc_id",
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"))
    ranked = rank_within(placed, "shard", [F.xxhash64("doc_id"), F.col("doc_id")], "slot")
    return ranked.select("doc.*", "shard", (F.col("slot") - 1).cast("bigint").alias("slot"), "grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder for each shard (``shard=0``, ...) below ``path``, which must be new."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
