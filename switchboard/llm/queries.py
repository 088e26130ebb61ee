"""The training-data operators over the whole stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.clustering import cluster_vectors
from switchboard.llm.line_dedup import delete_repeated_blocks
from switchboard.llm.mixing import mix_sources
from switchboard.llm.packing import pack, token_pieces
from switchboard.llm.sharding import shard_documents
from switchboard.llm.similarity_join import similar_documents
from switchboard.llm.tables import documents
from switchboard.llm.token_files import read_token_files, write_token_files
from switchboard.llm.tokens import default_tokenizer
from switchboard.llm.toxicity import held_out, score_toxicity, train_toxicity
from switchboard.llm.vector_search import top_products
from switchboard.session import work_path


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24, its place there, and its shard once there are 25."""
    docs = documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each lies there, with a checksum of its ids."""
    path = work_path(spark, "token-files")
    write_token_files(documents(spark, folder), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, folder), default_tokenizer(), with_ids=False).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and the number of different texts that it is linked to."""
    return similar_documents(documents(spark, folder).select("doc_id", "text"), keep_text=False)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return delete_repeated_blocks(documents(spark, folder).select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a classifier trained on the labels that aren't held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 components in one of 40 clusters, after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
