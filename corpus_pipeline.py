"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns documents again, with
the same columns; the last returns the pieces of the packed sequences.  Between
stages the documents are written as Parquet and read back.

A null or empty text passes through the first stages as it is and leaves the
corpus with the mix, to which it has no words to give.  Extra columns are
carried along whatever they are called, rows may repeat, and an empty table
passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.line_dedup import delete_repeated_blocks
from switchboard.llm.mixing import mix_sources, mixed_texts
from switchboard.llm.packing import pack, token_pieces
from switchboard.llm.similarity_join import similar_documents
from switchboard.llm.tables import documents, stored
from switchboard.llm.tokens import default_tokenizer
from switchboard.llm.toxicity import score_toxicity, train_toxicity

USED = ("doc_id", "text", "source")


def narrowed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all others in one, where no name can clash."""
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*USED, (F.struct(*others) if others else F.lit(True)).alias("others"))


def restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` counted anew."""
    columns = {c: F.col(c) if c in USED else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.coalesce(F.length("text").cast(kind), columns["n_chars"])
    return changed.select(*[column.alias(name) for name, column in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity classifier, trained on the folder's labels, lets pass."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return restored(score_toxicity(narrowed(docs), model).where("toxicity < 0.5"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete from each document the passages that an earlier one has."""
    return restored(delete_repeated_blocks(narrowed(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return restored(similar_documents(narrowed(docs)).where("first"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source the words that its weight asks for; a document taken twice becomes two rows."""
    return restored(mixed_texts(mix_sources(narrowed(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents' tokens, as unsigned 16-bit ids, into sequences of 2048."""
    return pack(token_pieces(docs, default_tokenizer(), narrow=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("similarity_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
