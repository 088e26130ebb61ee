"""Delete passages from documents that an earlier document already has.

A passage is a run of words, wherever it starts and ends, whatever repeats in
it and in whatever order the earlier document has it.  Every window of
BLOCK_WORDS words that an earlier document holds too is found, and windows that
follow each other make up a passage; those of over PASSAGE_WORDS words go, and
shorter ones that are whole lines.

Few windows have to be compared one by one.  The lowest hash among a window's
short word runs is its key, which equal windows share, and neighbours with one
key form a stretch.  Inside a shared passage whole stretches are equal.  Only
where a key has different stretches, as at the ends of passages, are the
windows themselves compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.shingles import spread, word_hashes
from switchboard.llm.tables import discard, stored

# Words of a window; shorter documents stay, even as copies.
BLOCK_WORDS = 40
# Longer passages are deleted, and so are shorter ones that are whole lines or a whole document.
PASSAGE_WORDS = 50
# Words of the runs that give a window its key.
KEY_WORDS = 12
LAST_ID = 2**63 - 1
WORD = re.compile(r"[^\t-\r ]+")
# What a line can end with, besides a line break after it.
LINE_ENDS = (".", "!", "?")

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of a text's words, each from two sums."""

    def __init__(self, text: str | None):
        words = word_hashes(text, fold_case=False)
        self.words = len(words)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * _powers(_BASE, len(words)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(words))

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return spread((self.sums[end] - self.sums[first]) * self.shift[first])

    def all_of(self, width: int) -> np.ndarray:
        first = np.arange(self.words - width + 1)
        return self.of(first, first + width)


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def stretches(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, key and content hash of each stretch of a text."""
    runs = RunHashes(text)
    if runs.words < window:
        return (np.zeros(0, dtype=np.int64),) * 4
    width = min(KEY_WORDS, window)
    keys = lowest_in_windows(runs.all_of(width), window - width + 1)
    at = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    end = np.append(at[1:], len(keys))
    return at, end - at, keys[at].view(np.int64), runs.of(at, end + window - 1).view(np.int64)


def text_stretches(docs: DataFrame, window: int) -> DataFrame:
    """The stretches of all texts."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [stretches(text, window) for text in rows["text"]]
            if found:
                times = [len(f[0]) for f in found]
                at, count, key, content = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), times), "version": np.repeat(rows["version"].to_numpy(), times),
                                    "at": at, "count": count, "key": key, "content": content})

    return docs.select("id", "version", "text").mapInPandas(find, "id bigint, version int, at int, count int, key bigint, content bigint")


def text_windows(docs: DataFrame, window: int) -> DataFrame:
    """The single windows of the stretches that the column ``m`` names."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc, version, text, named in zip(rows["id"], rows["version"], rows["text"], rows["m"]):
                at = np.concatenate([np.arange(m["at"], m["at"] + m["count"]) for m in named])
                yield pd.DataFrame({"id": doc, "version": version, "at": at, "content": RunHashes(text).of(at, at + window).view(np.int64)})

    return docs.select("id", "version", "text", "m").mapInPandas(find, "id bigint, version int, at int, content bigint")


def with_earliest(rows: DataFrame, name: str) -> DataFrame:
    """Add to ``rows`` (stored) whether an earlier document has the same content, as ``later``.

    Both sides of the join are stored: Spark can then split the rows of a very
    frequent content over tasks.
    """
    document = F.struct("id", "version")
    # Contents of one document only have no later holder.
    earliest = stored(rows.groupBy("content").agg(F.min(document).alias("earliest"), F.max(document).alias("latest"))
                      .where("earliest < latest").drop("latest"), name)
    return rows.join(earliest, "content", "left").withColumn("later", F.coalesce(F.col("earliest") < document, F.lit(False))).drop("earliest")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """For each later document, as ``m``, the windows that an earlier one has: the first and how many follow each other.

    A document is known by ``id`` and ``version``, a hash of its text that
    tells rows with one id apart.
    """
    every = stored(text_stretches(docs, window), "stretches")
    keys = stored(every.groupBy("key").agg(F.count(F.lit(1)).alias("times"), (F.min("content") < F.max("content")).alias("differ"))
                  .where("times > 1").drop("times"), "repeated-keys")
    repeated = stored(every.join(keys, "key").drop("key"), "shared-stretches")
    discard(every, keys)
    shared = stored(with_earliest(repeated, "earliest-stretches"), "placed-stretches")
    discard(repeated)
    listed = F.collect_set(F.struct("at", "count")).alias("m")
    # A stretch that an earlier document has whole needs no closer look.
    unsure = shared.where("differ and not later").groupBy("id", "version").agg(listed)
    single = stored(text_windows(docs.join(unsure, ["id", "version"]), window), "windows")
    found = with_earliest(single, "earliest-windows").where("later").select("id", "version", "at", F.lit(1).alias("count"))
    return shared.where("later").select("id", "version", "at", "count").unionByName(found).groupBy("id", "version").agg(listed)


def passages(at: np.ndarray, count: np.ndarray, words: int, window: int) -> list[tuple[int, int]]:
    """First word and end of every run of repeated windows in a text of so many words, in order."""
    change = np.zeros(words - window + 2, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + count, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    return list(zip(edges[::2].tolist(), (edges[1::2] + window - 1).tolist()))


def without_passages(text: str, named: np.ndarray, window: int) -> tuple[str, int]:
    """The text without its repeated passages and the blanks after them, and how many words went."""
    found = list(WORD.finditer(text))

    def line_ends_before(word: int) -> bool:
        return word in (0, len(found)) or text[found[word - 1].end() - 1] in LINE_ENDS or "\n" in text[found[word - 1].end() : found[word].start()]

    at, count = (np.array([m[c] for m in named]) for c in ("at", "count"))
    kept, done, gone, deleted = [], 0, 0, 0
    for first, end in passages(at, count, len(found), window):
        if end - first > PASSAGE_WORDS or line_ends_before(first) and line_ends_before(end):
            first = max(first, gone)  # passages can overlap
            kept.append(text[done : found[first].start() if first else 0])
            done, gone = found[end].start() if end < len(found) else len(text), end
            deleted += end - first
    return "".join([*kept, text[done:]]), deleted


def delete_repeated_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Replace ``text`` by what no earlier document has, and add ``deleted_words``.

    Documents are ordered by ``doc_id``, those without one last.  ``docs`` needs
    ``doc_id`` and ``text``; a column ``deleted_words`` is replaced, all others
    are kept.  Null and empty texts stay as they are.  A document of at least
    ``block_words`` words that an earlier one holds whole is left with an empty
    text; rows that repeat both id and text count as one document and stay alike.
    """
    def cut(texts: pd.Series, named: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if m is None else without_passages(t, m, block_words) for t, m in zip(texts, named)],
                            columns=["text", "words"])

    keyed = docs.drop("deleted_words").select(
        F.struct("*").alias("doc"), "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.hash("text").alias("version"))
    found, text = F.col("m").isNotNull(), F.col("doc")["text"]
    # Only texts with something to delete go through Python.
    rest = F.pandas_udf(cut, "text string, words bigint")(F.when(found, text), F.col("m"))
    marked = keyed.drop("text").join(repeated_windows(keyed, block_words), ["id", "version"], "left")
    return marked.select("doc", "m", rest.alias("rest")).select(
        F.col("doc").withField("text", F.when(found, F.col("rest.text")).otherwise(text)).alias("doc"),
        F.col("rest.words").alias("deleted_words"),
    ).select("doc.*", "deleted_words")
