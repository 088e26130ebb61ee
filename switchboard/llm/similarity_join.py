"""Find all documents whose word shingles overlap by a given Jaccard similarity.

Candidates come from chosen paths.  In each run, a document's set of shingles
starts at the root of a random tree and follows those of its own shingles that
the node's hash picks, about one and a quarter for each node.  Sets that share
most shingles are picked the same ones and reach the same leaf with a known
probability; the runs repeat until a pair at the threshold is missed no more
often than the target recall allows.

A leaf holds few sets.  All of them are compared by short sketches, and those
that may be similar are joined to candidate clusters.  Within a cluster every
pair is then compared exactly.  Equal sets are one throughout, and a large
cluster is compared in blocks, each of which returns a row for each set and
not for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.components import connected_components
from switchboard.llm.shingles import shingle_set
from switchboard.llm.tables import stored

SIMILARITY = 0.8
RECALL = 0.9995
# Levels of the tree at whose end sets are compared.
DEPTH = 2
SKETCH = 32
# Sketches of two sets at the threshold agree in fewer places than this once in 10,000 times.
SKETCH_SHARE = 0.5
# Most sets whose sketches are compared at once; a larger leaf is compared half by half.
BUCKET = 2048
# About the most sets of a leaf in one task; of a larger leaf, every two halves of this size meet in a task of their own.
LEAF = 8192
BLOCK = 512

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(1, 2**63, size=1024, dtype=np.uint64) | np.uint64(1)


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Runs until a pair at the threshold shares a leaf with probability ``recall``.

    Of such a pair's shared shingles, a node picks one on average (a Poisson
    number), so the chance to arrive a level deeper follows from the last.
    """
    arrives = 1.0
    for _ in range(depth):
        arrives = 1 - math.exp(-arrives)
    return math.ceil(math.log(1 - recall) / math.log(1 - arrives))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def leaves(shingles: np.ndarray, runs: int, similarity: float = SIMILARITY, depth: int = DEPTH) -> np.ndarray:
    """The leaves that a set reaches in all runs."""
    nodes = _SEEDS[:runs]
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * max(1, len(shingles))))))
    for _ in range(depth):
        at, pick = np.nonzero(_mix(nodes[:, None] ^ shingles) < limit)
        nodes = _mix(nodes[at] * _ODD + shingles[pick])
    return nodes


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The lowest byte of the lowest hash under each of SKETCH hash functions."""
    hashes = shingles * _SEEDS[-SKETCH:, None]
    return ((hashes ^ (hashes >> np.uint64(32))).min(axis=1) & np.uint64(255)).astype(np.uint8)


SET_SCHEMA = "set_id bigint, leaves array<bigint>, sketch binary, shingles binary"


def text_sets(texts: pd.Series, runs: int, similarity: float) -> pd.DataFrame:
    """Shingle set of each text with its leaves and sketch; equal sets have equal ids.

    Shingles are kept as their upper 32 bits.  A text without words has an
    empty set, which no leaf takes in.
    """
    out = []
    for text in texts:
        shingles = shingle_set(text)
        short = np.unique((shingles >> np.uint64(32)).astype("<u4")).tobytes()
        set_id = int(np.uint64(xxhash.xxh3_64_intdigest(short)).astype(np.int64))
        reached = leaves(shingles, runs, similarity).view(np.int64) if len(shingles) else []
        out.append((set_id, reached, sketch(shingles).tobytes() if len(shingles) else b"", short))
    return pd.DataFrame(out, columns=["set_id", "leaves", "sketch", "shingles"])


def _labels(alike: np.ndarray) -> np.ndarray:
    """The lowest member of each one's component in a symmetric matrix of links."""
    labels = np.arange(len(alike))
    while True:
        lower = np.where(alike, labels, len(alike)).min(axis=1, initial=len(alike))
        lower = np.minimum(labels, lower)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _bucket_links(sketches: np.ndarray) -> np.ndarray:
    """Labels of the sets of one leaf that may be similar, from all pairs of their sketches."""
    alike = np.empty((len(sketches), len(sketches)), dtype=bool)
    for at in range(0, len(sketches), 64):
        alike[at : at + 64] = (sketches[at : at + 64, None] == sketches).sum(axis=2) >= SKETCH_SHARE * SKETCH
    return _labels(alike)


def _whole_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches sorted by leaf anew so that none ends within a leaf."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = int(np.searchsorted(rows["leaf"], rows["leaf"].iloc[-1])) if len(rows) else 0
        if last:
            yield rows.iloc[:last]
        held = rows.iloc[last:]
    if held is not None:
        yield held


def _compare_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``a``, ``b`` that join the sets of each leaf that may be similar."""
    for rows in _whole_leaves(batches):
        leaf, ids = rows["leaf"].to_numpy(), rows["set_id"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(-1, SKETCH)
        ends = np.append(np.flatnonzero(leaf[1:] != leaf[:-1]) + 1, len(leaf))
        starts = np.concatenate([[0], ends[:-1]])
        a, b = [], []
        for first, end in zip(starts, ends):
            places = np.arange(first, end)
            halves = [places[at : at + BUCKET // 2] for at in range(0, len(places), BUCKET // 2)]
            for both in [places] if len(places) <= BUCKET else map(np.concatenate, combinations(halves, 2)):
                labels = _bucket_links(sketches[both])
                linked = labels != np.arange(len(both))
                a.append(ids[both[linked]])
                b.append(ids[both[labels[linked]]])
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every set on the left with every one on the right."""
    both = [*left, *right]
    row = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, column, count = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    # Shingles that only one set has can't be common.
    several = count > 1
    place = np.cumsum(several) - 1
    row, column = row[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(several.sum()), 8192):
        some = slice(*np.searchsorted(column, [first, first + 8192]))
        has = np.zeros((len(both), 8192), dtype=np.float32)
        has[row[some], column[some] - first] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def _compare_blocks(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare two blocks of a cluster, or one with itself; a row for each set: its links there and a set of its component."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows["one"].iloc[0], rows["other"].iloc[0]
        in_one, in_other = (np.flatnonzero(rows["block"] == b) for b in (one, other))
        sets = [np.frombuffer(s, dtype="<u4") for s in rows["shingles"]]
        size = np.array([len(s) for s in sets], dtype=np.float32)
        alike = np.eye(len(sets), dtype=bool)
        if len(in_one) and len(in_other):
            shared = _shared([sets[i] for i in in_one], [sets[i] for i in in_other])
            found = shared >= similarity * (size[in_one][:, None] + size[in_other] - shared) - 1e-3
            alike[np.ix_(in_one, in_other)] |= found
            alike[np.ix_(in_other, in_one)] |= found.T
        ids = rows["set_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[_labels(alike)], "links": alike.sum(axis=1) - 1})

    return compare


def candidate_clusters(distinct: DataFrame) -> DataFrame:
    """``set_id`` and ``cluster`` of all sets that may be similar to another.

    A leaf with very many sets becomes several, so that any two of its sets
    still share one and no task holds them all.
    """
    at_leaves = distinct.select("set_id", "sketch", F.explode("leaves").alias("leaf"))
    sizes = at_leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) * 2 / LEAF).cast("int").alias("halves"))
    half = F.pmod(F.xxhash64("set_id"), "halves").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("halves") - 1), lambda h: h != half)
    spread = F.transform(others, lambda h: F.xxhash64("leaf", F.least(half, h), F.greatest(half, h)))
    large = F.broadcast(sizes.where("halves > 2"))  # at most one row for each LEAF of the others
    at_leaves = at_leaves.join(large, "leaf", "left").select(
        "set_id", "sketch", F.explode(F.coalesce(spread, F.array("leaf"))).alias("leaf"))
    links = at_leaves.repartition("leaf").sortWithinPartitions("leaf").mapInPandas(_compare_leaves, "a bigint, b bigint")
    found = connected_components(links)
    return found.select(F.col("node").alias("set_id"), F.col("root").alias("cluster")).unionByName(
        found.select(F.col("root").alias("set_id"), F.col("root").alias("cluster")).distinct())


def exact_links(sets: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Compare every pair within the clusters; ``members`` names the row of ``sets`` that holds each set."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .join(sets.select("row", "shingles").hint("merge"), "row")  # neither side has a size bound
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "set_id", "shingles")
    )
    return dealt.groupBy("cluster", "one", "other").applyInPandas(_compare_blocks(similarity), "a bigint, b bigint, links bigint")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, keep_text: bool = True) -> DataFrame:
    """Add ``class_id``, ``links``, ``copies`` and ``first`` to every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``.  Documents that are linked directly or
    through others, or have equal sets, share a ``class_id``, the lowest
    ``doc_id`` among them.  ``links`` counts the different sets that a document
    is linked to and ``copies`` the documents with its own set.  ``first`` marks
    one document of each class, that with the lowest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; columns of those four names are
    replaced and others kept, the text only with ``keep_text``.  Null texts and
    texts without words are copies of each other; rows without ``doc_id``
    come last in their class.  An empty table gives an empty one.
    """
    docs = docs.drop("class_id", "links", "copies", "first")
    runs = runs_for(recall)
    make_sets = F.pandas_udf(lambda texts: text_sets(texts, runs, similarity), SET_SCHEMA)
    kept = [c for c in docs.columns if keep_text or c != "text"]
    sets = stored(docs.select(
        F.struct(*kept).alias("doc"), "doc_id", F.monotonically_increasing_id().alias("row"), make_sets("text").alias("set"),
    ).select("doc", "doc_id", "row", "set.*"), "shingle-sets", "zstd")
    distinct = stored(sets.groupBy("set_id").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.first("leaves").alias("leaves"),
        F.first("sketch").alias("sketch")), "distinct-sets")
    members = stored(candidate_clusters(distinct).join(distinct.select("set_id", "row"), "set_id"), "clusters")
    links = stored(exact_links(sets, members, similarity), "similar-sets")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    classes = (
        distinct.select("set_id", "copies").join(counts, "set_id", "left").join(roots, "set_id", "left")
        .select("set_id", "copies", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), F.coalesce("root", "set_id").alias("class"))
    )
    placed = stored(sets.select("row", "doc_id", "set_id").join(classes, "set_id"), "classes")
    firsts = placed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("lowest"))
    labelled = placed.join(firsts, "class").select(
        "row", F.col("lowest.doc_id").alias("class_id"), "links", "copies", (F.col("row") == F.col("lowest.row")).alias("first"))
    return sets.select("doc", "row").join(labelled, "row").select("doc.*", "class_id", "links", "copies", "first")
