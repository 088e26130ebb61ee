"""Mine hard negatives: vectors of another label that score close to an anchor's positives.

Vectors are dealt to blocks, each of which becomes a cover tree.  A block of
anchors searches all trees of its labels for positives, then all trees for the
vectors whose scores lie in the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.cover_tree import MOST, CoverTree
from switchboard.llm.tables import stored
from switchboard.llm.vector_search import usable, whole_components

# Vectors of a tree, and anchors that search it in one task.
TREE = 4096
ANCHORS = 256
# Labels are dealt to so many groups; positives lie in the anchor's own group.
LABEL_GROUPS = 64
LAST_ID = 2**63 - 1

FOUND = "anchor_row bigint, part int, row bigint, vec_id bigint, score bigint"


def _searched(k: int, same: bool):
    """Search each pair's tree for the best of its anchors' windows, among vectors of the anchor's label or of others."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tree = None, None
        for pairs in batches:
            for pair in pairs.itertuples():
                size, n = len(pair.vector) // len(pair.row), len(pair.anchor_row)
                if len(pair.anchor_vector) != size * n:
                    continue
                if held != pair.row[0]:  # a tree's pairs follow each other
                    held, tree = pair.row[0], CoverTree(pair.vector.reshape(-1, size), pair.vec_id, pair.row, pair.label)
                anchor, part, place, score = tree.search_all(
                    pair.anchor_vector.reshape(n, size), pair.anchor_row, pair.anchor_label,
                    pair.anchor_low.reshape(n, -1), pair.anchor_high.reshape(n, -1), k, same)
                yield pd.DataFrame({
                    "anchor_row": pair.anchor_row[anchor], "part": part, "row": tree.rows[place], "vec_id": tree.ids[place], "score": score})

    return search


def _dealt(rows: DataFrame, keys: list[str], most: int, prefix: str, *columns: str) -> DataFrame:
    """``rows`` as blocks of about ``most`` rows that share ``keys``, whatever their number: an array for each column, lists end to end."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    lists = {name for name, kind in rows.dtypes if kind.startswith("array")}
    block = (
        rows.join(F.broadcast(sizes), keys)  # a row for each label group and vector length
        .groupBy(*keys, F.pmod(F.xxhash64("row"), "parts").alias("part"))
        .agg(F.collect_list(F.struct(*columns)).alias("block"))
    )
    return block.select(*keys, *(
        (F.flatten(F.col("block")[c]) if c in lists else F.col("block")[c]).alias(prefix + c) for c in columns))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` of the rows that trees gave for each of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its first ``positives`` vectors of the same label, the first ``negatives`` of other labels
    that score from ``least`` to ``most`` percent of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; all
    but the anchor's own row take part.  Scores are inner products of whole
    numbers, floor(``scale`` * x), so they are exact; higher ones come first,
    ties by lower ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null label or vector, or with a null or non-finite component,
    take no part; nor do empty vectors.  Vectors are compared with those of
    their own length only.  Rows that repeat count each for itself.  A positive
    with a negative score has an empty window.  Anchors without positives, and
    positives without negatives, give no rows; nor does an empty table.
    """
    size = F.size("embedding")
    table = stored(vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & (size > 0)).select(
        F.coalesce("vec_id", F.lit(LAST_ID)).alias("vec_id"), F.col("label").cast("bigint").alias("label"), size.alias("size"),
        whole_components(F.col("embedding"), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.pmod(F.xxhash64(F.col("label").cast("bigint")), F.lit(LABEL_GROUPS)).alias("labels"),
        F.monotonically_increasing_id().alias("row")), "labelled-vectors")
    anchors = table.where("is_anchor")
    tree, anchor = ["vector", "vec_id", "row", "label"], ["vector", "row", "label", "low", "high"]
    trees = stored(_dealt(table, ["size", "labels"], TREE, "", *tree), "vector-blocks")

    everything = anchors.withColumn("low", F.array(F.lit(-MOST))).withColumn("high", F.array(F.lit(MOST)))
    own = trees.join(_dealt(everything, ["size", "labels"], ANCHORS, "anchor_", *anchor), ["size", "labels"]).drop("size", "labels")
    alike = _best(own.mapInPandas(_searched(positives, True), FOUND), ["anchor_row"], positives)
    # A window's ends are the whole numbers next to its shares of the positive's score.
    score = F.col("score").cast("decimal(20,0)")
    window = F.struct(
        "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(score * least / 100).cast("bigint").alias("low"), F.floor(score * most / 100).cast("bigint").alias("high"))
    wanted = stored(alike.groupBy(F.col("anchor_row").alias("row")).agg(F.array_sort(F.collect_list(window)).alias("windows")), "windows")

    # Pairs of blocks, not of rows: a pair stands for a million scores.  Without a key, they spread over all tasks.
    places = F.sequence(F.lit(0), F.lit(positives - 1))
    # Anchors with fewer positives get empty windows for the rest.
    windows = anchors.join(wanted, "row").select(
        "size", "vector", "row", "label",
        F.transform(places, lambda i: F.coalesce(F.get("windows", i)["low"], F.lit(MOST))).alias("low"),
        F.transform(places, lambda i: F.coalesce(F.get("windows", i)["high"], F.lit(-MOST))).alias("high"))
    every = trees.drop("size", "labels").crossJoin(_dealt(windows, ["size"], ANCHORS, "anchor_", *anchor).drop("size"))
    others = _best(every.mapInPandas(_searched(negatives, False), FOUND), ["anchor_row", "part"], negatives)
    told = anchors.select("row", F.col("vec_id").alias("anchor_id")).join(wanted, "row")
    positive = F.element_at("windows", F.col("part") + 1)
    known = [F.nullif(c, F.lit(LAST_ID)).alias(n) for c, n in ((F.col("anchor_id"), "anchor_id"), (positive["positive_id"], "positive_id"))]
    return others.withColumnRenamed("row", "negative_row").join(told, F.col("anchor_row") == F.col("row")).select(
        *known, "rank", F.nullif("vec_id", F.lit(LAST_ID)).alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
