"""Score documents for toxicity with a convolutional text classifier trained on labelled ones.

Every labelled document takes part.  Most train the network: each task goes
over its share of them, the tasks' networks are averaged, and the average
starts the next round.  The others, which the training doesn't see, set each
language's threshold.  The language is told from the text's own function
words.  The network then scores every whole text in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.tables import discard, stored
from switchboard.llm.text_cnn import KNOWN_WORDS, LANGUAGES, Scorer, TextCNN, WordTable, portions, words_of

ROUNDS = 3
BATCH = 32
# Documents in each stored part of the labelled ones.  A round over fewer goes over them as often as it takes to make up for it.
PART = 4000
ROUND_DOCUMENTS = 16_000
# Characters of text whose documents are mixed into batches.
MIXED = 5_000_000
# Scores are told apart in steps of this size when thresholds are set.
SCORE_STEP = 0.01
# Fewest documents of either class that give a language a threshold of its own.
LEAST = 20
BLOCK_SCHEMA = "block int, part int, weights binary, shares binary"


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, whose label is never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def best_threshold(counts: pd.DataFrame) -> float:
    """Where errors on both sides are fewest, in the middle of the gap there.

    ``counts`` has the number of documents (``count``) by ``step`` of the score and ``toxic``.
    """
    table = counts.pivot_table(index="step", columns="toxic", values="count", aggfunc="sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    missed = np.concatenate([[0], np.cumsum(table[1])])
    wrong = np.concatenate([np.cumsum(table[0].to_numpy()[::-1])[::-1], [0]])
    best = np.flatnonzero(missed + wrong == (missed + wrong).min())
    steps = np.concatenate([[table.index[0] - 1], table.index, [table.index[-1] + 1]])
    cut = int(best[len(best) // 2])
    return float(steps[cut] + steps[cut + 1]) / 2 * SCORE_STEP


def with_possible_ids(docs: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and at most one in eight of the others.

    Each id sets one of eight bits for every id, so the texts without a label
    needn't be shuffled to find those with one.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(8 * count))
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket")).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def _trained(shared, passes: int, weights: np.ndarray, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Go on training the shared model on a task's documents (``text``, ``toxic``) and return its blocks."""
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = shared.value.blocks()
        model, part, table = shared.value.with_blocks(before), TaskContext.get().partitionId(), WordTable()
        rng = np.random.default_rng([seed, part])
        steps = 0
        for rows in batches:
            labels = iter(rows["toxic"].to_numpy())
            for texts in portions(rows["text"], MIXED):
                documents = []
                for some in portions(texts):
                    split = [words_of(t) for t in some]
                    if len(table.known) > KNOWN_WORDS:
                        table = WordTable()
                    table.learn(split)
                    documents += [table.rows(words) for words in split]
                target = np.array([next(labels) for _ in texts])
                for _ in range(passes):
                    order = rng.permutation(len(texts))
                    for some in np.split(order, range(BATCH, len(order), BATCH)):
                        model.train([documents[i] for i in some], target[some], weights[target[some]] / BATCH, rng)
                        steps += 1
        if steps:
            for block, (old, new) in enumerate(zip(before, model.blocks())):
                # An embedding counts only where the task's documents changed it.
                shares = (old != new).any(axis=1) if block else np.array([steps])
                yield pd.DataFrame({"block": [block], "part": [part], "weights": [new.tobytes()], "shares": [shares.astype("<f4").tobytes()]})

    return train


def _averaged(blocks: pd.DataFrame) -> pd.DataFrame:
    """The mean of one block over all tasks, each row weighted by its shares."""
    total, whole = 0, 0
    blocks = blocks.sort_values("part")
    for weights, shares in zip(blocks["weights"], blocks["shares"]):
        share = np.frombuffer(shares, dtype="<f4").astype(np.float64)[:, None]
        rows = np.frombuffer(weights, dtype="<f4").reshape(len(share), -1)
        total, whole = total + rows * share, whole + share
    mean = np.where(whole > 0, total / np.maximum(whole, 1), rows).astype("<f4")
    return blocks.head(1).assign(weights=[mean.tobytes()])


def _scores(shared) -> Callable[[pd.Series], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """A function that gives the raw scores and languages of a batch of texts, portion by portion."""
    scorers: list[Scorer] = []

    def score(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not scorers:
            scorers.append(Scorer(shared.value))
        return map(scorers[0].score, portions(texts))

    return score


def train_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 5) -> TextCNN | None:
    """Train on all documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    Held-out ones are never read.  One in four sets the thresholds, the others
    train the network.  Without labels of both classes there is no model.
    """
    sc = docs.sparkSession.sparkContext
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labelled = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(labelled) < 2:
        return None
    count = sum(labelled.values())
    key = F.xxhash64(F.lit(seed), "doc_id")
    known = stored(
        with_possible_ids(docs.select("doc_id", "text"), usable, count).join(usable, "doc_id")
        .select("text", "toxic", key.alias("key"), (F.pmod(key, F.lit(4)) == 0).alias("tune"))
        .repartition(-(-count // PART), "key").sortWithinPartitions("key", F.xxhash64("text"), "toxic"), "labelled-texts", "zstd")
    sizes = {(r["tune"], r["toxic"]): r["count"] for r in known.groupBy("tune", "toxic").count().collect()}
    train, tune = known.where("not tune"), known.where("tune")
    if not (sizes.get((False, 0)) and sizes.get((False, 1))):  # too few to set any aside
        sizes = {(False, c): sizes.get((False, c), 0) + sizes.get((True, c), 0) for c in (0, 1)}
        train = tune = known
    if not (sizes[False, 0] and sizes[False, 1]):
        discard(known)
        return None
    seen = np.array([sizes[False, c] for c in (0, 1)])
    passes = -(-ROUND_DOCUMENTS // int(seen.sum()))
    model = TextCNN.fresh(np.random.default_rng(seed))
    for number in range(ROUNDS):
        shared = sc.broadcast(model)  # a few MB, as are the averaged blocks
        blocks = train.select("text", "toxic").mapInPandas(
            _trained(shared, passes, seen.sum() / (2 * seen), seed + number), BLOCK_SCHEMA).groupBy("block").applyInPandas(_averaged, BLOCK_SCHEMA)
        rows = sorted(blocks.collect(), key=lambda r: r["block"])
        model = model.with_blocks([np.frombuffer(r["weights"], dtype="<f4").reshape(len(r["shares"]) // 4, -1) for r in rows])
    score = _scores(sc.broadcast(model))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [*score(rows["text"])]
            if parts:
                raw, language = (np.concatenate(x) for x in zip(*parts))
                yield pd.DataFrame({"step": np.round(np.clip(raw, -30, 30) / SCORE_STEP).astype(np.int64), "language": language, "toxic": rows["toxic"]})

    # At most a few thousand steps for each language and class.
    counts = tune.select("text", "toxic").mapInPandas(steps, "step bigint, language int, toxic int").groupBy(
        "step", "language", "toxic").count().toPandas()
    discard(known)
    # The training weighs both classes alike; without documents to set a threshold, their shares do.
    model.thresholds[:] = best_threshold(counts) if counts["toxic"].nunique() == 2 else np.log(seen[0] / seen[1])
    for i in range(len(LANGUAGES)):
        mine = counts[counts["language"] == i]
        if min(mine.loc[mine["toxic"] == c, "count"].sum() for c in (0, 1)) >= LEAST:
            model.thresholds[i] = best_threshold(mine)
    return model


def score_toxicity(docs: DataFrame, model: TextCNN | None) -> DataFrame:
    """Add ``toxicity``, 0 to 1 and at least 0.5 where the text's language has its threshold, to every document.

    ``docs`` needs ``text``; a column ``toxicity`` is replaced, all others are
    kept.  Null and empty texts are scored as texts without words; without a
    model every document scores 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    thresholds = model.thresholds
    raw_scores = _scores(docs.sparkSession.sparkContext.broadcast(model))  # a few MB, whatever the corpus

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = [1 / (1 + np.exp(-np.clip(raw - thresholds[language], -30, 30))) for raw, language in raw_scores(texts)]
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))
