"""Mix the sources of a corpus to target weights, exact to the word.

Every document gets a hash-random key.  Sorted by that key, a source is a
random permutation of its documents, and taking words from its start until
the budget is spent draws a uniform sample.  The sort is a range partitioning
of narrow rows (source, key, size); running totals inside each partition plus
the totals of the partitions before it tell where the budget ends.  What comes
out is one cut per source, so the documents themselves are never sorted: each
one compares its own key with the cut of its source.

A budget beyond the source's own size first takes the whole source as often as
it fits (epochs) and cuts the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources in
    code-point order, null last, get ``weights`` in turn.  The mix takes
    ``share`` times all words; a source gives at most ``most_epochs`` times its
    own, and what it can't give goes to the others by weight.  With sources
    ordered by how soon they are exhausted, the level (words per weight) of the
    others follows from two running sums.
    """
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_end = Window.orderBy("full_at", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    exhausted = F.coalesce(F.sum("most").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share)) - exhausted) / open_weight)
        # The first source that its level doesn't exhaust sets the level of all that come after it.
        .withColumn("level", F.min_by("level", F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "place"))).over(every))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "place", "source_size", "target")
    )


def _running_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running word totals within this partition, whose rows come sorted by source and key."""
    part, place, total = TaskContext.get().partitionId(), -1, 0
    for rows in batches:
        if rows.empty:
            continue
        running = rows.groupby("place")["size"].cumsum() + total * (rows["place"] == place)
        place, total = int(rows["place"].iloc[-1]), int(running.iloc[-1])
        yield rows.assign(part=part, running=running)


def source_cuts(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each source's last pass ends in the order of its keys.

    Returns ``place``, ``cut`` (the key there), ``cut_before`` (words of all
    lower keys) and ``cut_size`` (words of all rows with that key).  Sources
    whose budget is whole passes have no row.
    """
    ordered = keyed.repartitionByRange("place", "key").sortWithinPartitions("place", "key")
    ordered = stored(ordered.mapInPandas(
        _running_totals, "place int, key bigint, size bigint, part int, running bigint"), "mix-order")
    earlier = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("place", "part").agg(F.max("running").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # Of each source, only the partition in which its budget runs out is read row by row.
    ends = parts.join(plan, "place").where("rest > before and rest <= before + words").select(
        "place", "part", (F.col("rest") - F.col("before")).alias("due"))
    cuts = broadcast_if_small(stored(
        ordered.join(ends, ["place", "part"]).where("running >= due and running - size < due")
        .select("place", F.col("key").alias("cut")), "mix-cuts"))
    return ordered.join(cuts, "place").groupBy("place", "cut").agg(
        F.sum(F.when(F.col("key") < F.col("cut"), F.col("size")).otherwise(0)).alias("cut_before"),
        F.sum(F.when(F.col("key") == F.col("cut"), F.col("size")).otherwise(0)).alias("cut_size"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; columns of those four
    names are replaced, all others are kept.  ``taken`` counts repeats: a
    document of 100 words with 200 taken goes into the mix twice, and at most
    one document of each source is taken in part, so that the source's words
    equal its target.

    A null text has no words and nothing taken; a null source is a source of
    its own.  The key is a hash of ``doc_id`` and text, so a rerun gives the
    same mix; rows that repeat both are treated alike, and when the cut falls
    on them they share what is due.  An empty table gives an empty one.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    narrow = stored(rows.select("source", "key", "size"), "mix-keys")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("bigint")
    plan = stored(
        source_targets(sizes, weights, share, most_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "mix-targets")
    keyed = narrow.where("size > 0").join(broadcast_if_small(plan).alias("t"), narrow["source"].eqNullSafe(F.col("t.source")))
    cuts = source_cuts(keyed.select("place", "key", "size"), plan)
    plan = broadcast_if_small(stored(
        plan.join(cuts, "place", "left").withColumnRenamed("source", "of_source"), "mix-plan"))
    last_pass = (
        F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"),
              F.floor(F.col("size") * (F.col("rest") - F.col("cut_before")) / F.col("cut_size")))
        .otherwise(0)
    )
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc.*", "size", "source_size", "target",
        (F.col("size") * F.col("epochs") + last_pass).cast("bigint").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row per copy of each taken document, the last one cut to the words still due."""
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(None).cast("int"), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array()))
    # A word with the white space before it, so that joined words give back the text.
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.when(F.col("words_due").isNull(), F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.col("words_due")), ""))
    return mixed.where("taken > 0").withColumn("words_due", F.explode(copies)).withColumn("text", cut).drop(
        "words_due", "size", "source_size", "target", "taken")
