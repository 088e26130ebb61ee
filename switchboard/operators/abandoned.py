"""Cleaning, deduplication and retail/trade tagging of the abandoned-call feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.durations import strict_seconds
from switchboard.functions.phones import match_key, strip_float_residue
from switchboard.functions.times import parse_call_time
from switchboard.operators.weeks import day_week, latest_call_date, with_anchor

ABANDONED_COLUMNS = [
    "src_file", "row_ord", "call_start", "caller_id", "queue", "wait_sec", "agent_state",
    "polling_attempts", "position", "customer_type", "week",
]

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def int_or_null(text: Column) -> Column:
    """Integer text to int; anything else, and what an int can't hold, NULL."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text)).try_cast("int")


def dedup_abandoned(raw: DataFrame, strip: bool = True) -> DataFrame:
    """Keep the first export line per (caller_id, call_time text), by (src_file, row_ord).

    caller_id first loses one trailing '.0' (``strip=False`` for lines that
    were already stripped).  NULL keys count as equal.  Each abandon is
    exported several times; the aggregation combines copies on the map side
    before the shuffle.
    """
    cleaned = raw.withColumn("caller_id", strip_float_residue(F.col("caller_id"))) if strip else raw
    others = [c for c in cleaned.columns if c not in ("caller_id", "call_time")]
    first = cleaned.groupBy("caller_id", "call_time").agg(
        F.min_by(F.struct(*others), F.struct("src_file", "row_ord")).alias("r")
    )
    return first.select("caller_id", "call_time", *[F.col(f"r.{c}").alias(c) for c in others])


def clean_abandoned(raw: DataFrame) -> DataFrame:
    """Deduplicated abandons with parsed time, wait seconds and integer counters."""
    return typed_abandoned(dedup_abandoned(raw))


def typed_abandoned(deduped: DataFrame) -> DataFrame:
    """Parsed time, wait seconds and integer counters of deduplicated abandon lines."""
    return deduped.select(
        "src_file", "row_ord",
        parse_call_time(F.col("call_time")).alias("call_start"),
        "caller_id", "queue",
        strict_seconds(F.col("waiting_time")).alias("wait_sec"),
        "agent_state",
        int_or_null(F.col("polling_attempts")).alias("polling_attempts"),
        int_or_null(F.col("position")).alias("position"),
    )


def trade_match_keys(calls: DataFrame) -> DataFrame:
    """Distinct match keys of trade callers, empty and 'anonymous' left out.

    Its size grows with the number of trade customers, not with call volume;
    the join below lets adaptive execution decide on a broadcast from the
    measured size.
    """
    return (
        calls.where(F.col("customer_type") == "trade")
        .select(match_key(F.col("from_number")).alias("match_key"))
        .where(F.col("match_key").isNotNull() & (F.col("match_key") != "") & (F.col("match_key") != "anonymous"))
        .distinct()
    )


def tag_trade(abandoned: DataFrame, calls: DataFrame, number_col: str = "caller_id") -> DataFrame:
    """customer_type 'trade' when the caller's match key is a trade caller's key, else 'retail'."""
    keys = trade_match_keys(calls).withColumn("is_trade", F.lit(True))
    keyed = abandoned.withColumn("match_key", match_key(F.col(number_col)))
    return (
        keyed.join(keys, "match_key", "left")
        .withColumn("customer_type", F.when(F.col("is_trade"), F.lit("trade")).otherwise(F.lit("retail")))
        .drop("is_trade", "match_key")
    )


def build_abandoned(raw_abandoned: DataFrame, calls: DataFrame, as_of=None) -> DataFrame:
    """The persisted abandoned table: clean, dedup, tag by trade calls and number weeks.

    ``calls`` are the cleaned calls (any week); weeks are anchored on their
    latest date, or on ``as_of`` when given, in which case later abandons are
    removed and only calls up to then supply trade keys.
    """
    ab = clean_abandoned(raw_abandoned)
    if as_of is not None:
        as_of_col = F.lit(as_of).cast("date")
        calls = calls.where(F.to_date("call_start") <= as_of_col)
        ab = ab.where(F.to_date("call_start") <= as_of_col)
        anchor = as_of_col
    else:
        anchor = latest_call_date(calls)
    tagged = tag_trade(ab, calls)
    return with_anchor(tagged, anchor, lambda a: day_week(F.col("call_start"), a)).select(*ABANDONED_COLUMNS)
