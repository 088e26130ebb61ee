"""Removal of callers' numbers, and of what is stored about their owners, from the raw tables.

Each function marks the rows of one table: ``gone`` if the row has to go, and
``changed`` if it stays with other values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.config import FIXED_WIDTH_LAYOUT
from switchboard.functions.phones import match_key, strip_float_residue
from switchboard.functions.text import leg_token

ANONYMOUS = "anonymous"


class Listed:
    """The numbers to erase, in whatever style they are written."""

    def __init__(self, keys: Sequence[str]):
        self.keys = [k for k in keys if k not in (None, "", ANONYMOUS)]

    def has(self, number: Column) -> Column:
        return F.coalesce(match_key(strip_float_residue(number)).isin(self.keys), F.lit(False))

    def hidden(self, name: str) -> Column:
        return F.when(self.has(F.col(name)), F.lit(ANONYMOUS)).otherwise(F.col(name)).alias(name)


def erase_from_legs(legs: DataFrame, listed: Listed) -> DataFrame:
    """Empty the activity of every leg of a call that has a listed number anywhere, and hide the number itself."""
    numbers = listed.has(F.col("from_number")) | listed.has(F.col("to_number"))
    own = numbers | listed.has(leg_token(F.col("activity")))
    calls = legs.where(own & F.col("call_id").isNotNull()).select("call_id").distinct().withColumn("in_call", F.lit(True))
    hit = own | F.coalesce("in_call", F.lit(False))
    columns = {"from_number": listed.hidden("from_number"), "to_number": listed.hidden("to_number"),
               "activity": F.when(~hit, F.col("activity")).alias("activity")}
    return legs.join(calls, "call_id", "left").select(
        *[columns.get(c, F.col(c)) for c in legs.columns], F.lit(False).alias("gone"), (numbers | hit & F.col("activity").isNotNull()).alias("changed"))


def erase_from_abandons(abandoned: DataFrame, listed: Listed) -> DataFrame:
    """Hide listed callers."""
    return abandoned.select(*[listed.hidden(c) if c == "caller_id" else F.col(c) for c in abandoned.columns],
                            F.lit(False).alias("gone"), listed.has(F.col("caller_id")).alias("changed"))


def erase_rows(table: DataFrame, listed: Listed, *numbers: str) -> DataFrame:
    """Drop rows with a listed number in any of the columns ``numbers``."""
    gone = F.lit(False)
    for name in numbers:
        gone = gone | listed.has(F.col(name))
    return table.select("*", gone.alias("gone"), F.lit(False).alias("changed"))


def erase_from_mail(messages: DataFrame, listed: Listed) -> DataFrame:
    """Drop the feed lines of listed telephone numbers from message bodies, rejected lines included."""
    start, end = next((start, end) for name, start, end, _ in FIXED_WIDTH_LAYOUT if name == "telephone_number")

    def stays(line: Column, at: Column) -> Column:
        return (at == 0) | ~listed.has(F.trim(F.substring(F.regexp_replace(line, "\r$", ""), start, end - start + 1)))

    body = F.array_join(F.filter(F.split("body", "\n"), stays), "\n")
    return messages.select(*[body.alias("body") if c == "body" else F.col(c) for c in messages.columns],
                           F.lit(False).alias("gone"), F.coalesce(body != F.col("body"), F.lit(False)).alias("changed"))
