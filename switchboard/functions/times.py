"""Parsing of export times and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export time text: yyyy-MM-dd HH:mm:ss with a space or a 'T' between date and time.
CALL_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"


def parse_call_time(text: Column) -> Column:
    """Export time text to ``timestamp_ntz``; NULL when the text is not a valid time.

    The text must match the export format exactly; impossible dates such as
    30 February and times such as 09:00:60 give NULL.  The result does not depend on the session zone.
    The shape is checked once and the six fields come from one split, a
    common subexpression Spark evaluates once per row.
    """
    parts = F.split(F.when(text.rlike(CALL_TIME_PATTERN), text), "[-: T]")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), part(5))


def day_name(ts: Column) -> Column:
    """Full English day name, Monday .. Sunday."""
    return F.date_format(ts, "EEEE")


def weekday(ts: Column) -> Column:
    """Weekday number with Monday 0 .. Sunday 6."""
    return F.weekday(ts)


def monday_of(d: Column) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    return F.date_sub(F.to_date(d), F.weekday(d))
