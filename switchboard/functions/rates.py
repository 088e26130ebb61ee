"""Exact half-up rounding of percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percent(num: Column, den: Column, digits: int = 1) -> Column:
    """100 * num / den rounded half-up on the exact fraction; 0 when den is 0 or NULL.

    Works on integers, so 6.25 becomes 6.3 and 0.15 becomes 0.2 regardless of
    binary floating point.  Negative values round half away from zero.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    absn = F.abs(n)
    # floor((200*scale*|n| + |d|) / (2*|d|)) == round-half-up of 100*scale*|n|/|d|
    q = F.floor((absn * (200 * scale) + F.abs(d)) / (F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise((signed / scale).cast("double"))


def half_up_change(now: Column, previous: Column, digits: int = 1) -> Column:
    """Percent change from previous to now; from 0 it is 100 when now > 0, else 0."""
    return (
        F.when(previous.isNull(), F.lit(None).cast("double"))
        .when(previous == 0, F.when(now > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise(half_up_percent(now - previous, previous, digits))
    )
