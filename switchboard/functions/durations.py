"""Duration text (H:M:S exports) to seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"^\s*(\d+):(\d+):(\d+)\s*$"
_MS = r"^\s*(\d+):(\d+)\s*$"
_INT = r"^\s*(\d+)\s*$"


def _seconds(text: Column, pattern: str, units: tuple[int, ...]) -> Column:
    """Each number of the pattern times its unit, summed; NULL when that is beyond a bigint."""
    total = F.lit(0).cast("bigint")
    for i, unit in enumerate(units, start=1):
        number = F.regexp_extract(text, pattern, i).try_cast("bigint")
        total = F.try_add(total, F.try_multiply(number, F.lit(unit).cast("bigint")))
    return total


def strict_seconds(text: Column) -> Column:
    """Exactly three integer parts H:M:S give seconds (any number of hours that fits); anything else 0."""
    return F.coalesce(F.when(text.rlike(_HMS), _seconds(text, _HMS, (3600, 60, 1))), F.lit(0).cast("bigint"))


def lenient_seconds(text: Column) -> Column:
    """H:M:S as strict, M:S as minutes and seconds, a plain integer as seconds; else NULL."""
    return (
        F.when(text.rlike(_HMS), strict_seconds(text))
        .when(text.rlike(_MS), _seconds(text, _MS, (60, 1)))
        .when(text.rlike(_INT), _seconds(text, _INT, (1,)))
    )
