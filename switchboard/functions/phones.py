"""Phone-number keys for joining feeds and directories.

Three key styles are used:

* ``match``: formatting removed, country prefix and one trunk zero dropped;
  the key used to recognise a caller across feeds.
* ``national``: the number as dialled inside the country (leading 0).
* ``digits``: digits only, after removing float residue ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.config import COUNTRY_CODE


def match_key(phone: Column, country_code: str = COUNTRY_CODE) -> Column:
    """Remove spaces, '-', '.', '(' and ')'; drop one leading +CC, 00CC or CC; then one leading 0."""
    s = F.regexp_replace(phone, r"[ \-.()]", "")
    s = F.regexp_replace(s, rf"^(?:\+{country_code}|00{country_code}|{country_code})", "")
    return F.regexp_replace(s, r"^0", "")


def national_key(phone: Column, country_code: str = COUNTRY_CODE) -> Column:
    """A leading +CC or CC becomes 0; spaces, '-' and brackets removed; cut at the first '.'."""
    s = F.regexp_replace(phone, rf"^\+?{country_code}", "0")
    s = F.regexp_replace(s, r"[ \-()]", "")
    return F.regexp_replace(s, r"\..*$", "")


def digits_key(phone: Column) -> Column:
    """Every '.0' removed, then every non-digit."""
    s = F.regexp_replace(phone, r"\.0", "")
    return F.regexp_replace(s, r"[^0-9]", "")


def strip_float_residue(phone: Column) -> Column:
    """Drop one trailing '.0' left by a spreadsheet that read the number as a float."""
    return F.regexp_replace(phone, r"\.0$", "")


def caller_number(text: Column) -> Column:
    """Pull a number out of mixed caller-id text.

    The whole text if it is all digits; else the digits inside the first pair
    of round brackets when that content is all digits; else the digit run
    right after the first ':' (spaces skipped); else NULL.
    """
    bracket = F.regexp_extract(text, r"^[^(]*\(([^)]*)\)", 1)
    after_colon = F.regexp_extract(text, r"^[^:]*: *([0-9]+)", 1)
    return (
        F.when(text.rlike(r"^[0-9]+$"), text)
        .when(bracket.rlike(r"^[0-9]+$"), bracket)
        .when(after_colon != "", after_colon)
    )
