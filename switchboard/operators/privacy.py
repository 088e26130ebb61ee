"""Pseudonyms for phones and names, and redaction of call activity text.

Pseudonyms are short unsalted MD5 prefixes: stable and joinable, but a phone
number can be recovered by enumerating numbers, so the output is
pseudonymous, not anonymous.  An optional salt makes that harder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.config import HANDOFF_PHRASES, NAME_PSEUDONYM_PREFIX, PHONE_PSEUDONYM_PREFIX, SYSTEM_PARTIES
from switchboard.functions.text import trim_space

# Rewrites applied in order to activity text: two phone-number shapes, then
# two 'Surname, First (ext)' / 'First Surname (ext)' agent shapes.
REDACTION_RULES = (
    (r"(?:\+353|00353|353|0)\s?[\d\-\s]{8,}", "[PHONE]"),
    (r"\((?:353|0)[\d\-\s]{7,}\)", "([PHONE])"),
    (r"[A-Z][a-z]+,\s+[A-Z][a-z]+\s+\(\d+\)", "[AGENT]"),
    (r"[A-Z][a-z]+\s+[A-Z][a-z]+\s+\(\d+\)", "[AGENT]"),
)


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_space(c) == "")


def phone_pseudonym(phone: Column, salt: str = "") -> Column:
    """'+3538' and the first 8 hex digits of the MD5 of the trimmed number; NULL and blank pass through."""
    digest = F.md5(F.concat(F.lit(salt), trim_space(phone)))
    return F.when(_blank(phone), phone).otherwise(F.concat(F.lit(PHONE_PSEUDONYM_PREFIX), F.substring(digest, 1, 8)))


def name_pseudonym(name: Column, salt: str = "") -> Column:
    """'CUSTOMER ' and 6 upper-case MD5 hex digits of the trimmed name; blank and 'unknown' pass through."""
    t = trim_space(name)
    digest = F.md5(F.concat(F.lit(salt), t))
    return (F.when(_blank(name), name)
            .when(F.lower(t) == "unknown", t)
            .otherwise(F.concat(F.lit(NAME_PSEUDONYM_PREFIX), F.upper(F.substring(digest, 1, 6)))))


def redact_activity(text: Column) -> Column:
    """Phone numbers and people's names in activity text replaced by [PHONE] and [AGENT].

    After the four shape rewrites, the party named after each hand-off
    phrase (up to ':' or '|') becomes [AGENT] unless it names a system party
    such as the voice agent or a queue; surrounding blanks are kept.  Only the
    first phrase between two of those signs counts: a second one is part of
    the party's text.
    """
    s = text
    for pattern, replacement in REDACTION_RULES:
        s = F.regexp_replace(s, "(?U)" + pattern, replacement)
    keep = "|".join(SYSTEM_PARTIES)
    for phrase in HANDOFF_PHRASES:
        pattern = rf"(?U)(^|[:|])((?>[^:|]*?{phrase}))(?![^:|]*(?:{keep}))(\s*)([^:|]*[^\s:|])"
        s = F.regexp_replace(s, pattern, "$1$2$3[AGENT]")
    return F.when(_blank(text), text).otherwise(s)
