"""Rules over call activity text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company name in a call's activity: after 'Inbound:' up to an arrow, '(' or '|'.
DIRECTORY_NAME_PATTERN = r"Inbound:\s*([^→(|]*)"
# Party that ended a call: after 'Ended by ' up to ':' or '|'.
ENDED_BY_PATTERN = r"Ended by ([^:|]+)"
# Party for the most-frequent-terminator list: after 'Ended by ' up to ':'.
ENDED_BY_COLON_PATTERN = r"Ended by ([^:]+)"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, tabs included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def leg_token(activity: Column) -> Column:
    """What names the caller in a leg's activity: after 'Inbound:' up to an arrow, a '(' or the end, line breaks included."""
    named = F.get(F.split(activity, "Inbound:", 2), 1)
    return trim_space(F.get(F.split(named, "[→(]", 2), 0))


def leg_class(activity: Column) -> Column:
    """'retail' when the token starts with a digit, 'trade' for any other text, NULL for none."""
    token = leg_token(activity)
    return F.when(token.rlike(r"^[0-9]"), F.lit("retail")).when(token != "", F.lit("trade"))


def ended_by_party(activity: Column) -> Column:
    """First party after 'Ended by ' up to ':' or '|', trimmed; NULL when absent."""
    party = F.regexp_extract(activity, ENDED_BY_PATTERN, 1)
    return empty_to_null(trim_space(F.when(activity.rlike(ENDED_BY_PATTERN), party)))


def terminator_kind(activity: Column) -> Column:
    """System, Customer, Agent or Unknown, from who ended the call.

    Unknown only when no 'Ended by' party is named at all; a party that is
    blank after trimming counts as Agent.
    """
    party = F.coalesce(trim_space(F.regexp_extract(activity, ENDED_BY_PATTERN, 1)), F.lit(""))
    return (
        F.when(F.coalesce(activity.contains("Ended by Voice Agent"), F.lit(False)), F.lit("System"))
        .when(~F.coalesce(activity.rlike(ENDED_BY_PATTERN), F.lit(False)), F.lit("Unknown"))
        .when(party.rlike(r"[0-9]") & (F.length(party) > 5), F.lit("Customer"))
        .otherwise(F.lit("Agent"))
    )


def folded_label(label: Column) -> Column:
    """One spelling for each customer type, ignoring case and outer blanks; other text and NULL stay."""
    plain = F.lower(trim_space(label))
    return (
        F.when(plain.isin("trade", "trade customer", "trade customers"), F.lit("Trade Customer"))
        .when(plain == "retail", F.lit("Retail"))
        .otherwise(label)
    )
