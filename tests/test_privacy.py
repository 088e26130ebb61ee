"""Pseudonyms and activity redaction against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from switchboard.operators.privacy import name_pseudonym, phone_pseudonym, redact_activity
from switchboard.plans import directory

SHAPES = [
    (r"(?:\+353|00353|353|0)\s?[\d\-\s]{8,}", "[PHONE]"),
    (r"\((?:353|0)[\d\-\s]{7,}\)", "([PHONE])"),
    (r"[A-Z][a-z]+,\s+[A-Z][a-z]+\s+\(\d+\)", "[AGENT]"),
    (r"[A-Z][a-z]+\s+[A-Z][a-z]+\s+\(\d+\)", "[AGENT]"),
]
PHRASES = ["Ended by ", "Answered by ", "was replaced by ", "call was taken by "]
KEEP = ["Voice Agent", "System", "Queue", "Shared Parking"]


def redact_py(text):
    if text is None or text.strip() == "":
        return text
    s = text
    for pattern, replacement in SHAPES:
        s = re.sub(pattern, replacement, s)
    for phrase in PHRASES:
        def party(m, phrase=phrase):
            raw = m.group(1)
            trimmed = raw.strip()
            if trimmed == "" or any(k in trimmed for k in KEEP):
                return m.group(0)
            lead = len(raw) - len(raw.lstrip())
            return phrase + raw[:lead] + "[AGENT]" + raw[lead + len(trimmed):]
        s = re.sub(re.escape(phrase) + r"([^:|]*)", party, s)
    return s


# Activity lines below are made up for the test.
SAMPLES = [
    None, "", "   ",
    "Inbound: 0871234567 → Sales Queue (501) | Answered by Byrne, Aoife (204): talk",
    "Inbound: +353 87 123 4567 → Ended by Voice Agent",
    "Inbound: Acme Ltd (0214567890) | Ended by Murphy, Sean (210)",
    "Ended by  Ní Bhriain, Áine :x | Answered by Queue Overflow | was replaced by  Tom Kelly (301)  | tail",
    "call was taken by Shared Parking | call was taken by Someone Else : end",
    "Ended by 0871234567",
    "Answered by System Admin | Answered by Jane Doe\t",
]


def test_redaction_matches_plain_rules(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(SAMPLES)], "id int, t string")
    got = {r["id"]: r["r"] for r in df.select("id", redact_activity(F.col("t")).alias("r")).collect()}
    for i, text in enumerate(SAMPLES):
        assert got[i] == redact_py(text), (text, got[i], redact_py(text))


def test_redaction_of_every_call_activity(spark, odd_dir):
    rows = directory.redact_activity(spark, odd_dir).collect()
    calls = {r["call_id"]: r["call_activity_details"] for r in
             directory.Feeds(spark, odd_dir, activity=True).calls.select("call_id", "call_activity_details").collect()}
    assert len(rows) == len(calls)
    for r in rows:
        assert r["redacted"] == redact_py(calls[r["call_id"]])


def _phone_py(v):
    if v is None or v.strip() == "":
        return v
    return "+3538" + hashlib.md5(v.strip().encode()).hexdigest()[:8]


def _name_py(v):
    if v is None or v.strip() == "":
        return v
    if v.strip().lower() == "unknown":
        return v.strip()
    return "CUSTOMER " + hashlib.md5(v.strip().encode()).hexdigest()[:6].upper()


def test_pseudonyms_are_short_md5_of_trimmed_values(spark):
    # Made-up phones and names for the test.
    values = [None, "", "  ", "087 123 4567", " 0871234567 ", "Unknown", " unknown ", "Byrne, Quinn & Co", "ÉIRE Ltd"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", phone_pseudonym(F.col("v")).alias("p"), name_pseudonym(F.col("v")).alias("n")).collect()
    for r in out:
        assert r["p"] == _phone_py(r["v"])
        assert r["n"] == _name_py(r["v"])


def test_pseudonymized_exports_hash_phones_and_keep_row_counts(spark, odd_dir):
    f = directory.Feeds(spark, odd_dir, activity=True)
    out = directory.pseudonymized_exports(spark, odd_dir)
    assert out.where(F.col("source") == "calls").count() == f.calls.count()
    assert out.where(F.col("source") == "abandoned").count() == f.abandoned.count()
    src = {r["call_id"]: r for r in f.calls.select("call_id", "from_number", "to_number").collect()}
    for r in out.where(F.col("source") == "calls").collect():
        assert r["from_number"] == _phone_py(src[r["id"]]["from_number"])
        assert r["to_number"] == _phone_py(src[r["id"]]["to_number"])
