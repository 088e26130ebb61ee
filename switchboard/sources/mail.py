"""Landed mailbox messages: feed attachments and the fixed-width customer/vehicle feed.

Bodies are split into lines with ``posexplode``; each data line is cut at
fixed positions with ``substring``.  Lines are rejected with a reason rather
than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.config import FEED_ATTACHMENT_MARKERS, FIXED_WIDTH_LAYOUT, FIXED_WIDTH_LINE_LENGTH

FEED_COLUMNS = [name for name, *_ in FIXED_WIDTH_LAYOUT]
INT_FIELDS = [name for name, _, _, kind in FIXED_WIDTH_LAYOUT if kind == "int"]


def _feed_label(name: Column) -> Column:
    """'legs' or 'abandoned' from an attachment name's feed marker (case-sensitive), else NULL."""
    feed = None
    for label, markers in FEED_ATTACHMENT_MARKERS.items():
        cond = None
        for m in markers:
            cond = name.contains(m) if cond is None else (cond | name.contains(m))
        feed = F.when(cond, F.lit(label)) if feed is None else feed.when(cond, F.lit(label))
    return feed


def select_feed_attachments(messages: DataFrame, sender: str | None) -> DataFrame:
    """Unread messages (of ``sender`` when given): non-empty .xlsx attachments of the two feeds, decoded.

    ``position`` is the attachment's 0-based place in the message's list.
    """
    unread = messages.where(~F.col("is_read"))
    if sender is not None:
        unread = unread.where(F.col("sender") == sender)
    att = unread.select("message_id", F.posexplode("attachments").alias("position", "a"))
    name = F.col("a.name")
    picked = att.where(name.endswith(".xlsx") & (F.length(F.col("a.content_b64")) > 0)).withColumn(
        "feed", _feed_label(name))
    content = F.unbase64(F.col("a.content_b64"))
    return picked.where(F.col("feed").isNotNull()).select(
        "message_id", F.col("position").cast("int").alias("position"), name.alias("name"), "feed",
        content.alias("content"), F.length(content).cast("bigint").alias("size"))


def body_lines(messages: DataFrame) -> DataFrame:
    """(message_id, received_at, line_no, line) per body line; LF splits, a trailing CR is removed."""
    return messages.where(F.col("body").isNotNull()).select(
        "message_id", "received_at",
        F.posexplode(F.split(F.col("body"), "\n")).alias("line_no", "line"),
    ).withColumn("line", F.regexp_replace("line", "\r$", "")).withColumn("line_no", F.col("line_no").cast("int"))


def _field(line: Column, start: int, end: int) -> Column:
    padded = F.rpad(line, FIXED_WIDTH_LINE_LENGTH, " ")
    return F.trim(F.substring(padded, start, end - start + 1))


def parse_lines(messages: DataFrame) -> DataFrame:
    """Every data line (header and blank lines left out) with its fields, status and reason.

    Integers: blank gives NULL, non-digits reject the line ('bad_integer');
    dates are d/M/yyyy, blank or impossible gives NULL; a NULL key field
    rejects the line ('missing_key').  Empty text fields become NULL.
    """
    lines = body_lines(messages).where((F.col("line_no") > 0) & (F.trim(F.col("line")) != "")
                                       & ~F.col("line").rlike(r"^\s*$"))
    cols = []
    bad = []
    for name, start, end, kind in FIXED_WIDTH_LAYOUT:
        raw = _field(F.col("line"), start, end)
        if kind == "int":
            bad.append((raw != "") & ~raw.rlike(r"^[0-9]+$"))
            cols.append(F.when(raw.rlike(r"^[0-9]+$"), raw).cast("bigint").alias(name))
        elif kind == "date":
            cols.append(F.when(raw != "", F.try_to_date(raw, "d/M/yyyy")).alias(name))
        else:
            cols.append(F.when(raw != "", raw).alias(name))
    parsed = lines.select("message_id", "received_at", "line_no", *cols,
                          F.array(*bad).alias("_bad"))
    any_bad = F.exists("_bad", lambda x: x)
    missing = F.col("customer_number").isNull() | F.col("vehicle_number").isNull()
    reason = F.when(any_bad, F.lit("bad_integer")).when(missing, F.lit("missing_key"))
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))).drop("_bad")


def latest_customer_vehicles(parsed: DataFrame) -> DataFrame:
    """One row per (customer_number, vehicle_number) from the last accepted line.

    Order is message received_at, then message_id, then line number.
    """
    ok = parsed.where(F.col("status") == "ok")
    others = [c for c in FEED_COLUMNS if c not in ("customer_number", "vehicle_number")]
    last = ok.groupBy("customer_number", "vehicle_number").agg(
        F.max_by(F.struct(*others), F.struct("received_at", "message_id", "line_no")).alias("r"))
    return last.select("customer_number", "vehicle_number", *[F.col(f"r.{c}").alias(c) for c in others])


def vehicle_records(parsed: DataFrame) -> DataFrame:
    """Accepted lines with the time of their message; of lines for one customer's vehicle with equal times the last."""
    keys = ["customer_number", "vehicle_number", "received_at"]
    fields = F.struct("message_id", "line_no", *[c for c in FEED_COLUMNS if c not in keys])
    return parsed.where(F.col("status") == "ok").groupBy(*keys).agg(F.max_by(fields, F.struct("message_id", "line_no")).alias("r")).select(*keys, "r.*")


def vehicle_versions(records: DataFrame) -> DataFrame:
    """Every version of each customer's vehicle record and the time during which it held.

    ``records`` come from ``vehicle_records``, also of several loads.  A
    record that repeats the one before it starts no version.
    """
    keys = ["customer_number", "vehicle_number"]
    others = [c for c in FEED_COLUMNS if c not in keys]
    vehicle = Window.partitionBy(*keys).orderBy("received_at")
    last = records.groupBy(*keys, "received_at").agg(F.max_by(F.struct(*others), F.struct("message_id", "line_no")).alias("r"))
    changed = last.withColumn("before", F.lag("r").over(vehicle)).where(~F.col("r").eqNullSafe(F.col("before")))
    return changed.select(
        *keys, F.row_number().over(vehicle).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(vehicle).alias("valid_to"), *[F.col("r")[c].alias(c) for c in others])


def upsert_customer_vehicles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Whole-row replace on (customer_number, vehicle_number)."""
    keys = ["customer_number", "vehicle_number"]
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.select(*FEED_COLUMNS).unionByName(incoming.select(*FEED_COLUMNS))


def ingestion_audit(messages: DataFrame, parsed: DataFrame, processed_at) -> DataFrame:
    """One audit row per message whose body has at least two lines."""
    lines = body_lines(messages).groupBy("message_id").agg(F.count(F.lit(1)).alias("n_lines"))
    per_msg = parsed.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(F.col("status") == "ok").alias("rows_inserted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"))
    base = messages.join(lines.where(F.col("n_lines") >= 2), "message_id").join(per_msg, "message_id", "left")
    extracted = F.coalesce(F.col("rows_extracted"), F.lit(0))
    inserted = F.coalesce(F.col("rows_inserted"), F.lit(0))
    rejected = F.coalesce(F.col("rejected"), F.lit(0))
    return base.select(
        F.col("message_id").alias("email_id"), "received_at",
        F.lit(processed_at).cast("timestamp_ntz").alias("processed_at"),
        F.col("body").alias("raw_body"),
        extracted.cast("int").alias("rows_extracted"), inserted.cast("int").alias("rows_inserted"),
        F.when(rejected == 0, F.lit("success")).when(inserted > 0, F.lit("partial")).otherwise(F.lit("failed")).alias("status"),
        F.when(rejected > 0, rejected.cast("string")).alias("error"),
    )
