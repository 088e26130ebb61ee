"""Mailed feed: fixed-width parsing on hand-built lines, and attachment selection by exact sender."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from switchboard.plans import feed
from switchboard.sources import mail
from switchboard.sources.tables import MAIL_MESSAGES, read_table, table_path


def line(**fields) -> str:
    """A 420-character feed line with the given fields at their positions, blanks elsewhere."""
    text = [" "] * 420
    for name, first, last, _ in mail.FIXED_WIDTH_LAYOUT:
        value = str(fields.get(name, ""))[: last - first + 1]
        text[first - 1:first - 1 + len(value)] = list(value)
    return "".join(text)


def test_fixed_width_lines(spark):
    # Feed lines made up for the test: a good line with CRLF, a bad integer, a blank key,
    # an impossible date, a short line, a blank line and a header.
    body = "\r\n".join([
        "HEADER",
        line(customer_number="17", vehicle_number="5", customer_full_name="  Aoife Byrne ", deposit_date="5/1/2026"),
        line(customer_number="12A4", vehicle_number="6"),
        line(customer_number="", vehicle_number="7"),
        line(customer_number="18", vehicle_number="8", invoice_date="31/02/2026"),
        "19",
        "   ",
    ])
    msgs = spark.createDataFrame(
        [("m1", "s@x", "feed", dt.datetime(2026, 1, 5, 9), False, body, None),
         ("m2", "s@x", "feed", dt.datetime(2026, 1, 6, 9), False, None, None)],
        "message_id string, sender string, subject string, received_at timestamp_ntz, is_read boolean, body string, "
        "attachments array<struct<name:string,content_b64:string>>")
    rows = {r["line_no"]: r for r in mail.parse_lines(msgs).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["status"] == "ok" and rows[1]["customer_full_name"] == "Aoife Byrne"
    assert rows[1]["deposit_date"] == dt.date(2026, 1, 5)
    assert (rows[2]["reason"], rows[2]["customer_number"]) == ("bad_integer", None)
    assert rows[3]["reason"] == "missing_key"
    assert rows[4]["status"] == "ok" and rows[4]["invoice_date"] is None
    assert rows[5]["reason"] == "missing_key" and rows[5]["customer_number"] == 19
    audit = mail.ingestion_audit(msgs, mail.parse_lines(msgs), "2026-02-10 09:00:00").collect()
    assert len(audit) == 1
    assert (audit[0]["rows_extracted"], audit[0]["rows_inserted"], audit[0]["status"], audit[0]["error"]) == (5, 2, "partial", "3")


def test_attachments_match_sender_exactly(spark, mid_dir):
    default = sorted(feed.select_feed_attachments(spark, mid_dir).collect())
    explicit = sorted(feed.select_feed_attachments(spark, mid_dir, sender="export@dealer-feed.example").collect())
    assert default == explicit and default
    other_case = feed.select_feed_attachments(spark, mid_dir, sender="Export@Dealer-Feed.example").collect()
    assert {r["message_id"] for r in other_case}.isdisjoint({r["message_id"] for r in default})
    for r in default:
        assert r["name"].endswith(".xlsx") and r["size"] == len(r["content"])


def test_vehicle_history_is_the_same_for_mail_in_portions(spark, odd_dir):
    """Every second message first, then all of them, those again."""
    whole = feed.customer_vehicle_history(spark, odd_dir).collect()
    base = tempfile.mkdtemp(prefix="vehicle-history-")
    messages = read_table(spark, odd_dir, MAIL_MESSAGES)
    for name, some in (("half", messages.where(F.crc32("message_id") % 2 == 0)), ("all", messages)):
        some.write.parquet(table_path(f"{base}/{name}", MAIL_MESSAGES))
        got = feed.customer_vehicle_history(spark, f"{base}/{name}", f"{base}/store")
    assert sorted(got.collect(), key=str) == sorted(whole, key=str) and len(whole) > 0
    current = got.where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert sorted(current.collect(), key=str) == sorted(feed.load_fixed_width_feed(spark, odd_dir).select(*current.columns).collect(), key=str)
