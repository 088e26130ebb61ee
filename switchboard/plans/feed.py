"""Jobs over landed mail: feed attachments and the fixed-width customer/vehicle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.config import FEED_SENDER
from switchboard.plans.feeds import Feeds
from switchboard.plans.store import Store
from switchboard.session import work_path
from switchboard.sources import mail
from switchboard.sources.tables import MAIL_MESSAGES


def parse_fixed_width_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each data line of every mailed feed body with its parse outcome."""
    parsed = mail.parse_lines(Feeds(spark, folder).table(MAIL_MESSAGES))
    return parsed.select("message_id", "line_no", "status", "reason", "customer_number", "vehicle_number")


def ingestion_audit(spark: SparkSession, folder: str, processed_at: str = "2026-02-10 09:00:00") -> DataFrame:
    """One audit row per feed message: raw body, lines extracted, rows written and status."""
    messages = Feeds(spark, folder).table(MAIL_MESSAGES)
    return mail.ingestion_audit(messages, mail.parse_lines(messages), processed_at)


def load_fixed_width_feed(spark: SparkSession, folder: str, target: str | None = None,
                          processed_at: str = "2026-02-10 09:00:00") -> DataFrame:
    """Load the mailed customer/vehicle feed into the customer-vehicle table.

    Rejected lines go to a quarantine table with their reason, one audit row
    per message is written, and the latest accepted line per (customer,
    vehicle) replaces the stored row.  ``target`` is the stored table's
    folder (empty when absent); each output is written to a new folder.
    """
    messages = Feeds(spark, folder).table(MAIL_MESSAGES)
    parsed = mail.parse_lines(messages)
    base = work_path(spark, "customer_vehicle_load")
    parsed.where(F.col("status") == "rejected").select("message_id", "line_no", "reason").write.mode(
        "errorifexists").parquet(f"{base}/quarantine")
    mail.ingestion_audit(messages, parsed, processed_at).write.mode("errorifexists").parquet(f"{base}/audit")
    incoming = mail.latest_customer_vehicles(parsed)
    stored = spark.read.parquet(target) if target else spark.createDataFrame([], incoming.schema)
    mail.upsert_customer_vehicles(stored, incoming).write.mode("errorifexists").parquet(f"{base}/customer_vehicle")
    return spark.read.parquet(f"{base}/customer_vehicle").select(
        "customer_number", "vehicle_number", *[c for c in mail.FEED_COLUMNS if c not in ("customer_number", "vehicle_number")])


def select_feed_attachments(spark: SparkSession, folder: str, sender: str = FEED_SENDER) -> DataFrame:
    """Decoded spreadsheet attachments of the feed sender's unread messages."""
    return mail.select_feed_attachments(Feeds(spark, folder).table(MAIL_MESSAGES), sender)


def customer_vehicle_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every version of each customer's vehicle record from the mailed feed, with the time during which it held.

    The records stay in ``store`` (a new one if none is given), which each
    load extends.  Mail that arrives late, or twice, leads to the same history
    as all mail at once.
    """
    history = Store(spark, store or work_path(spark, "vehicle_history"))
    records = mail.vehicle_records(mail.parse_lines(Feeds(spark, folder).table(MAIL_MESSAGES)))
    none = records.limit(0)
    known = history.table("vehicle_records", none).select("message_id").distinct()
    history.commit({}, {"vehicle_records": (none, records.join(known, "message_id", "left_anti").select(*records.columns))})
    return mail.vehicle_versions(history.table("vehicle_records", none))
