"""Stored tables of the call-centre report, one parquet table per name.

``read_table(spark, folder, name)`` reads ``{folder}/{name}.parquet``.  Raw
export tables keep every value as text, exactly as a CSV reader delivers it,
plus ``src_file`` and ``row_ord`` (file name and 0-based line) for ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LEGS = "call_legs"
RAW_ABANDONED = "abandoned_calls"
TRADE_NUMBERS = "trade_numbers"
CLIENT_ACCOUNTS = "client_accounts"
MAIL_MESSAGES = "mail_messages"
REPORT_PAGES = "report_pages"
WEEK_HISTORY = "week_history"
LOGGED_REPORTS = "logged_reports"
WEEK_SNAPSHOTS = "week_snapshots"
AGENT_PERFORMANCE = "agent_performance"

LEG_EXPORT_COLUMNS = [
    "call_time", "call_id", "from_number", "to_number", "direction", "status",
    "ringing", "talking", "activity", "cost",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a folder."""
    return spark.read.parquet(table_path(folder, name))
