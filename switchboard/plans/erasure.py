"""The job that erases callers from all raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.phones import match_key, strip_float_residue
from switchboard.operators import erasure as e
from switchboard.plans.feeds import Feeds
from switchboard.session import work_path
from switchboard.sources import mail
from switchboard.sources.tables import CLIENT_ACCOUNTS, MAIL_MESSAGES, RAW_ABANDONED, RAW_LEGS, TRADE_NUMBERS, table_path

EXAMPLE_NUMBER = "01 100 0100"


def first_customer_numbers(feeds: Feeds) -> list[str]:
    """Telephone numbers of the customer with the smallest number in the mailed feed."""
    vehicles = mail.latest_customer_vehicles(mail.parse_lines(feeds.table(MAIL_MESSAGES)))
    per_customer = vehicles.groupBy("customer_number").agg(F.collect_set("telephone_number").alias("numbers"))
    first = per_customer.orderBy("customer_number").first()
    return first["numbers"] if first else []


def erase_callers(spark: SparkSession, folder: str, numbers: Sequence[str] | None = None, target: str | None = None) -> DataFrame:
    """Write copies of the raw tables without ``numbers`` and what is stored about their owners; return what changed.

    The copies go to ``target``, by default a new folder; the tables stay as
    they are.  Without ``numbers``, an example is erased: EXAMPLE_NUMBER and
    those of the mailed feed's first customer.
    """
    f = Feeds(spark, folder)
    if numbers is None:
        numbers = [EXAMPLE_NUMBER, *first_customer_numbers(f)]
    written = spark.createDataFrame([(n,) for n in numbers], "number string")
    listed = e.Listed([r[0] for r in written.select(match_key(strip_float_residue(F.col("number")))).collect()])
    marked = {
        RAW_LEGS: e.erase_from_legs(f.raw_legs, listed),
        RAW_ABANDONED: e.erase_from_abandons(f.raw_abandoned, listed),
        TRADE_NUMBERS: e.erase_rows(f.table(TRADE_NUMBERS), listed, "phone_number"),
        CLIENT_ACCOUNTS: e.erase_rows(f.table(CLIENT_ACCOUNTS), listed, "account_telephone_number", "sales_telephone_number", "mobile_number"),
        MAIL_MESSAGES: e.erase_from_mail(f.table(MAIL_MESSAGES), listed),
    }
    base, counts = target or work_path(spark, "erased"), []
    for name, rows in marked.items():
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("before"), F.count_if("gone").alias("removed"), F.count_if("changed").alias("changed")).where(
            "not gone").drop("gone", "changed").write.parquet(table_path(base, name))
        counts.append((name, *[seen.get[c] for c in ("before", "removed", "changed")]))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint")
