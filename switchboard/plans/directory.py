"""Trade directory, enrichment and privacy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.config import FUZZY_THRESHOLD
from switchboard.operators import directory as d
from switchboard.operators.abandoned import trade_match_keys
from switchboard.operators.contacts import abandon_id
from switchboard.operators.privacy import name_pseudonym, phone_pseudonym, redact_activity as redact
from switchboard.plans.feeds import Feeds, stored
from switchboard.session import work_path
from switchboard.sources.tables import CLIENT_ACCOUNTS, TRADE_NUMBERS

ENRICHED_COLUMNS = ["call_id", "call_start", "from_number", "customer_type", "week", "call_activity_details"]


def trade_directory_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The trade directory as one name per phone match key, the last row winning."""
    return d.trade_directory_lookup(Feeds(spark, folder).table(TRADE_NUMBERS))


def build_trade_directory(spark: SparkSession, folder: str) -> DataFrame:
    """A trade directory derived from the calls: each trade number's most frequent company name."""
    return d.build_trade_directory(Feeds(spark, folder, activity=True).calls)


def abandoned_trade_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Trade abandons of the report weeks with company name, ranked newest first within each week."""
    f = Feeds(spark, folder)
    return d.abandoned_trade_customers(f.abandoned, d.trade_directory_lookup(f.table(TRADE_NUMBERS)))


def match_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Abandons whose caller is in the trade directory, with weekly counts."""
    f = Feeds(spark, folder)
    return d.match_directory(f.untyped_abandoned, f.table(TRADE_NUMBERS))


def fuzzy_tag_trade(spark: SparkSession, folder: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Abandons tagged trade when their number is at least ``threshold`` similar to a trade caller's."""
    f = Feeds(spark, folder)
    return d.fuzzy_tag_trade(f.untyped_abandoned, trade_match_keys(f.calls), threshold, stored)


def load_enriched_calls(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Calls upgraded to trade by the client list and merged into the stored calls table.

    ``target`` is the stored table's folder; the merged result is written as
    a new version beside it and returned.  Without a target the store starts
    empty.
    """
    f = Feeds(spark, folder, activity=True)
    incoming = d.enrich_from_client_list(f.calls, f.table(CLIENT_ACCOUNTS)).select(*ENRICHED_COLUMNS)
    stored = spark.read.parquet(target) if target else spark.createDataFrame([], incoming.schema)
    merged = merge_call_versions(stored, incoming)
    out = work_path(spark, "enriched_calls")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_call_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge calls on call_id: new ids inserted; stored ids take the incoming week, customer_type
    and call_activity_details (NULLs included) and keep their other columns."""
    s = stored.select(*ENRICHED_COLUMNS).withColumn("_st", F.lit(True))
    i = incoming.select(*ENRICHED_COLUMNS).withColumn("_in", F.lit(True))
    j = s.alias("s").join(i.alias("i"), "call_id", "full")
    replaced = ("week", "customer_type", "call_activity_details")
    cols = []
    for c in ENRICHED_COLUMNS[1:]:
        if c in replaced:
            cols.append(F.when(F.col("i._in"), F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("s._st"), F.col(f"s.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
    return j.select("call_id", *cols)


def pseudonymize_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows with stable short-hash pseudonyms for phone and name."""
    t = Feeds(spark, folder).table(TRADE_NUMBERS)
    return t.select("phone_number", "customer_name", phone_pseudonym(F.col("phone_number")).alias("phone_pseudonym"),
                    name_pseudonym(F.col("customer_name")).alias("name_pseudonym"))


def redact_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Call activity text without phone numbers and people's names; system parties kept."""
    calls = Feeds(spark, folder, activity=True).calls
    return calls.select("call_id", redact(F.col("call_activity_details")).alias("redacted"))


def pseudonymized_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and abandons with pseudonymous phones and redacted activity text."""
    f = Feeds(spark, folder, activity=True)
    c = f.calls.select(F.lit("calls").alias("source"), F.col("call_id").alias("id"),
                       phone_pseudonym(F.col("from_number")).alias("from_number"),
                       phone_pseudonym(F.col("to_number")).alias("to_number"),
                       redact(F.col("call_activity_details")).alias("call_activity_details"))
    a = f.untyped_abandoned.select(F.lit("abandoned").alias("source"), abandon_id().alias("id"),
                           phone_pseudonym(F.col("caller_id")).alias("from_number"),
                           F.lit(None).cast("string").alias("to_number"),
                           F.lit(None).cast("string").alias("call_activity_details"))
    return c.unionByName(a)


def directory_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Trade directory entries whose name differs from the company name callers on that number use."""
    f = Feeds(spark, folder, activity=True)
    return d.directory_drift(d.trade_directory_lookup(f.table(TRADE_NUMBERS)), d.build_trade_directory(f.calls))
