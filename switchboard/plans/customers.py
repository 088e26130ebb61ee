"""Jobs on customers: their numbers, contacts and types, and the contacts to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.text import folded_label
from switchboard.operators import customers as c
from switchboard.operators import directory as d
from switchboard.operators.forecast import forecast_contacts as forecast
from switchboard.functions.phones import digits_key, match_key
from switchboard.plans.cleaning import caller_id_label
from switchboard.plans.feeds import Feeds, stored
from switchboard.sources import mail
from switchboard.sources.tables import CLIENT_ACCOUNTS, MAIL_MESSAGES, TRADE_NUMBERS


def client_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Client-list entries united into customers by shared phone numbers, with their calls and abandons."""
    f = Feeds(spark, folder)
    return c.client_customer_groups(f.table(CLIENT_ACCOUNTS), f.unweeked_calls, f.untagged_abandoned, stored)


def vehicle_customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer of the mailed vehicle feed called, got an answer or gave up, and whether they bought."""
    f = Feeds(spark, folder)
    vehicles = stored(mail.latest_customer_vehicles(mail.parse_lines(f.table(MAIL_MESSAGES))), "customer-vehicles")
    return c.vehicle_customer_contacts(vehicles, f.unweeked_calls, f.untagged_abandoned)


def classification_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Calls for each combination of the four ways to tell trade from retail callers, and whether they agree."""
    f = Feeds(spark, folder)
    number = F.col("from_number")
    listed = d.trade_directory_lookup(f.table(TRADE_NUMBERS)).select("match_key", F.lit("trade").alias("listed"))
    clients = d.client_keys(f.table(CLIENT_ACCOUNTS)).withColumn("client", F.lit("trade"))
    # One row for each number before the joins, so that a busy caller weighs no more than others.
    numbers = f.unweeked_calls.groupBy("from_number", "customer_type").agg(F.count(F.lit(1)).alias("n"))
    joined = numbers.withColumn("match_key", match_key(number)).withColumn("key", digits_key(number)).join(listed, "match_key", "left").join(clients, "key", "left")

    def known(label: str):
        return F.when(number.isNotNull(), F.coalesce(label, F.lit("retail")))

    labels = {"by_activity": F.col("customer_type"), "by_caller_id": caller_id_label(number), "by_directory": known("listed"), "by_client_list": known("client")}
    return joined.groupBy(*[folded_label(label).alias(name) for name, label in labels.items()]).agg(F.sum("n").alias("calls")).withColumn(
        "agree", F.size(F.array_distinct(F.array_compact(F.array(*labels)))) <= 1)


def forecast_contacts(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Contacts to expect in each hour of the week after ``as_of``, by default the week up to the latest call."""
    f = Feeds(spark, folder)
    times = stored(f.unweeked_calls.select(F.col("call_start").alias("ts")).unionByName(
        f.untagged_abandoned.select(F.col("call_start").alias("ts"))), "contact-times")
    latest = f.unweeked_calls.select(F.max(F.to_date("call_start"))).scalar()
    return forecast(times, F.lit(as_of).cast("date") if as_of else F.date_sub(latest, 7))
