"""Customers behind phone numbers: who shares one, and how often each called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.phones import match_key, strip_float_residue
from switchboard.functions.text import trim_space
from switchboard.operators.components import connected

CLIENT_PHONES = ["account_telephone_number", "sales_telephone_number", "mobile_number"]


def number_key(phone: Column) -> Column:
    """The key under which a number of any style is known; NULL for one that names nobody."""
    key = match_key(strip_float_residue(phone))
    return F.when(~key.isin("", "anonymous"), key)


def contacts_by_key(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Calls, answered calls, abandons and the time of the last of them, for every number."""
    both = calls.select(number_key(F.col("from_number")).alias("key"), "call_start", F.lit(1).alias("call"), F.col("is_answered").cast("int").alias("answer"),
                        F.lit(0).alias("abandon")).unionByName(
        abandoned.select(number_key(F.col("caller_id")).alias("key"), "call_start", F.lit(0).alias("call"), F.lit(0).alias("answer"), F.lit(1).alias("abandon")))
    return both.where("key is not null").groupBy("key").agg(
        F.sum("call").alias("calls"), F.sum("answer").alias("answered"), F.sum("abandon").alias("abandons"), F.max("call_start").alias("last_contact"))


def per_customer(numbers: DataFrame, customer: str, contacts: DataFrame) -> DataFrame:
    """The contacts of all numbers of each customer, zeros included; ``numbers`` has each of a customer's keys once."""
    counts = ("calls", "answered", "abandons")
    return numbers.join(contacts, "key", "left").groupBy(customer).agg(
        F.count("key").alias("phones"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("last_contact").alias("last_contact"))


def client_customer_groups(clients: DataFrame, calls: DataFrame, abandoned: DataFrame, store) -> DataFrame:
    """Client-list rows united into customers by the phone numbers that they share, directly or through others.

    A customer is known by its smallest number key.  Rows without a usable
    number are left out, and names never link rows.  ``store`` writes a table
    and reads it back.
    """
    keys = F.array_compact(F.array_distinct(F.array(*[number_key(F.col(c)) for c in CLIENT_PHONES])))
    rows = store(clients.select(trim_space(F.col("customer_name")).alias("name"), keys.alias("keys")).where("size(keys) > 0"), "client-keys")
    first = F.col("keys")[0]
    numbers = store(connected(rows.select(first.alias("a"), F.explode("keys").alias("b")), store).select(
        F.col("node").alias("key"), F.col("root").alias("customer_key")), "customer-numbers")
    names = rows.where("name <> ''").select(first.alias("key"), "name").distinct().join(numbers, "key").groupBy("customer_key").agg(
        F.array_sort(F.collect_set("name")).alias("names"))
    return per_customer(numbers, "customer_key", contacts_by_key(calls, abandoned)).join(names, "customer_key", "left").select(
        "customer_key", "phones", F.coalesce("names", F.array().cast("array<string>")).alias("names"), "calls", "answered", "abandons")


def vehicle_customer_contacts(vehicles: DataFrame, calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Contacts of every customer of the vehicle feed over all their numbers, and whether they bought.

    Customers who share a number each get its contacts.
    """
    customers = vehicles.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("vehicles"), F.bool_or(F.col("invoice_date").isNotNull()).alias("bought"))
    numbers = vehicles.select("customer_number", number_key(F.col("telephone_number")).alias("key")).distinct()
    return customers.join(per_customer(numbers, "customer_number", contacts_by_key(calls, abandoned)), "customer_number").select(
        "customer_number", "vehicles", "bought", "calls", "answered", "abandons", "last_contact")
