"""Jobs on how callers are served and how their calls run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import flow
from switchboard.operators import service as s
from switchboard.plans.feeds import Feeds


def queue_service_levels(spark: SparkSession, folder: str, seconds: int = 20) -> DataFrame:
    """Share of each queue's callers who got an answer in time or gave up, week by week."""
    f = Feeds(spark, folder, activity=True)
    return s.queue_service_levels(f.unweeked_calls, f.untagged_abandoned, seconds)


def repeat_contacts(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """How often an answered call didn't settle the matter, as the caller made contact again within ``days``."""
    f = Feeds(spark, folder)
    return s.repeat_contacts(f.unweeked_calls, f.untagged_abandoned, days)


def abandon_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How many callers who gave up were spoken to later, who rang whom, and how long it took."""
    f = Feeds(spark, folder)
    return s.abandon_recovery(f.abandoned, f.calls, f.raw_legs)


def call_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How calls move between lines, queues and extensions, and where unanswered ones end."""
    return flow.call_flow(Feeds(spark, folder).raw_legs)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each week's contacts were after each weekly delivery, to tell when a week can be frozen."""
    f = Feeds(spark, folder)
    return flow.late_arrivals(f.raw_legs, f.raw_abandoned)
