"""Forecast contacts hour by hour from the same hours of earlier weeks.

An hour of the week is expected to bring the mean of its last few weeks.  How
many weeks to look back is learned from the history: the number that would have
forecast its latest weeks best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 7 * 24
# Numbers of weeks that are tried, and latest weeks on which they are tried.
SPANS = (1, 2, 3, 4, 6, 8, 12)
TRIALS = 4


def mean_of(weeks: Column, first: Column | int, span: int) -> Column:
    """Mean of ``span`` weekly counts from place ``first`` (1: the newest) on, or of as many as there are."""
    some = F.slice(weeks, first, span)
    return F.coalesce(F.try_divide(F.aggregate(some, F.lit(0.0), lambda total, n: total + n), F.size(some)), F.lit(0.0))


def forecast_contacts(times: DataFrame, as_of: Column) -> DataFrame:
    """``hour_start``, ``forecast`` and ``actual`` for the 168 hours after the day ``as_of``.

    ``times`` has the time ``ts`` of every contact.  Only contacts up to the
    end of ``as_of`` take part in the forecast; without any it is 0.
    ``actual`` is NULL after the day of the latest contact.
    """
    hourly = times.where("ts is not null").groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    ends = hourly.agg(F.min("day").alias("first"), F.max("day").alias("last")).withColumn("as_of", as_of)
    known = hourly.crossJoin(F.broadcast(ends))
    back = F.datediff("as_of", "day")
    slots = times.sparkSession.range(HOURS).select(F.col("id").cast("int").alias("slot")).crossJoin(F.broadcast(ends))

    # Hours of the week count from the day after as_of; only whole weeks take part.
    slot = F.pmod(6 - back, F.lit(7)) * 24 + F.col("hour")
    full = F.greatest(F.floor((F.datediff("as_of", "first") + 1) / 7), F.lit(0)).cast("int")
    past = known.where(back >= 0).groupBy(slot.cast("int").alias("slot")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.floor(back / 7).cast("int"), "n"))).alias("by_week"))
    weeks = F.transform(F.slice(F.sequence(F.lit(0), full), 1, full), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0)).cast("double"))
    history = slots.join(past, "slot", "left").withColumn("weeks", F.when(full > 0, weeks).otherwise(F.array().cast("array<double>")))

    def missed(span: int) -> Column:
        trials = F.slice("weeks", 1, F.least(F.lit(TRIALS), F.greatest(F.size("weeks") - 1, F.lit(0))))
        return F.sum(F.aggregate(F.transform(trials, lambda n, i: F.pow(n - mean_of(F.col("weeks"), i + 2, span), 2)), F.lit(0.0), lambda a, b: a + b))

    best = history.agg(F.array_min(F.array(*[F.struct(missed(s).alias("missed"), F.lit(s).alias("span")) for s in SPANS]))["span"].alias("span"))
    expected = F.element_at(F.create_map(*[x for s in SPANS for x in (F.lit(s), mean_of(F.col("weeks"), 1, s))]), F.col("span"))
    came = known.where(back.between(-7, -1)).select(((-back - 1) * 24 + F.col("hour")).cast("int").alias("slot"), "n")
    day = F.date_add("as_of", F.floor(F.col("slot") / 24).cast("int") + 1)
    return history.crossJoin(F.broadcast(best)).join(came, "slot", "left").select(
        (day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("slot") % 24)).alias("hour_start"), expected.alias("forecast"),
        F.when(day <= F.col("last"), F.coalesce("n", F.lit(0))).cast("bigint").alias("actual"))
