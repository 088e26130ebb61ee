"""Report-week measures over the cleaned calls and abandons.

Every measure is a grouped aggregate with map-side partial aggregation.
Zero-filled cells come from a small literal grid of report weeks and labels
(at most a few dozen rows) joined to the aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.config import JOURNEY_MARKERS, OUT_OF_HOURS_SIGNIFICANT
from switchboard.functions.phones import match_key
from switchboard.functions.text import terminator_kind
from switchboard.operators.contacts import all_contacts
from switchboard.operators.weeks import business_period

REPORT_WEEKS = (1, 2)
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
ENDINGS = ("Customer", "Agent", "System", "Unknown")


def grid(spark: SparkSession, name: str, values, weeks=REPORT_WEEKS) -> DataFrame:
    """(week, name) cells for the report weeks; ``values`` None gives week cells only."""
    if values is None:
        return spark.createDataFrame([(w,) for w in weeks], "week int")
    return spark.createDataFrame([(w, v) for w in weeks for v in values], f"week int, {name} string")


def fill(cells: DataFrame, agg: DataFrame, keys, zero_cols=(), keep_cols=()) -> DataFrame:
    """Left-join an aggregate onto its cell grid; ``zero_cols`` become 0 when absent."""
    joined = cells.join(agg, list(keys), "left")
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero_cols],
        *[F.col(c) for c in keep_cols],
    )


def report_weeks(df: DataFrame) -> DataFrame:
    return df.where(F.col("week").isin(*REPORT_WEEKS))


def avg_wait_talk(calls: DataFrame) -> DataFrame:
    """Calls, mean ring and mean talk seconds per report week and type, zero-talk calls included."""
    agg = report_weeks(calls).groupBy("week", "customer_type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("ringing_total_sec").alias("avg_ring_sec"),
        F.avg("talking_total_sec").alias("avg_talk_sec"),
    )
    cells = grid(calls.sparkSession, "customer_type", ("retail", "trade"))
    return fill(cells, agg, ["week", "customer_type"], ["calls"], ["avg_ring_sec", "avg_talk_sec"])


def weekday_abandonment(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Per report week and weekday: abandons with wait spread, answered and other calls, total contacts."""
    a = report_weeks(abandoned).groupBy("week", F.date_format("call_start", "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("abandoned"),
        F.min("wait_sec").alias("min_wait_sec"),
        F.avg("wait_sec").alias("avg_wait_sec"),
        F.max("wait_sec").alias("max_wait_sec"),
    )
    c = report_weeks(calls).groupBy("week", "day_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("is_answered").alias("answered"),
    )
    cells = grid(calls.sparkSession, "day_name", DAY_NAMES)
    out = cells.join(a, ["week", "day_name"], "left").join(c, ["week", "day_name"], "left")
    z = {k: F.coalesce(F.col(k), F.lit(0)).cast("bigint") for k in ("abandoned", "calls", "answered")}
    return out.select(
        "week", "day_name", z["abandoned"].alias("abandoned"),
        F.col("min_wait_sec").cast("bigint").alias("min_wait_sec"), "avg_wait_sec",
        F.col("max_wait_sec").cast("bigint").alias("max_wait_sec"),
        z["calls"].alias("calls"), z["answered"].alias("answered"),
        (z["calls"] - z["answered"]).alias("other"), (z["calls"] + z["abandoned"]).alias("total"),
    )


def most_common(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key, the smallest on ties, in two partial aggregations."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(F.col("_n"), -F.col(value))).alias(out)
    )


def weekday_wait_mode(abandoned: DataFrame, dedup_legs: DataFrame) -> DataFrame:
    """Per week and weekday with any contact: abandon waits in minutes and status-deduplicated leg totals."""
    ab = report_weeks(abandoned).withColumn("day_name", F.date_format("call_start", "EEEE"))
    a = ab.groupBy("week", "day_name").agg(
        F.count(F.lit(1)).alias("abandoned"),
        (F.min("wait_sec") / 60.0).alias("min_wait_min"),
        (F.max("wait_sec") / 60.0).alias("max_wait_min"),
    )
    mode = most_common(ab, ["week", "day_name"], "wait_sec", "mode_sec").select(
        "week", "day_name", (F.col("mode_sec") / 60.0).alias("mode_wait_min"))
    legs = report_weeks(dedup_legs).withColumn("day_name", F.date_format("call_time", "EEEE"))
    lg = legs.groupBy("week", "day_name").agg(
        F.count(F.lit(1)).alias("total_legs"), F.count_if(F.col("status") == "Answered").alias("answered_legs"),
    )
    out = a.join(mode, ["week", "day_name"], "left").join(lg, ["week", "day_name"], "full")
    return out.select(
        "week", "day_name", F.coalesce("abandoned", F.lit(0)).cast("bigint").alias("abandoned"),
        "min_wait_min", "mode_wait_min", "max_wait_min",
        F.coalesce("total_legs", F.lit(0)).cast("bigint").alias("total_legs"),
        F.coalesce("answered_legs", F.lit(0)).cast("bigint").alias("answered_legs"),
    )


def time_to_abandon(abandoned: DataFrame) -> DataFrame:
    """Per report week: abandons, mean wait, and the busiest date's count (earliest on ties)."""
    ab = report_weeks(abandoned)
    per_day = ab.groupBy("week", F.to_date("call_start").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    peak = per_day.groupBy("week").agg(
        F.max("n").alias("peak_day_count"),
        F.max_by(F.col("d"), F.struct(F.col("n"), -F.unix_date(F.col("d")))).alias("peak_day"),
    )
    totals = ab.groupBy("week").agg(F.count(F.lit(1)).alias("abandons"), F.avg("wait_sec").alias("avg_wait_sec"))
    cells = grid(abandoned.sparkSession, None, None)
    out = cells.join(totals, "week", "left").join(peak, "week", "left")
    return out.select(
        "week", F.coalesce("abandons", F.lit(0)).cast("bigint").alias("abandons"), "avg_wait_sec",
        F.coalesce("peak_day_count", F.lit(0)).cast("bigint").alias("peak_day_count"), "peak_day",
    )


def journey_counts(calls: DataFrame) -> DataFrame:
    """Per report week: calls, and calls whose activity mentions a queue, out-of-office or the voice agent."""
    text = F.lower(F.col("call_activity_details"))
    agg = report_weeks(calls).groupBy("week").agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count_if(text.contains(marker)).alias(name) for name, marker in JOURNEY_MARKERS.items()],
    )
    cells = grid(calls.sparkSession, None, None)
    return fill(cells, agg, ["week"], ["calls", *JOURNEY_MARKERS])


def termination_counts(calls: DataFrame) -> DataFrame:
    """Per report week: calls ended by customer, agent, system or unknown, zero-filled."""
    agg = (report_weeks(calls).withColumn("ended_by", terminator_kind(F.col("call_activity_details")))
           .groupBy("week", "ended_by").agg(F.count(F.lit(1)).alias("calls")))
    cells = grid(calls.sparkSession, "ended_by", ENDINGS)
    return fill(cells, agg, ["week", "ended_by"], ["calls"])


def agent_availability(abandoned: DataFrame) -> DataFrame:
    """Per report week: abandons by agent state and zero polling; logged-out ones split by opening hours."""
    period = business_period(F.col("call_start"))
    out = F.col("agent_state") == "Logged Out"
    agg = report_weeks(abandoned).groupBy("week").agg(
        F.count_if(F.col("agent_state") == "Logged In").alias("logged_in"),
        F.count_if(out).alias("logged_out"),
        F.count_if(F.col("polling_attempts") == 0).alias("zero_polling"),
        F.count_if(out & (period == "before")).alias("out_before"),
        F.count_if(out & (period == "during")).alias("out_during"),
        F.count_if(out & (period == "after")).alias("out_after"),
    )
    cells = grid(abandoned.sparkSession, None, None)
    return fill(cells, agg, ["week"],
                ["logged_in", "logged_out", "zero_polling", "out_before", "out_during", "out_after"])


def out_of_hours(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Per report week: contacts of both feeds before opening, after closing, and their sum."""
    contacts = report_weeks(all_contacts(calls, abandoned)).where(F.col("ts").isNotNull())
    period = business_period(F.col("ts"))
    agg = contacts.groupBy("week").agg(
        F.count_if(period == "before").alias("before"), F.count_if(period == "after").alias("after"),
    )
    filled = fill(grid(calls.sparkSession, None, None), agg, ["week"], ["before", "after"])
    total = F.col("before") + F.col("after")
    return filled.select("week", "before", "after", total.alias("out_of_hours"),
                         (total > OUT_OF_HOURS_SIGNIFICANT).alias("significant"))


def talk_time_stats(calls: DataFrame) -> DataFrame:
    """Answered calls per report week and type: count, sum, mean, exact median, min, max, and the retail-trade gap."""
    answered = report_weeks(calls).where(F.col("is_answered"))
    agg = answered.groupBy("week", "customer_type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("talking_total_sec").alias("total_sec"),
        F.avg("talking_total_sec").alias("mean_sec"),
        F.median("talking_total_sec").alias("median_sec"),
        F.min("talking_total_sec").alias("min_sec"),
        F.max("talking_total_sec").alias("max_sec"),
    )
    cells = grid(calls.sparkSession, "customer_type", ("retail", "trade"))
    filled = fill(cells, agg, ["week", "customer_type"], ["calls", "total_sec"],
                  ["mean_sec", "median_sec", "min_sec", "max_sec"])
    gaps = agg.groupBy("week").agg(
        F.abs(F.max(F.when(F.col("customer_type") == "retail", F.col("mean_sec")))
              - F.max(F.when(F.col("customer_type") == "trade", F.col("mean_sec")))).alias("gap_sec")
    )
    return filled.join(gaps, "week", "left").select(
        "week", "customer_type", "calls", "total_sec", "mean_sec", F.col("median_sec").cast("double").alias("median_sec"),
        F.col("min_sec").cast("bigint").alias("min_sec"), F.col("max_sec").cast("bigint").alias("max_sec"), "gap_sec",
    )


def abandonment_profile(abandoned: DataFrame) -> DataFrame:
    """Counts by queue, position, polling attempts and agent state, plus wait distribution statistics.

    The four dimension counts come from one pass: each abandon is expanded
    into four (dimension, value) rows and counted with partial aggregation.
    """
    dims = abandoned.select(F.explode(F.array(
        F.struct(F.lit("queue").alias("dimension"), F.col("queue").alias("value")),
        F.struct(F.lit("position").alias("dimension"), F.col("position").cast("string").alias("value")),
        F.struct(F.lit("polling_attempts").alias("dimension"), F.col("polling_attempts").cast("string").alias("value")),
        F.struct(F.lit("agent_state").alias("dimension"), F.col("agent_state").alias("value")),
    )).alias("d")).select("d.*")
    counts = dims.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "measure", F.lit(None).cast("double"))
    w = F.col("wait_sec")
    stats = [
        ("mean_position", F.avg("position")),
        ("mean_polling", F.avg("polling_attempts")),
        ("wait_count", F.count(w)),
        ("wait_mean", F.avg(w)),
        ("wait_stddev", F.stddev_samp(w)),
        ("wait_min", F.min(w)),
        ("wait_q1", F.percentile(w, 0.25)),
        ("wait_median", F.percentile(w, 0.5)),
        ("wait_q3", F.percentile(w, 0.75)),
        ("wait_max", F.max(w)),
    ] + [(f"mean_wait_position_{k}", F.avg(F.when(F.col("position") == k, w))) for k in range(1, 11)]
    one = abandoned.agg(*[expr.cast("double").alias(name) for name, expr in stats])
    stat_rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("value"), F.col(name).alias("measure")) for name, _ in stats
    ])).alias("s")).select(
        F.lit("stat").alias("dimension"), "s.value", F.lit(None).cast("bigint").alias("count"), "s.measure")
    return counts.unionByName(stat_rows)


def week_crosstab(calls: DataFrame) -> DataFrame:
    """Per week present (1, 2, 3): counts by type and by answered, with first and last call time."""
    return calls.groupBy("week").agg(
        F.count_if(F.col("customer_type") == "retail").alias("retail"),
        F.count_if(F.col("customer_type") == "trade").alias("trade"),
        F.count_if(F.col("is_answered")).alias("answered"),
        F.count_if(~F.col("is_answered")).alias("not_answered"),
        F.min("call_start").alias("first_ts"),
        F.max("call_start").alias("last_ts"),
    )


def busiest_hours(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Report-week contacts per week, weekday and hour: calls, answered, abandoned and total.

    Only cells with a contact appear.  Both feeds are counted with partial
    aggregation and the two small per-cell results are joined.
    """
    def cells(df: DataFrame) -> DataFrame:
        ts = F.col("call_start")
        return report_weeks(df).where(ts.isNotNull()).drop("day_name").select(
            "*", F.date_format(ts, "EEEE").alias("day_name"), F.weekday(ts).alias("weekday"),
            F.hour(ts).alias("hour"))

    keys = ["week", "day_name", "weekday", "hour"]
    c = cells(calls).groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"),
                                         F.count_if(F.col("is_answered")).alias("answered"))
    a = cells(abandoned).groupBy(*keys).agg(F.count(F.lit(1)).alias("abandoned"))
    j = c.join(a, keys, "full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "week", "day_name", F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"),
        F.coalesce("calls", zero).alias("calls"), F.coalesce("answered", zero).alias("answered"),
        F.coalesce("abandoned", zero).alias("abandoned"),
        (F.coalesce("calls", zero) + F.coalesce("abandoned", zero)).alias("total"))


def repeat_abandoners(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Per report week and customer type: callers who abandoned two or more times, and how many got through.

    A caller is a phone match key (empty and 'anonymous' left out).  Both
    feeds are first reduced to one row per (week, key) — the abandons' count,
    first time and type, the latest answered call — so a heavy caller is one
    row on each side of the join.  got_through counts repeat abandoners with
    an answered call in the same week after their first abandon.
    """
    ab = (report_weeks(abandoned).withColumn("key", match_key(F.col("caller_id")))
          .where(F.col("key").isNotNull() & ~F.col("key").isin("", "anonymous") & F.col("call_start").isNotNull()))
    per_caller = ab.groupBy("week", "key").agg(
        F.count(F.lit(1)).alias("abandons"), F.min("call_start").alias("first_abandon"),
        F.max(F.col("customer_type") == "trade").alias("is_trade"))
    repeat = per_caller.where(F.col("abandons") >= 2)
    answered = (report_weeks(calls).where(F.col("is_answered"))
                .withColumn("key", match_key(F.col("from_number")))
                .where(F.col("key").isNotNull() & ~F.col("key").isin("", "anonymous"))
                .groupBy("week", "key").agg(F.max("call_start").alias("last_answered")))
    j = repeat.join(answered, ["week", "key"], "left")
    typed = j.withColumn("customer_type", F.when(F.col("is_trade"), F.lit("trade")).otherwise(F.lit("retail")))
    counts = typed.groupBy("week", "customer_type").agg(
        F.count(F.lit(1)).alias("repeat_callers"), F.sum("abandons").alias("repeat_abandons"),
        F.count_if(F.col("last_answered") > F.col("first_abandon")).alias("got_through"))
    grid = weekly_type_grid(calls.sparkSession)
    zero = F.lit(0).cast("bigint")
    return grid.join(counts, ["week", "customer_type"], "left").select(
        "week", "customer_type", F.coalesce("repeat_callers", zero).cast("bigint").alias("repeat_callers"),
        F.coalesce("repeat_abandons", zero).cast("bigint").alias("repeat_abandons"),
        F.coalesce("got_through", zero).cast("bigint").alias("got_through"))


def weekly_type_grid(spark: SparkSession) -> DataFrame:
    """The four (week 1-2, retail/trade) cells."""
    return spark.createDataFrame([(w, t) for w in (1, 2) for t in ("retail", "trade")], "week int, customer_type string")
