"""Weekly volumes and abandonment rates of the two report weeks.

Detail rows are first reduced to at most four (week, type) groups with a
partial aggregation; subtotals are then a cube over those few rows, so the
detail data is never expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.rates import half_up_percent

REPORT_WEEKS = (1, 2)
CUSTOMER_TYPES = ("retail", "trade")


def week_type_counts(calls: DataFrame, abandoned: DataFrame, weeks=REPORT_WEEKS) -> DataFrame:
    """calls, answered and abandoned per (week, customer_type) of the report weeks."""
    c = (
        calls.where(F.col("week").isin(*weeks))
        .groupBy("week", "customer_type")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_answered")).alias("answered"))
        .withColumn("abandoned", F.lit(0).cast("bigint"))
    )
    a = (
        abandoned.where(F.col("week").isin(*weeks))
        .groupBy("week", "customer_type")
        .agg(F.count(F.lit(1)).alias("abandoned"))
        .withColumn("calls", F.lit(0).cast("bigint"))
        .withColumn("answered", F.lit(0).cast("bigint"))
    )
    return c.unionByName(a)


def cell_grid(spark: SparkSession, weeks=REPORT_WEEKS, types=CUSTOMER_TYPES, subtotals: bool = True) -> DataFrame:
    """All (week, customer_type) cells of the report, NULL standing for 'all' when subtotals."""
    wk = list(weeks) + ([None] if subtotals else [])
    ty = list(types) + ([None] if subtotals else [])
    rows = [(w, t) for w in wk for t in ty]
    return spark.createDataFrame(rows, "week int, customer_type string")


def _fill(grid: DataFrame, agg: DataFrame, measures) -> DataFrame:
    joined = grid.join(
        F.broadcast(agg.withColumnRenamed("week", "_w").withColumnRenamed("customer_type", "_t")),
        grid["week"].eqNullSafe(F.col("_w")) & grid["customer_type"].eqNullSafe(F.col("_t")),
        "left",
    )
    return joined.select(
        "week", "customer_type", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def weekly_volumes(calls: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Calls, answered, abandoned and total per week and type, with week, type and overall subtotals.

    All nine cells (weeks 1, 2, both; retail, trade, both) appear, zero-filled.
    total = calls + abandoned.
    """
    spark = calls.sparkSession
    counts = week_type_counts(calls, abandoned)
    cubed = counts.cube("week", "customer_type").agg(
        F.sum("calls").alias("calls"), F.sum("answered").alias("answered"), F.sum("abandoned").alias("abandoned")
    )
    filled = _fill(cell_grid(spark), cubed, ["calls", "answered", "abandoned"])
    return filled.withColumn("total", F.col("calls") + F.col("abandoned"))


def abandonment_rates(volumes: DataFrame) -> DataFrame:
    """rate = 100 * abandoned / (calls + abandoned), half-up to one decimal, 0.0 when empty."""
    return volumes.select(
        "week", "customer_type", "calls", "abandoned",
        half_up_percent(F.col("abandoned"), F.col("calls") + F.col("abandoned")).alias("rate"),
    )
