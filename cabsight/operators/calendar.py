"""Reports over calendar time: days, months, rolling windows and the week grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.functions.aggregates import mean_half_up, sum_half_up
from cabsight.schema import PICKUP


def daily_revenue(df: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, tips and mean fare, rounded half up."""
    return (df.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        sum_half_up("total_amount").alias("total_revenue"),
        sum_half_up("tip_amount").alias("total_tips"),
        mean_half_up("fare_amount").alias("avg_fare"))
        .orderBy("pickup_date"))


def daily_trips_rolling(df: DataFrame, days: int = 7) -> DataFrame:
    """Per pickup date with trips: the day's count and the trips over the
    ``days`` calendar days ending that date (days without trips add 0).

    Each daily count is sent to the ``days`` dates whose window contains it
    and summed there: one distributed aggregate over the daily table, with no
    window over a single partition.
    """
    daily = df.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_lag"), "pickup_date", "n"
    ).select(F.date_add("pickup_date", F.col("_lag")).alias("pickup_date"), "_lag", "n")
    out = spread.groupBy("pickup_date").agg(
        F.sum(F.when(F.col("_lag") == 0, F.col("n"))).alias("trip_count"),
        F.sum("n").alias(f"trips_{days}d"))
    return (out.where(F.col("trip_count").isNotNull())
            .withColumn(f"avg_{days}d", F.col(f"trips_{days}d") / F.lit(float(days)))
            .orderBy("pickup_date"))


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per pickup year and month: trips, revenue, mean fare and mean distance."""
    return (df.groupBy(F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 sum_half_up("total_amount").alias("total_revenue"),
                 mean_half_up("fare_amount").alias("avg_fare"),
                 mean_half_up("trip_distance").alias("avg_distance"))
            .orderBy("pickup_year", "pickup_month"))


def hour_weekday_heatmap(df: DataFrame) -> DataFrame:
    """All 168 day-of-week (1 = Sunday) and hour cells: trips (0 when empty)
    and mean fare (NULL when empty)."""
    cells = df.groupBy("pickup_dayofweek", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("fare_amount").alias("avg_fare"))
    # The grid and the cell counts both hold at most 7 * 24 rows.
    grid = df.sparkSession.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("pickup_dayofweek"),
        (F.col("id") % 24).cast("int").alias("pickup_hour"))
    return (grid.join(F.broadcast(cells), ["pickup_dayofweek", "pickup_hour"], "left")
            .select("pickup_dayofweek", "pickup_hour",
                    F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
                    "avg_fare")
            .orderBy("pickup_dayofweek", "pickup_hour"))
