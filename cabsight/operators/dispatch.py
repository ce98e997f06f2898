"""Reports for dispatch: where taxis gather or run short, and rides that could share a cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.features import seconds_between
from cabsight.schema import DROPOFF, PICKUP


def hour_start(ts: Column | str) -> Column:
    """First instant of a wall-clock time's hour, the same in every session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.extract(F.lit("SECOND"), c))


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Taxis taken and freed per zone and hour, and their running balance of the day.

    A trip takes a taxi in its pickup zone and hour and frees one in its drop-off zone and hour;
    a missing time leaves out that end. Copies of a record count once. The balance runs over
    hourly counts, so no window holds more than the 24 hours of one zone and date.
    """
    once = trips.select("trip_id", "PULocationID", "DOLocationID", PICKUP, DROPOFF).distinct()
    ends = once.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("zone_id"), hour_start(PICKUP).alias("hour_start"),
                 F.lit(1).alias("taken"), F.lit(0).alias("freed")),
        F.struct(F.col("DOLocationID").alias("zone_id"), hour_start(DROPOFF).alias("hour_start"),
                 F.lit(0).alias("taken"), F.lit(1).alias("freed")))).alias("e")).select("e.*")
    day = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy("hour_start")
    return (ends.where(F.col("hour_start").isNotNull()).groupBy("zone_id", "hour_start")
            .agg(F.sum("taken").alias("taken"), F.sum("freed").alias("freed"))
            .withColumn("net", F.col("freed") - F.col("taken"))
            .withColumn("day_balance", F.sum("net").over(day)))


def shared_ride_potential(trips: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Rides that each route could save if two trips starting close together shared a cab.

    Trips of a route whose pickups follow each other within ``window_minutes`` form a run. In a
    run of n trips, n // 2 pairs of neighbours can share, and no pairing saves more. Trips are
    first counted per pickup time, so a busy route's window is bounded by the seconds of the
    period and not by its trips. Copies of a record count once.
    """
    route = ["PULocationID", "DOLocationID"]
    starts = (trips.where(F.col(PICKUP).isNotNull()).select("trip_id", *route, PICKUP).distinct()
              .groupBy(*route, PICKUP).agg(F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*route).orderBy(PICKUP)
    gap = seconds_between(F.lag(PICKUP).over(in_order), F.col(PICKUP))
    opens = F.when(gap <= 60 * window_minutes, 0).otherwise(1)
    runs = (starts.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
            .groupBy(*route, "_run").agg(F.sum("n").alias("n")))
    return runs.groupBy(*route).agg(
        F.sum("n").alias("trip_count"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable_trips"),
        F.sum(F.floor(F.col("n") / 2).cast("long")).alias("saved_rides"))
