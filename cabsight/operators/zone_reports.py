"""Reports by pickup and drop-off zone, borough, route and payment method.

Trips are aggregated by zone id first; only those partial rows (bounded by the
number of zone ids, or zone pairs) meet the lookup tables, so no trip is ever
shuffled for a join. Sums are exact decimals, so re-aggregating the partial
rows by borough or service zone gives the same answer as grouping trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.aggregates import (
    mean_from_scaled,
    mean_half_up,
    minutes_from_parts,
    scaled_sum,
    sum_from_scaled,
    sum_half_up,
    unscaled_sum,
)
from cabsight.operators.reports import salted_stats
from cabsight.operators.zones import zone_attributes


def pickup_zone_stats(df: DataFrame, salts: int | None = 16) -> DataFrame:
    """Per pickup zone: trip_count, total_fare, total_revenue and avg_fare =
    total_fare / trip_count, unrounded.

    Sums are exact, so the answer does not depend on how rows are spread over
    tasks. With ``salts`` the aggregate runs in two steps through a salt so
    one zone holding a large share of trips is spread over many reducers.
    """
    measures = {"total_fare": "fare_amount", "total_revenue": "total_amount"}
    out = salted_stats(df, ["PULocationID"], measures, salts)
    return (out.withColumn("avg_fare", F.col("total_fare") / F.col("trip_count"))
            .orderBy("PULocationID"))


def _zone_parts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact per-key parts: trips and scaled sums of fare, distance, tip
    percentage and revenue, which later aggregates add up again exactly."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        scaled_sum("fare_amount").alias("fare"),
        scaled_sum("trip_distance").alias("distance"),
        scaled_sum("tip_percentage").alias("tip_pct"),
        unscaled_sum("tip_percentage").alias("u_tip_pct"),
        F.count("tip_percentage").alias("n_tip_pct"),
        scaled_sum("total_amount").alias("revenue"))


def borough_flow_matrix(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per pickup and drop-off borough pair
    (NULL borough for a zone id without a lookup row)."""
    parts = _zone_parts(df, ["PULocationID", "DOLocationID"])
    pu = zone_attributes(zones, "pickup").select("_zone_key", "pickup_borough")
    do = zone_attributes(zones, "dropoff").select( F.col("_zone_key").alias("_do_key"), "dropoff_borough")
    joined = (parts.join(pu, parts["PULocationID"] == pu["_zone_key"], "left")
              .join(do, parts["DOLocationID"] == do["_do_key"], "left"))
    out = joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trip_count"), F.sum("fare").alias("fare"),
        F.sum("distance").alias("distance"))
    return (out.select("pickup_borough", "dropoff_borough", "trip_count",
                       mean_from_scaled("fare", "trip_count").alias("avg_fare"),
                       mean_from_scaled("distance", "trip_count").alias("avg_distance"))
            .orderBy(F.col("pickup_borough").asc_nulls_first(),
                     F.col("dropoff_borough").asc_nulls_first()))


def top_routes(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (pickup, drop-off) zone pairs, ties to the
    smaller ids, with mean fare and mean minutes (NULL times skipped).

    Expects ``duration_seconds``."""
    routes = df.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        scaled_sum("fare_amount").alias("fare"),
        F.sum("duration_seconds").alias("secs"),
        F.count("duration_seconds").alias("n_secs"))
    order = [F.col("trip_count").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = routes.orderBy(*order).limit(k)
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "PULocationID", "DOLocationID", "trip_count",
                       mean_from_scaled("fare", "trip_count").alias("avg_fare"),
                       minutes_from_parts("secs", "n_secs").alias("avg_minutes"))
            .orderBy("rank"))


def top_zones_per_hour(df: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup hour, the ``k`` pickup zones with most trips (ties to
    the smaller id). The ranking window runs over per-zone counts."""
    counts = df.where(F.col("pickup_hour").isNotNull()).groupBy(
        "pickup_hour", "PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    order = Window.partitionBy("pickup_hour").orderBy(F.col("trip_count").desc(),
                                                       F.col("PULocationID").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("pickup_hour", "rank", "PULocationID", "trip_count")
            .orderBy("pickup_hour", "rank"))


def service_zone_stats(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean fare, mean tip percentage and mean distance by the pickup's
    service zone (NULL, for no lookup row or a NULL service zone, a group)."""
    parts = _zone_parts(df, ["PULocationID"])
    lookup = zone_attributes(zones, "pickup").select("_zone_key", "pickup_service_zone")
    joined = parts.join(lookup, parts["PULocationID"] == lookup["_zone_key"], "left")
    out = joined.groupBy(F.col("pickup_service_zone").alias("service_zone")).agg(
        F.sum("n").alias("trip_count"), F.sum("fare").alias("fare"),
        F.sum("tip_pct").alias("tip_pct"), F.sum("n_tip_pct").alias("n_tip_pct"),
        F.sum("u_tip_pct").alias("u_tip_pct"),
        F.sum("distance").alias("distance"))
    return (out.select("service_zone", "trip_count",
                       mean_from_scaled("fare", "trip_count").alias("avg_fare"),
                       mean_from_scaled("tip_pct", "n_tip_pct", rest="u_tip_pct").alias("avg_tip_pct"),
                       mean_from_scaled("distance", "trip_count").alias("avg_distance"))
            .orderBy(F.col("service_zone").asc_nulls_first()))


def borough_daily_revenue(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    parts = _zone_parts(df, ["pickup_date", "PULocationID"])
    lookup = zone_attributes(zones, "pickup").select("_zone_key", "pickup_borough")
    joined = parts.join(lookup, parts["PULocationID"] == lookup["_zone_key"], "left")
    out = joined.groupBy("pickup_date", "pickup_borough").agg(
        F.sum("n").alias("trip_count"), F.sum("revenue").alias("revenue"))
    return (out.select("pickup_date", "pickup_borough", "trip_count",
                       sum_from_scaled("revenue").alias("total_revenue"))
            .orderBy("pickup_date", F.col("pickup_borough").asc_nulls_first()))


def tip_rate_by_zone(df: DataFrame, zones: DataFrame, min_trips: int = 100) -> DataFrame:
    """Mean tip percentage of card-paid trips per pickup zone with at least
    ``min_trips`` such trips, with the zone's name."""
    card = df.where(F.col("payment_type") == 1)
    per_zone = card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("tip_percentage").alias("avg_tip_pct")).where(
        F.col("trip_count") >= min_trips)
    lookup = zone_attributes(zones, "pickup").select("_zone_key", "pickup_zone")
    return (per_zone.join(lookup, per_zone["PULocationID"] == lookup["_zone_key"], "left")
            .select("PULocationID", F.col("pickup_zone").alias("zone"), "trip_count",
                    "avg_tip_pct")
            .orderBy("PULocationID"))


def airport_trip_stats(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from and to each airport zone (service zone exactly ``Airport``):
    volume, mean fare, mean total and mean minutes. A trip between two
    airports counts under both. Expects ``duration_seconds``."""
    airports = zones.where(F.col("service_zone") == "Airport").select( F.col("LocationID").alias("_airport"))
    ends = df.select(
        F.explode(F.array(
            F.struct(F.col("PULocationID").alias("LocationID"), F.lit("from").alias("direction")),
            F.struct(F.col("DOLocationID").alias("LocationID"), F.lit("to").alias("direction")),
        )).alias("_end"), "fare_amount", "total_amount", "duration_seconds"
    ).select("_end.LocationID", "_end.direction", "fare_amount", "total_amount",
             "duration_seconds")
    at_airports = ends.join(airports, ends["LocationID"] == airports["_airport"], "left_semi")
    return (at_airports.groupBy("LocationID", "direction").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("total_amount").alias("avg_total"),
        minutes_from_parts(F.sum("duration_seconds"), F.count("duration_seconds"))
        .alias("avg_minutes"))
        .orderBy("LocationID", "direction"))


def unmatched_zone_trips(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per end (pickup, dropoff) and zone id that has no lookup row."""
    counts = df.select(
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("end"), F.col("PULocationID").alias("LocationID")),
            F.struct(F.lit("dropoff").alias("end"), F.col("DOLocationID").alias("LocationID")),
        )).alias("_e")).groupBy("_e.end", "_e.LocationID").agg(
        F.count(F.lit(1)).alias("trip_count"))
    known = zones.select(F.col("LocationID").alias("_known"))
    return (counts.join(known, counts["LocationID"] == known["_known"], "left_anti")
            .orderBy("end", F.col("LocationID").asc_nulls_first()))


def revenue_by_payment_method(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip per payment code, with the legend's
    description (NULL for a code it lacks)."""
    per_code = df.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        sum_half_up("total_amount").alias("total_revenue"),
        mean_half_up("tip_amount").alias("avg_tip"))
    legend = payment_types.select(F.col("payment_type").alias("_code"), "description")
    return (per_code.join(legend, per_code["payment_type"] == legend["_code"], "left")
            .select("payment_type", "description", "trip_count", "total_revenue", "avg_tip")
            .orderBy(F.col("payment_type").asc_nulls_first()))
