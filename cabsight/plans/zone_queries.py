"""Analyses by zone, borough, route and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators import distribution, zone_reports
from cabsight.operators.zones import join_zones
from cabsight.plans import sql_text as q
from cabsight.plans.common import analysis_trips
from cabsight.sources.tables import read_payment_types, read_zones

_T = q.features_cte()
_TP = q.features_cte(where=f"{q.VALID} AND tpep_pickup_datetime IS NOT NULL")


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean distance per pickup and drop-off borough pair."""
    return zone_reports.borough_flow_matrix(analysis_trips(spark, folder), read_zones(spark, folder))


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {_T} SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
  COUNT(*) AS trip_count, {q.mean2('t.fare_amount')} AS avg_fare,
  {q.mean2('t.trip_distance')} AS avg_distance
FROM t LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""


def top_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most travelled zone pairs with their mean fare and duration."""
    return zone_reports.top_routes(analysis_trips(spark, folder), k)


TOP_ROUTES_SQL = f"""
WITH {_T}, r AS (SELECT PULocationID, DOLocationID, COUNT(*) AS trip_count,
  {q.mean2('fare_amount')} AS avg_fare, {q.minutes2('duration_seconds')} AS avg_minutes
  FROM t GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, PULocationID, DOLocationID)
  AS INTEGER) AS rank, * FROM r ORDER BY rank LIMIT 20"""


def top_zones_per_hour(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three busiest pickup zones of each pickup hour."""
    return zone_reports.top_zones_per_hour(analysis_trips(spark, folder), k)


TOP_ZONES_PER_HOUR_SQL = f"""
WITH {_TP}, c AS (SELECT pickup_hour, PULocationID, COUNT(*) AS trip_count FROM t GROUP BY 1, 2),
r AS (SELECT pickup_hour, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_hour
        ORDER BY trip_count DESC, PULocationID) AS INTEGER) AS rank, PULocationID, trip_count
      FROM c)
SELECT * FROM r WHERE rank <= 3 ORDER BY pickup_hour, rank"""


def service_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare, tip percentage and distance by pickup service zone."""
    return zone_reports.service_zone_stats(analysis_trips(spark, folder), read_zones(spark, folder))


SERVICE_ZONE_STATS_SQL = f"""
WITH {_T} SELECT z.service_zone, COUNT(*) AS trip_count, {q.mean2('t.fare_amount')} AS avg_fare,
  {q.mean2('t.tip_percentage')} AS avg_tip_pct, {q.mean2('t.trip_distance')} AS avg_distance
FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def borough_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per calendar day and pickup borough."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return zone_reports.borough_daily_revenue(trips, read_zones(spark, folder))


BOROUGH_DAILY_REVENUE_SQL = f"""
WITH {_TP} SELECT t.pickup_date, z.Borough AS pickup_borough, COUNT(*) AS trip_count,
  {q.sum2('t.total_amount')} AS total_revenue
FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""


def tip_rate_by_zone(spark: SparkSession, folder: str, min_trips: int = 100) -> DataFrame:
    """Mean tip percentage of card-paid trips per pickup zone with enough trips."""
    return zone_reports.tip_rate_by_zone(analysis_trips(spark, folder), read_zones(spark, folder),
                                         min_trips)


TIP_RATE_BY_ZONE_SQL = f"""
WITH {_T}, c AS (SELECT PULocationID, COUNT(*) AS trip_count,
  {q.mean2('tip_percentage')} AS avg_tip_pct FROM t WHERE payment_type = 1
  GROUP BY PULocationID HAVING COUNT(*) >= 100)
SELECT c.PULocationID, z.Zone AS zone, c.trip_count, c.avg_tip_pct
FROM c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID ORDER BY 1"""


def airport_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from and to each airport zone with mean fare, total and duration."""
    return zone_reports.airport_trip_stats(analysis_trips(spark, folder), read_zones(spark, folder))


AIRPORT_TRIP_STATS_SQL = f"""
WITH {_T}, e AS (
  SELECT PULocationID AS LocationID, 'from' AS direction, fare_amount, total_amount,
         duration_seconds FROM t
  UNION ALL
  SELECT DOLocationID, 'to', fare_amount, total_amount, duration_seconds FROM t)
SELECT LocationID, direction, COUNT(*) AS trip_count, {q.mean2('fare_amount')} AS avg_fare,
  {q.mean2('total_amount')} AS avg_total, {q.minutes2('duration_seconds')} AS avg_minutes
FROM e WHERE LocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport')
GROUP BY 1, 2 ORDER BY 1, 2"""


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per end whose zone id has no row in the zone lookup."""
    return zone_reports.unmatched_zone_trips(analysis_trips(spark, folder),
                                             read_zones(spark, folder))


UNMATCHED_ZONE_TRIPS_SQL = f"""
WITH {_T}, e AS (SELECT 'pickup' AS "end", PULocationID AS LocationID FROM t
                UNION ALL SELECT 'dropoff', DOLocationID FROM t)
SELECT "end", LocationID, COUNT(*) AS trip_count FROM e
WHERE LocationID IS NULL OR LocationID NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean tip per payment code, named from the legend."""
    return zone_reports.revenue_by_payment_method(analysis_trips(spark, folder),
                                                  read_payment_types(spark, folder))


REVENUE_BY_PAYMENT_METHOD_SQL = f"""
WITH {_T} SELECT t.payment_type, p.description, COUNT(*) AS trip_count,
  {q.sum2('t.total_amount')} AS total_revenue, {q.mean2('t.tip_amount')} AS avg_tip
FROM t LEFT JOIN payment_types p ON t.payment_type = p.payment_type
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST"""


def duration_quantiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile duration per pickup borough.

    Trips meet the zone lookup in a broadcast join where they are read; the
    quantile sketches are then merged per borough, so a borough holding most
    trips is no slower than the others."""
    trips = analysis_trips(spark, folder).where(F.col("duration_seconds") > 0)
    with_borough = join_zones(trips.select("PULocationID", "duration_seconds"),
                              read_zones(spark, folder), "PULocationID", "pickup")
    minutes = F.col("duration_seconds") / F.lit(60.0)
    return (distribution.approx_quantiles(with_borough, ["pickup_borough"], minutes,
                                          {"p50_minutes": 0.5, "p95_minutes": 0.95})
            .orderBy(F.col("pickup_borough").asc_nulls_first()))
