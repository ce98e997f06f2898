"""The four trip reports, the stage counts and the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators import insights, reports, zone_reports
from cabsight.operators.filters import filter_long_expensive
from cabsight.plans import sql_text as q
from cabsight.plans.common import enriched_trips, raw_trips, valid_trips


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count, mean distance, fare, tip and total, and revenue per pickup hour."""
    return reports.hourly_stats(enriched_trips(spark, folder))


def _hourly_sql(source: str) -> str:
    return f"""
WITH {source} SELECT pickup_hour, COUNT(*) AS trip_count,
  {q.mean2('trip_distance')} AS avg_distance, {q.mean2('fare_amount')} AS avg_fare,
  {q.mean2('tip_amount')} AS avg_tip, {q.mean2('total_amount')} AS avg_total,
  {q.sum2('total_amount')} AS total_revenue
FROM t GROUP BY pickup_hour ORDER BY pickup_hour NULLS FIRST"""


HOURLY_STATS_SQL = _hourly_sql(q.features_cte())


def weekend_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday against weekend trips per period of the day."""
    return reports.weekend_comparison(enriched_trips(spark, folder))


WEEKEND_COMPARISON_SQL = f"""
WITH {q.features_cte()} SELECT day_type, time_of_day, COUNT(*) AS trip_count,
  {q.mean2('trip_distance')} AS avg_distance, {q.mean2('fare_amount')} AS avg_fare,
  {q.mean2('tip_percentage')} AS avg_tip_pct, {q.mean2('fare_per_mile')} AS avg_fare_per_mile
FROM t WHERE trip_distance > 0 GROUP BY day_type, time_of_day
ORDER BY day_type, CASE time_of_day WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
  WHEN 'Evening' THEN 3 ELSE 4 END"""


def passenger_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trip volume, distance, fare, tip, tip share and revenue per party size."""
    return reports.passenger_stats(enriched_trips(spark, folder))


PASSENGER_STATS_SQL = f"""
WITH {q.features_cte()} SELECT passenger_count, COUNT(*) AS trip_count,
  {q.mean2('trip_distance')} AS avg_distance, {q.mean2('fare_amount')} AS avg_fare,
  {q.mean2('tip_amount')} AS avg_tip, {q.mean2('tip_percentage')} AS avg_tip_pct,
  {q.sum2('total_amount')} AS total_revenue
FROM t GROUP BY passenger_count ORDER BY passenger_count"""


def payment_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fare, tip and tip share per payment code and period of the day."""
    return reports.payment_time_stats(enriched_trips(spark, folder))


PAYMENT_TIME_STATS_SQL = f"""
WITH {q.features_cte()} SELECT payment_type, time_of_day, COUNT(*) AS trip_count,
  {q.mean2('fare_amount')} AS avg_fare, {q.mean2('tip_amount')} AS avg_tip,
  {q.mean2('tip_percentage')} AS avg_tip_pct
FROM t GROUP BY payment_type, time_of_day ORDER BY payment_type NULLS FIRST, time_of_day"""


def frequent_passenger_counts(spark: SparkSession, folder: str,
                              more_than: int = 1000) -> DataFrame:
    """Party sizes seen in more than ``more_than`` raw records, valid or not."""
    return reports.frequent_passenger_counts(raw_trips(spark, folder), more_than)


FREQUENT_PASSENGER_COUNTS_SQL = ("SELECT passenger_count, COUNT(*) AS count FROM yellow_trips "
                                 "GROUP BY passenger_count HAVING COUNT(*) > 1000")


def passenger_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid trips per party size."""
    return reports.sort_report(reports.passenger_counts(valid_trips(spark, folder)),
                               "passenger_count")


PASSENGER_COUNTS_SQL = (f"SELECT passenger_count, COUNT(*) AS count FROM yellow_trips "
                        f"WHERE {q.VALID} GROUP BY passenger_count ORDER BY passenger_count")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each cleaning stage, in one scan."""
    return reports.stage_counts(raw_trips(spark, folder))


STAGE_COUNTS_SQL = f"""
SELECT COUNT(*) AS raw_rows,
  COUNT(*) FILTER (WHERE passenger_count > 0 AND fare_amount > 0 AND fare_amount < 500)
    AS occupied_fare_rows,
  COUNT(*) FILTER (WHERE {q.VALID}) AS valid_rows,
  COUNT(*) FILTER (WHERE {q.VALID} AND trip_distance > 5 AND fare_amount > 20)
    AS long_expensive_rows
FROM yellow_trips"""


def cached_long_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean fare and a second count of long, expensive valid trips,
    all three read from one kept copy of that subset, released afterwards."""
    subset = filter_long_expensive(valid_trips(spark, folder)).select("fare_amount")
    with reports.cached_trips(subset) as kept:
        trip_count = kept.count()
        mean_fare = reports.mean_fare(kept).first()["mean_fare"]
        recount = kept.count()
    return spark.createDataFrame([(trip_count, mean_fare, recount)],
                                 "trip_count bigint, mean_fare double, recount bigint")


CACHED_LONG_TRIP_SUMMARY_SQL = f"""
SELECT COUNT(*) AS trip_count,
  CAST(SUM(CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(38,4))) AS DOUBLE) / COUNT(*) AS mean_fare,
  COUNT(*) AS recount
FROM yellow_trips WHERE {q.VALID} AND trip_distance > 5 AND fare_amount > 20"""


def pickup_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact trip count, fare and revenue totals and mean fare per pickup zone."""
    return zone_reports.pickup_zone_stats(valid_trips(spark, folder))


PICKUP_ZONE_STATS_SQL = f"""
SELECT PULocationID, COUNT(*) AS trip_count, {q.exact_sum('fare_amount')} AS total_fare,
  {q.exact_sum('total_amount')} AS total_revenue,
  {q.exact_sum('fare_amount')} / COUNT(*) AS avg_fare
FROM yellow_trips WHERE {q.VALID} GROUP BY PULocationID ORDER BY PULocationID"""


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Trips by hour, mean fare by hour and trips by party size, as one table,
    from one pass over the trips."""
    return insights.dashboard_series_from_trips(enriched_trips(spark, folder))


DASHBOARD_SERIES_SQL = f"""
WITH {q.features_cte()}
SELECT 'trips_by_hour' AS panel, pickup_hour AS x, CAST(COUNT(*) AS DOUBLE) AS value
FROM t WHERE pickup_hour IS NOT NULL GROUP BY pickup_hour
UNION ALL
SELECT 'avg_fare_by_hour', pickup_hour, {q.mean2('fare_amount')}
FROM t WHERE pickup_hour IS NOT NULL GROUP BY pickup_hour
UNION ALL
SELECT 'trips_by_passengers', passenger_count, CAST(COUNT(*) AS DOUBLE)
FROM t GROUP BY passenger_count"""


def weekend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday and weekend trip counts side by side for the four periods."""
    return insights.weekend_pivot(reports.weekend_comparison(enriched_trips(spark, folder)))


WEEKEND_PIVOT_SQL = f"""
WITH {q.features_cte()}, p(time_of_day, o) AS (
  VALUES ('Morning', 0), ('Afternoon', 1), ('Evening', 2), ('Night', 3))
SELECT p.time_of_day,
  COUNT(t.trip_id) FILTER (WHERE t.day_type = 'Weekday') AS Weekday,
  COUNT(t.trip_id) FILTER (WHERE t.day_type = 'Weekend') AS Weekend
FROM p LEFT JOIN t ON t.time_of_day = p.time_of_day AND t.trip_distance > 0
GROUP BY p.time_of_day, p.o ORDER BY p.o"""

