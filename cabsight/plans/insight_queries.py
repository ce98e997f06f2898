"""Analyses of demand, fares, tips and durations over valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.functions.aggregates import pct_half_up
from cabsight.operators import calendar, distribution, insights
from cabsight.plans import sql_text as q
from cabsight.plans.common import analysis_trips

_T = q.features_cte()
_TP = q.features_cte(where=f"{q.VALID} AND tpep_pickup_datetime IS NOT NULL")


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 hours ranked by trip volume, with local peaks and quietest hours."""
    return insights.peak_hours(analysis_trips(spark, folder))


PEAK_HOURS_SQL = f"""
WITH {_TP}, h AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24)),
c AS (SELECT h.pickup_hour, COUNT(t.trip_id) AS trip_count
      FROM h LEFT JOIN t ON t.pickup_hour = h.pickup_hour GROUP BY h.pickup_hour),
n AS (SELECT *, LAG(trip_count, 1, (SELECT trip_count FROM c WHERE pickup_hour = 23))
                  OVER (ORDER BY pickup_hour) AS prev,
             LEAD(trip_count, 1, (SELECT trip_count FROM c WHERE pickup_hour = 0))
                  OVER (ORDER BY pickup_hour) AS nxt FROM c)
SELECT pickup_hour, trip_count,
  CAST(RANK() OVER (ORDER BY trip_count DESC) AS INTEGER) AS volume_rank,
  trip_count > prev AND trip_count > nxt AS is_peak,
  trip_count = MIN(trip_count) OVER () AS is_lowest
FROM n ORDER BY pickup_hour"""


def fare_extremes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three hours with the highest and the three with the lowest mean fare."""
    return insights.fare_extremes(analysis_trips(spark, folder), k)


FARE_EXTREMES_SQL = f"""
WITH {_TP}, m AS (SELECT pickup_hour, {q.mean2('fare_amount')} AS avg_fare FROM t
                 GROUP BY pickup_hour),
r AS (SELECT 'highest' AS extreme,
             CAST(ROW_NUMBER() OVER (ORDER BY avg_fare DESC, pickup_hour) AS INTEGER) AS position,
             pickup_hour, avg_fare FROM m
      UNION ALL
      SELECT 'lowest', CAST(ROW_NUMBER() OVER (ORDER BY avg_fare ASC, pickup_hour) AS INTEGER),
             pickup_hour, avg_fare FROM m)
SELECT * FROM r WHERE position <= 3 ORDER BY extreme, position"""


def party_size_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips, mean fare and mean distance of solo riders, pairs and groups."""
    return insights.party_size_share(analysis_trips(spark, folder))


PARTY_SIZE_SHARE_SQL = f"""
WITH {_T}, g AS (
  SELECT CASE WHEN passenger_count = 1 THEN '1' WHEN passenger_count = 2 THEN '2'
              ELSE '3-6' END AS party,
         COUNT(*) AS trip_count, {q.mean2('fare_amount')} AS avg_fare,
         {q.mean2('trip_distance')} AS avg_distance
  FROM t GROUP BY party)
SELECT party, trip_count, {q.pct2('trip_count', '(SELECT SUM(trip_count) FROM g)')} AS share_pct,
  avg_fare, avg_distance FROM g ORDER BY party"""


def day_type_hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup hour's share of weekday trips and of weekend trips."""
    return insights.day_type_hourly_share(analysis_trips(spark, folder))


DAY_TYPE_HOURLY_SHARE_SQL = f"""
WITH {_TP}, c AS (SELECT day_type, pickup_hour, COUNT(*) AS trip_count FROM t
                 GROUP BY day_type, pickup_hour)
SELECT day_type, pickup_hour, trip_count,
  {q.pct2('trip_count', 'SUM(trip_count) OVER (PARTITION BY day_type)')} AS share_pct
FROM c ORDER BY day_type, pickup_hour"""


def weekend_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday volume per period, per observed calendar date."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return insights.weekend_lift(trips)


WEEKEND_LIFT_SQL = f"""
WITH {_TP}, p(time_of_day, o) AS (
  VALUES ('Morning', 0), ('Afternoon', 1), ('Evening', 2), ('Night', 3)),
d AS (SELECT COUNT(DISTINCT pickup_date) FILTER (WHERE day_type = 'Weekday') AS wd,
             COUNT(DISTINCT pickup_date) FILTER (WHERE day_type = 'Weekend') AS we FROM t),
c AS (SELECT p.time_of_day, p.o,
        COUNT(t.trip_id) FILTER (WHERE t.day_type = 'Weekday') AS weekday_trips,
        COUNT(t.trip_id) FILTER (WHERE t.day_type = 'Weekend') AS weekend_trips
      FROM p LEFT JOIN t ON t.time_of_day = p.time_of_day GROUP BY p.time_of_day, p.o)
SELECT time_of_day, weekday_trips, weekend_trips, d.wd AS weekday_dates, d.we AS weekend_dates,
  CASE WHEN d.wd = 0 THEN NULL ELSE weekday_trips / d.wd END AS weekday_per_date,
  CASE WHEN d.we = 0 THEN NULL ELSE weekend_trips / d.we END AS weekend_per_date,
  CASE WHEN d.wd = 0 OR d.we = 0 OR weekday_trips = 0 THEN NULL
       ELSE (weekend_trips / d.we) / (weekday_trips / d.wd) END AS lift
FROM c, d ORDER BY o"""


def tips_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage of weekday and of weekend trips."""
    return insights.tips_by_day_type(analysis_trips(spark, folder))


TIPS_BY_DAY_TYPE_SQL = f"""
WITH {_T} SELECT day_type, COUNT(*) AS trip_count, {q.mean2('tip_percentage')} AS avg_tip_pct
FROM t GROUP BY day_type ORDER BY day_type"""


def tips_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage per payment method, labelled."""
    return insights.tips_by_payment(analysis_trips(spark, folder))


TIPS_BY_PAYMENT_SQL = f"""
WITH {_T} SELECT payment_type,
  CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
       WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_label,
  COUNT(*) AS trip_count, {q.mean2('tip_percentage')} AS avg_tip_pct
FROM t GROUP BY payment_type ORDER BY payment_type NULLS FIRST"""


def fare_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per mile of short, medium and long trips."""
    return insights.fare_by_distance_band(analysis_trips(spark, folder))


FARE_BY_DISTANCE_BAND_SQL = f"""
WITH {_T} SELECT CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance <= 10
  THEN 'medium' ELSE 'long' END AS band, COUNT(*) AS trip_count,
  {q.mean2('fare_per_mile')} AS avg_fare_per_mile
FROM t GROUP BY band"""


def duration_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration of rush-hour, late-night and other trips against the overall mean."""
    return insights.duration_by_period(analysis_trips(spark, folder))


DURATION_BY_PERIOD_SQL = f"""
WITH {_T}, k AS (
  SELECT CASE WHEN pickup_hour IN (7, 8, 9, 16, 17, 18, 19) THEN 'rush'
              WHEN pickup_hour IN (23, 0, 1, 2, 3, 4, 5) THEN 'late_night' ELSE 'other' END
           AS period, duration_seconds AS s FROM t WHERE duration_seconds > 0),
g AS (SELECT period, COUNT(*) AS n, SUM(s) AS secs FROM k GROUP BY period
      UNION ALL SELECT 'overall', COUNT(*), SUM(s) FROM k),
a AS (SELECT n AS an, secs AS asecs FROM g WHERE period = 'overall')
SELECT period, n AS trip_count, {q.ratio2('secs', 'n * 60')} AS avg_duration_minutes,
  CASE WHEN period = 'overall' THEN CAST(0 AS DOUBLE)
       ELSE {q.ratio2('(secs * an - asecs * n) * 100', 'asecs * n')} END AS pct_diff
FROM g, a WHERE n > 0"""


def busiest_pickup_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten pickup zones with the most valid trips and their share."""
    return insights.busiest_keys(analysis_trips(spark, folder), ["PULocationID"], k)


BUSIEST_PICKUP_ZONES_SQL = f"""
WITH c AS (SELECT PULocationID, COUNT(*) AS trip_count FROM yellow_trips WHERE {q.VALID}
           GROUP BY PULocationID)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, PULocationID) AS INTEGER) AS rank,
  PULocationID, trip_count,
  {q.pct2('trip_count', '(SELECT SUM(trip_count) FROM c)')} AS share_pct
FROM c ORDER BY rank LIMIT 10"""


def hour_weekday_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare for every day-of-week and hour cell."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return calendar.hour_weekday_heatmap(trips)


HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH {_TP}, g AS (SELECT CAST(d.range AS INTEGER) AS pickup_dayofweek,
                        CAST(h.range AS INTEGER) AS pickup_hour
                 FROM range(1, 8) d, range(24) h)
SELECT g.pickup_dayofweek, g.pickup_hour, COUNT(t.trip_id) AS trip_count,
  {q.mean2('t.fare_amount')} AS avg_fare
FROM g LEFT JOIN t ON t.pickup_dayofweek = g.pickup_dayofweek AND t.pickup_hour = g.pickup_hour
GROUP BY g.pickup_dayofweek, g.pickup_hour ORDER BY 1, 2"""


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, tips and mean fare per calendar day of pickup."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return calendar.daily_revenue(trips)


DAILY_REVENUE_SQL = f"""
WITH {_TP} SELECT pickup_date, COUNT(*) AS trip_count, {q.sum2('total_amount')} AS total_revenue,
  {q.sum2('tip_amount')} AS total_tips, {q.mean2('fare_amount')} AS avg_fare
FROM t GROUP BY pickup_date ORDER BY pickup_date"""


def daily_trips_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily valid trips with a trailing seven-day total and average."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return calendar.daily_trips_rolling(trips, 7)


DAILY_TRIPS_ROLLING_7D_SQL = f"""
WITH {_TP}, d AS (SELECT pickup_date, COUNT(*) AS trip_count FROM t GROUP BY pickup_date)
SELECT a.pickup_date, a.trip_count, CAST(SUM(b.trip_count) AS BIGINT) AS trips_7d,
  SUM(b.trip_count) / 7.0 AS avg_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trip_count ORDER BY a.pickup_date"""


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per calendar month of pickup."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return calendar.monthly_summary(trips)


MONTHLY_SUMMARY_SQL = f"""
WITH {_TP} SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, COUNT(*) AS trip_count,
  {q.sum2('total_amount')} AS total_revenue, {q.mean2('fare_amount')} AS avg_fare,
  {q.mean2('trip_distance')} AS avg_distance
FROM t GROUP BY 1, 2 ORDER BY 1, 2"""


def fare_histogram(spark: SparkSession, folder: str, width: float = 5.0) -> DataFrame:
    """Valid trips per five-dollar fare bucket."""
    return distribution.histogram(analysis_trips(spark, folder), "fare_amount", width)


FARE_HISTOGRAM_SQL = f"""
SELECT CAST(FLOOR(fare_amount / 5.0) * 5.0 AS DOUBLE) AS bucket_low,
  CAST(FLOOR(fare_amount / 5.0) * 5.0 + 5.0 AS DOUBLE) AS bucket_high, COUNT(*) AS trip_count
FROM yellow_trips WHERE {q.VALID} GROUP BY 1, 2 ORDER BY 1"""


def tip_percentage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Card-paid trips per five-point tip-percentage bucket."""
    card = analysis_trips(spark, folder).where(F.col("payment_type") == 1)
    return distribution.histogram(card, "tip_percentage", 5.0)


TIP_PERCENTAGE_HISTOGRAM_SQL = f"""
WITH {_T} SELECT CAST(FLOOR(tip_percentage / 5.0) * 5.0 AS DOUBLE) AS bucket_low,
  CAST(FLOOR(tip_percentage / 5.0) * 5.0 + 5.0 AS DOUBLE) AS bucket_high, COUNT(*) AS trip_count
FROM t WHERE payment_type = 1 AND tip_percentage IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""


def payment_mix_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of card, cash and other payments per pickup hour."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    pay = F.col("payment_type")
    n = F.count(F.lit(1))
    return (trips.groupBy("pickup_hour").agg(
        n.alias("trip_count"),
        pct_half_up(F.count_if(pay == 1), n).alias("card_pct"),
        pct_half_up(F.count_if(pay == 2), n).alias("cash_pct"),
        pct_half_up(F.count_if(~F.coalesce(pay.isin(1, 2), F.lit(False))), n).alias("other_pct"))
        .orderBy("pickup_hour"))


PAYMENT_MIX_BY_HOUR_SQL = f"""
WITH {_TP} SELECT pickup_hour, COUNT(*) AS trip_count,
  {q.pct2('COUNT(*) FILTER (WHERE payment_type = 1)', 'COUNT(*)')} AS card_pct,
  {q.pct2('COUNT(*) FILTER (WHERE payment_type = 2)', 'COUNT(*)')} AS cash_pct,
  {q.pct2('COUNT(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2))',
          'COUNT(*)')} AS other_pct
FROM t GROUP BY pickup_hour ORDER BY pickup_hour"""


def fare_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup hour, exact counts."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return distribution.approx_quantiles(trips, ["pickup_hour"], "fare_amount",
                                         {"median_fare": 0.5, "p90_fare": 0.9}).orderBy(
        "pickup_hour")


def approx_distinct_routes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct pickup-to-drop-off zone pairs per day, exact trip counts."""
    trips = analysis_trips(spark, folder).where(F.col("tpep_pickup_datetime").isNotNull())
    return distribution.approx_distinct_routes(trips)
