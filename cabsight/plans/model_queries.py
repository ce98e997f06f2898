"""Learned estimates: fare and tip models, pickup hotspots and demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators import forecast, models
from cabsight.operators.quality import dedup_trips
from cabsight.plans import sql_text as q
from cabsight.plans.common import valid_trips
from cabsight.session import run_dir
from cabsight.sources.tables import read_zones


# The first date of the stored trips and the date after the last. Records outside have a wrong clock.
HISTORY = ("2016-01-01", "2016-07-01")


def fare_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of a fare model trained on valid trips; the model is saved."""
    path = f"{run_dir(spark, 'fare_estimate_model')}/model"
    return models.train_fare_model(valid_trips(spark, folder), path).report


def tip_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of a tip model for card-paid valid trips; the model is saved."""
    path = f"{run_dir(spark, 'tip_amount_model')}/model"
    return models.train_tip_model(valid_trips(spark, folder), read_zones(spark, folder),
                                  path).report


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of a model that tells at the start how long a valid trip takes."""
    trips = dedup_trips(valid_trips(spark, folder))
    return models.duration_report(trips, f"{run_dir(spark, 'trip_duration_model')}/model")


def pickup_hotspot_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """``k`` pickup hotspots of valid trips found by k-means."""
    return models.pickup_hotspots(valid_trips(spark, folder), k)


def hourly_demand_forecast(spark: SparkSession, folder: str, history: tuple[str, str] = HISTORY) -> DataFrame:
    """Pickups per zone and hour on the day on which ``history`` ends, from the valid trips in it."""
    return forecast.seasonal_demand_forecast(valid_trips(spark, folder), history)


def zone_demand_anomalies(spark: SparkSession, folder: str, history: tuple[str, str] = HISTORY) -> DataFrame:
    """Zone and hour cells of valid trips in ``history`` far above or below their usual level."""
    return forecast.demand_anomalies(valid_trips(spark, folder), history)


ZONE_DEMAND_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count
  FROM yellow_trips WHERE {q.VALID} AND tpep_pickup_datetime >= TIMESTAMP '{HISTORY[0]}'
    AND tpep_pickup_datetime < TIMESTAMP '{HISTORY[1]}' GROUP BY 1, 2, 3),
h AS (SELECT PULocationID, pickup_hour, CAST(pickup_date + w * INTERVAL 7 DAY AS DATE) AS pickup_date,
             SUM(trip_count) AS s, SUM(trip_count * trip_count) AS ss
      FROM c, range(1, 5) r(w) GROUP BY 1, 2, 3),
j AS (SELECT h.PULocationID, h.pickup_date, h.pickup_hour, COALESCE(c.trip_count, 0) AS trip_count,
             h.s / 4.0 AS expected_trips,
             greatest(sqrt(greatest(h.ss / 4.0 - (h.s / 4.0) * (h.s / 4.0), 0)), 1.0) AS sd
      FROM h LEFT JOIN c USING (PULocationID, pickup_hour, pickup_date)
      WHERE h.pickup_date >= DATE '{HISTORY[0]}' + 28 AND h.pickup_date < DATE '{HISTORY[1]}')
SELECT PULocationID, pickup_date, pickup_hour, trip_count, expected_trips,
       (trip_count - expected_trips) / sd AS z_score
FROM j WHERE expected_trips >= 5 AND abs((trip_count - expected_trips) / sd) >= 3
ORDER BY pickup_date, PULocationID, pickup_hour"""


def fare_outlier_trips(spark: SparkSession, folder: str, k: float = 4.0) -> DataFrame:
    """Valid trips whose fare is far (``k`` held-out rmse) from the fare model's
    estimate, for audit; the model is trained and saved first."""
    trips = valid_trips(spark, folder)
    trained = models.train_fare_model(trips, f"{run_dir(spark, 'fare_outlier_trips')}/model")
    rmse = trained.report.first()["rmse"]
    return models.fare_outliers(trips, trained.model, rmse, k)
