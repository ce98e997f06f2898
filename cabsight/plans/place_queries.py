"""Queries on trips by the place of their coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators.hotspots import named_hotspots
from cabsight.operators.places import add_nearest_zones, zone_centres
from cabsight.operators.quality import dedup_trips
from cabsight.plans.common import valid_trips
from cabsight.plans.sql_text import VALID
from cabsight.session import job_root
from cabsight.sources.sinks import write_report
from cabsight.sources.tables import read_zone_shapes, read_zones


def zones_from_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Zones of every valid trip by its coordinates. The zones' centres are kept as a table, so
    that later files without zone ids can be matched too."""
    trips = valid_trips(spark, folder)
    path = f"{job_root(spark, 'zones_from_coordinates')}/centres"
    write_report(zone_centres(trips, read_zones(spark, folder)), path)
    return add_nearest_zones(spark, trips, spark.read.parquet(path)).select(
        "trip_id", "pickup_zone_id", "pickup_borough", "dropoff_zone_id", "dropoff_borough")


def named_pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Places where at least one in a thousand valid trips starts, with the zones they lie in."""
    return named_hotspots(spark, dedup_trips(valid_trips(spark, folder)), read_zone_shapes(spark, folder),
                          read_zones(spark, folder))


def _nearest(end: str) -> str:
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    return f"""(SELECT arg_min(c, (pow(sin(radians(c.lat - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(c.lat))
      * pow(sin(radians(c.lon - {lon}) / 2), 2), c.id)) FROM c WHERE {_usable(end)})"""


def _usable(end: str) -> str:
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    return f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90 AND {lon} <> 0 AND {lat} <> 0"


ZONES_FROM_COORDINATES_SQL = f"""
WITH v AS (SELECT * FROM yellow_trips WHERE {VALID}),
m AS (SELECT PULocationID AS id, round(avg(pickup_longitude), 6) AS lon, round(avg(pickup_latitude), 6) AS lat
      FROM v WHERE {_usable('pickup')} GROUP BY 1),
c AS (SELECT id, lon, lat, Borough AS borough FROM m JOIN taxi_zones ON id = LocationID WHERE Borough <> 'Unknown'),
n AS (SELECT trip_id, {_nearest('pickup')} AS p, {_nearest('dropoff')} AS d FROM v)
SELECT trip_id, p.id AS pickup_zone_id, p.borough AS pickup_borough, d.id AS dropoff_zone_id,
  d.borough AS dropoff_borough FROM n"""
