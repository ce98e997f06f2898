"""Row-level trip queries: filters, features, previews, copies and faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.functions.features import fare_per_mile_or_null
from cabsight.operators.enrich import enrich_trips
from cabsight.operators.filters import (
    filter_long_expensive,
    filter_occupied,
    filter_fare_range,
    filter_pickup_range,
    select_fare_columns,
)
from cabsight.operators.quality import clock_fault_trips, dedup_trips, implausible_speed_trips
from cabsight.operators.reports import preview_trips
from cabsight.operators.zones import join_zones
from cabsight.plans import sql_text as q
from cabsight.plans.common import enriched_trips, raw_trips, valid_trips
from cabsight.schema import ENRICHED_COLUMNS, FEATURE_COLUMNS, TRIP_COLUMNS
from cabsight.sources.parquet import read_trips_parquet
from cabsight.sources.tables import read_zones

_ALL = ", ".join(TRIP_COLUMNS)
_ENRICHED = ", ".join(ENRICHED_COLUMNS)


def valid_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records that pass the eight validity bounds, all columns unchanged."""
    return valid_trips(spark, folder).select(*TRIP_COLUMNS)


VALID_TRIPS_SQL = f"SELECT {_ALL} FROM yellow_trips WHERE {q.VALID}"


def occupied_fare_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Records with at least one passenger and a fare strictly between 0 and 500."""
    return filter_fare_range(filter_occupied(raw_trips(spark, folder))).select(*TRIP_COLUMNS)


OCCUPIED_FARE_TRIPS_SQL = (f"SELECT {_ALL} FROM yellow_trips WHERE passenger_count > 0 "
                           f"AND fare_amount > 0 AND fare_amount < 500")

PICKUP_WINDOW = ("2016-02-01 00:00:00", "2016-03-01 00:00:00")


def pickup_window_trips(spark: SparkSession, folder: str,
                        window: tuple[str, str] = PICKUP_WINDOW) -> DataFrame:
    """Records whose pickup lies in the half-open range ``window``."""
    return filter_pickup_range(raw_trips(spark, folder), *window).select(*TRIP_COLUMNS)


PICKUP_WINDOW_TRIPS_SQL = (f"SELECT {_ALL} FROM yellow_trips WHERE tpep_pickup_datetime >= "
                           f"TIMESTAMP '{PICKUP_WINDOW[0]}' AND tpep_pickup_datetime < "
                           f"TIMESTAMP '{PICKUP_WINDOW[1]}'")


def long_expensive_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, enriched trips longer than 5 miles with a fare above 20 dollars."""
    return filter_long_expensive(enriched_trips(spark, folder))


LONG_EXPENSIVE_TRIPS_SQL = (f"WITH {q.features_cte()} SELECT {_ENRICHED} FROM t "
                            f"WHERE trip_distance > 5 AND fare_amount > 20")


def enrich_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight features of every record, valid or not, beside its trip_id."""
    return enrich_trips(raw_trips(spark, folder)).select("trip_id", *FEATURE_COLUMNS)


ENRICH_TRIP_FEATURES_SQL = (f"WITH {q.features_cte(where='TRUE')} SELECT trip_id, "
                            f"{', '.join(FEATURE_COLUMNS)} FROM t")


def fare_per_mile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied trips with a fare in range and their raw fare per mile (NULL
    for a zero or NULL distance)."""
    kept = filter_fare_range(filter_occupied(raw_trips(spark, folder)))
    return select_fare_columns(kept, keep=("trip_id",)).withColumn(
        "fare_per_mile", fare_per_mile_or_null())


FARE_PER_MILE_ROWS_SQL = (
    "SELECT trip_id, tpep_pickup_datetime, passenger_count, trip_distance, fare_amount, "
    f"{q.round2('fare_amount / NULLIF(trip_distance, 0)')} AS fare_per_mile "
    "FROM yellow_trips WHERE passenger_count > 0 AND fare_amount > 0 AND fare_amount < 500")


def fare_per_mile_row_count(spark: SparkSession, folder: str) -> int:
    """Number of rows :func:`fare_per_mile_rows` keeps."""
    return fare_per_mile_rows(spark, folder).count()


PREVIEW_COLUMNS = ("trip_id", "tpep_pickup_datetime", "passenger_count", "trip_distance",
                   "fare_amount")


def trip_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` records with the smallest trip_id, in trip_id order."""
    return preview_trips(raw_trips(spark, folder), n, PREVIEW_COLUMNS, ["trip_id"])


TRIP_PREVIEW_SQL = (f"SELECT {', '.join(PREVIEW_COLUMNS)} FROM yellow_trips "
                    "ORDER BY trip_id LIMIT 10")


def trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct trip_id, all columns unchanged."""
    return dedup_trips(raw_trips(spark, folder)).select(*TRIP_COLUMNS)


TRIP_DEDUP_SQL = f"SELECT DISTINCT ON (trip_id) {_ALL} FROM yellow_trips"


def zone_enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trip with its pickup and drop-off borough, zone and service zone."""
    zones = read_zones(spark, folder)
    trips = valid_trips(spark, folder).select("trip_id", "PULocationID", "DOLocationID")
    joined = join_zones(join_zones(trips, zones, "PULocationID", "pickup"), zones,
                        "DOLocationID", "dropoff")
    return joined.select("trip_id", "PULocationID", "pickup_borough", "pickup_zone",
                         "pickup_service_zone", "DOLocationID", "dropoff_borough",
                         "dropoff_zone", "dropoff_service_zone")


ZONE_ENRICHED_TRIPS_SQL = f"""
SELECT t.trip_id, t.PULocationID, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       p.service_zone AS pickup_service_zone, t.DOLocationID, d.Borough AS dropoff_borough,
       d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE {q.VALID}"""


def clock_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose meter times are missing, not increasing, or span over a day."""
    return clock_fault_trips(raw_trips(spark, folder))


CLOCK_FAULT_TRIPS_SQL = f"""
SELECT trip_id,
  CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
       WHEN {q.SECONDS} <= 0 THEN 'not_positive' ELSE 'over_24h' END AS fault,
  {q.SECONDS} / 60.0 AS duration_minutes
FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
   OR {q.SECONDS} <= 0 OR {q.SECONDS} > 86400"""


def implausible_speeds(spark: SparkSession, folder: str, max_mph: float = 80.0) -> DataFrame:
    """Valid trips whose average speed is above ``max_mph``."""
    return implausible_speed_trips(valid_trips(spark, folder), max_mph)


IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""
SELECT trip_id, trip_distance, {q.SECONDS} AS duration_seconds,
       trip_distance / ({q.SECONDS} / 3600.0) AS speed_mph
FROM yellow_trips
WHERE {q.VALID} AND {q.SECONDS} > 0 AND trip_distance / ({q.SECONDS} / 3600.0) > 80"""


def parquet_trip_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Five columns of March 2016 trips with a fare of at least 50 dollars,
    read with the filter pushed into the Parquet scan."""
    ts = F.col("tpep_pickup_datetime")
    where = ((F.col("fare_amount") >= 50)
             & (ts >= F.lit("2016-03-01 00:00:00").cast("timestamp_ntz"))
             & (ts < F.lit("2016-04-01 00:00:00").cast("timestamp_ntz")))
    return read_trips_parquet(spark, f"{folder.rstrip('/')}/yellow_trips.parquet",
                              SCAN_COLUMNS, where)


SCAN_COLUMNS = ("trip_id", "tpep_pickup_datetime", "trip_distance", "fare_amount",
                "total_amount")
PARQUET_TRIP_SCAN_SQL = (f"SELECT {', '.join(SCAN_COLUMNS)} FROM yellow_trips "
                         "WHERE fare_amount >= 50 AND tpep_pickup_datetime >= "
                         "TIMESTAMP '2016-03-01 00:00:00' AND tpep_pickup_datetime < "
                         "TIMESTAMP '2016-04-01 00:00:00'")

