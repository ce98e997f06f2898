"""Hand-built trip rows for boundary tests (made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabsight.schema import TRIP_SCHEMA

BASE = {
    "trip_id": 1, "VendorID": 1, "tpep_pickup_datetime": datetime(2024, 1, 8, 8, 0, 0),
    "tpep_dropoff_datetime": datetime(2024, 1, 8, 8, 15, 0), "passenger_count": 1,
    "trip_distance": 2.0, "pickup_longitude": -73.98, "pickup_latitude": 40.75,
    "RateCodeID": 1, "store_and_fwd_flag": "N", "dropoff_longitude": -73.97,
    "dropoff_latitude": 40.76, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0,
    "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
    "total_amount": 12.8, "PULocationID": 142, "DOLocationID": 236,
}


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRIP_SCHEMA)
