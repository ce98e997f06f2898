"""Named tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records as delivered (``yellow_trips``)."""
    return read_table(spark, folder, "yellow_trips")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup (``taxi_zones``): LocationID, Borough, Zone, service_zone."""
    return read_table(spark, folder, "taxi_zones")


def read_zone_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of the zones (``zone_shapes``): shape_id, LocationID, and the longitudes and latitudes
    of their corners."""
    return read_table(spark, folder, "zone_shapes")


def read_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Payment code legend (``payment_types``): payment_type, description."""
    return read_table(spark, folder, "payment_types")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip CSV files as one row per line (``trip_csv_lines``)."""
    return read_table(spark, folder, "trip_csv_lines")
