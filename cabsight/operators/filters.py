"""Row filters and projections of trip records.

Each filter is one ``where`` over plain column comparisons, so Catalyst merges
consecutive filters and pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.functions.checks import is_long_expensive, is_occupied_fare, is_valid
from cabsight.schema import DEFAULT_BOUNDS, PICKUP, REPORT_COLUMNS, Bounds


def filter_occupied(df: DataFrame) -> DataFrame:
    """Keep rows with ``passenger_count > 0`` (no upper bound); NULL fails."""
    return df.where(F.col("passenger_count") > 0)


def filter_fare_range(df: DataFrame, low: float = 0.0, high: float = 500.0) -> DataFrame:
    """Keep rows with ``low < fare_amount < high``; NULL and NaN fail."""
    fare = F.col("fare_amount")
    return df.where((fare > low) & (fare < high) & ~F.isnan(fare))


def filter_occupied_fare(df: DataFrame, max_fare: float = 500.0) -> DataFrame:
    """Occupied trips with a fare strictly between 0 and ``max_fare``."""
    return df.where(is_occupied_fare(max_fare))


def filter_valid(df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep records that pass all four validity checks. Idempotent."""
    return df.where(is_valid(bounds))


def filter_pickup_range(df: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Keep pickups in the half-open range ``[start, end)``; NULL fails."""
    ts = F.col(PICKUP)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.where((ts >= lo) & (ts < hi))


def filter_long_expensive(df: DataFrame, distance: float = 5.0, fare: float = 20.0) -> DataFrame:
    """Keep trips longer than ``distance`` miles with a fare above ``fare``."""
    return df.where(is_long_expensive(distance, fare))


def filter_moving(df: DataFrame) -> DataFrame:
    """Keep trips with ``trip_distance > 0``."""
    return df.where(F.col("trip_distance") > 0)


def select_fare_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pickup time, passenger count, distance and fare (after ``keep``)."""
    return df.select(*keep, PICKUP, "passenger_count", "trip_distance", "fare_amount")


def select_trip_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The twelve report columns, after the extra columns in ``keep``."""
    return df.select(*keep, *REPORT_COLUMNS)
