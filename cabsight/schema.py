"""Column names, the trip record schema and the default validity bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 21 columns of a delivered trip file, in file order (the CSV header).
TRIP_FILE_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RateCodeID",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "PULocationID", "DOLocationID",
)
TRIP_FILE_HEADER = ",".join(TRIP_FILE_COLUMNS)

_INT_COLUMNS = {"VendorID", "passenger_count", "RateCodeID", "payment_type",
                "PULocationID", "DOLocationID"}
_TS_COLUMNS = {PICKUP, DROPOFF}
_STRING_COLUMNS = {"store_and_fwd_flag"}


def column_type(name: str) -> T.DataType:
    """Spark type of a trip file column."""
    if name == "trip_id":
        return T.LongType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _TS_COLUMNS:
        return T.TimestampNTZType()
    if name in _STRING_COLUMNS:
        return T.StringType()
    return T.DoubleType()


TRIP_FILE_SCHEMA = T.StructType(
    [T.StructField(c, column_type(c), True) for c in TRIP_FILE_COLUMNS]
)

# A stored trip record: the file columns with the meter's record id in front.
TRIP_COLUMNS = ("trip_id",) + TRIP_FILE_COLUMNS
TRIP_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), True)] + list(TRIP_FILE_SCHEMA.fields)
)

# The twelve trip columns the reports work from, in output order.
REPORT_COLUMNS = (
    PICKUP, DROPOFF, "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "payment_type", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude",
)

# The eight derived features, in the order they are appended.
FEATURE_COLUMNS = (
    "pickup_hour", "pickup_dayofweek", "pickup_month", "trip_duration_minutes",
    "fare_per_mile", "tip_percentage", "is_weekend", "time_of_day",
)

ENRICHED_COLUMNS = ("trip_id",) + REPORT_COLUMNS + FEATURE_COLUMNS

# Periods of the day in chronological order, and the two day types.
PERIODS = ("Morning", "Afternoon", "Evening", "Night")
DAY_TYPES = ("Weekday", "Weekend")


@dataclass(frozen=True)
class Bounds:
    """Validity bounds of a trip record.

    A record is valid when ``0 < passenger_count <= max_passengers``,
    ``0 < trip_distance < max_distance``, ``0 < fare_amount < max_fare`` and
    ``0 < total_amount < max_total``. NULL or NaN fails every bound.
    """

    max_passengers: int = 6
    max_distance: float = 100.0
    max_fare: float = 500.0
    max_total: float = 600.0


DEFAULT_BOUNDS = Bounds()
