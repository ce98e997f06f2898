"""Feature enrichment: the eight derived trip columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.functions import features as fx
from cabsight.schema import PICKUP


def enrich_trips(df: DataFrame) -> DataFrame:
    """Append pickup_hour, pickup_dayofweek, pickup_month, trip_duration_minutes,
    fare_per_mile, tip_percentage, is_weekend and time_of_day, in that order.

    One projection of built-in expressions: no shuffle, and Catalyst drops any
    feature a later step does not read.
    """
    dow = fx.pickup_dayofweek(PICKUP)
    hour = fx.pickup_hour(PICKUP)
    return df.withColumns({
        "pickup_hour": hour,
        "pickup_dayofweek": dow,
        "pickup_month": fx.pickup_month(PICKUP),
        "trip_duration_minutes": fx.trip_duration_minutes(),
        "fare_per_mile": fx.fare_per_mile(),
        "tip_percentage": fx.tip_percentage(),
        "is_weekend": fx.is_weekend(dow),
        "time_of_day": fx.time_of_day(hour),
    })


def with_day_type(df: DataFrame) -> DataFrame:
    """Add ``day_type`` (Weekend or Weekday) from the pickup's day of week."""
    return df.withColumn("day_type", fx.day_type(fx.is_weekend(fx.pickup_dayofweek(PICKUP))))


def with_period(df: DataFrame) -> DataFrame:
    """Add ``pickup_hour`` and ``time_of_day`` from the pickup time."""
    hour = fx.pickup_hour(PICKUP)
    return df.withColumns({"pickup_hour": hour, "time_of_day": fx.time_of_day(hour)})


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the calendar date of the pickup."""
    return df.withColumn("pickup_date", F.to_date(F.col(PICKUP)))
