"""Boundary cases of the validity bounds and the eight features."""

from __future__ import annotations

from datetime import datetime

import pytest

from cabsight.operators.enrich import enrich_trips
from cabsight.operators.filters import (
    filter_long_expensive,
    filter_occupied_fare,
    filter_pickup_range,
    filter_valid,
)
from cabsight.functions.features import fare_per_mile_or_null
from cabsight.schema import FEATURE_COLUMNS
from tests.rows import trip, trips_df

NAN = float("nan")


def features(spark, **changes):
    df = enrich_trips(trips_df(spark, [trip(**changes)]))
    return df.select(*FEATURE_COLUMNS).first().asDict()


def test_base_row_features(spark):
    f = features(spark)
    assert f == {"pickup_hour": 8, "pickup_dayofweek": 2, "pickup_month": 1,
                 "trip_duration_minutes": 15.0, "fare_per_mile": 5.0, "tip_percentage": 20.0,
                 "is_weekend": 0, "time_of_day": "Morning"}


@pytest.mark.parametrize("changes,kept", [
    ({"passenger_count": 0}, False), ({"passenger_count": 7}, False),
    ({"passenger_count": None}, False), ({"passenger_count": 6}, True),
    ({"trip_distance": 0.0}, False), ({"trip_distance": 100.0}, False),
    ({"trip_distance": NAN}, False), ({"trip_distance": None}, False),
    ({"trip_distance": 0.01}, True), ({"trip_distance": 99.99}, True),
    ({"fare_amount": -1.0}, False), ({"fare_amount": 0.0}, False),
    ({"fare_amount": 500.0}, False), ({"fare_amount": 499.99}, True),
    ({"total_amount": 0.0}, False), ({"total_amount": 600.0}, False),
    ({"total_amount": 599.99}, True), ({"tip_amount": None}, True),
    ({"tpep_pickup_datetime": None}, True),
])
def test_validity_bounds(spark, changes, kept):
    assert filter_valid(trips_df(spark, [trip(**changes)])).count() == (1 if kept else 0)


def test_filter_is_idempotent(spark):
    rows = [trip(trip_id=i, passenger_count=p) for i, p in enumerate([0, 1, 6, 7, None])]
    once = filter_valid(trips_df(spark, rows))
    assert sorted(once.collect()) == sorted(filter_valid(once).collect())


def test_zero_distance_and_fare(spark):
    assert features(spark, trip_distance=0.0)["fare_per_mile"] == 0.0
    df = trips_df(spark, [trip(trip_distance=0.0)])
    assert df.select(fare_per_mile_or_null()).first()[0] is None
    assert features(spark, fare_amount=0.0)["tip_percentage"] == 0.0


@pytest.mark.parametrize("tip,expected", [(None, None), (-1.0, -10.0), (25.0, 250.0)])
def test_tip_percentage(spark, tip, expected):
    assert features(spark, tip_amount=tip)["tip_percentage"] == expected


def test_half_up_tie(spark):
    assert features(spark, fare_amount=2.01)["fare_per_mile"] == 1.01


def test_nan_distance_gives_nan_ratio(spark):
    import math
    assert math.isnan(features(spark, trip_distance=NAN)["fare_per_mile"])


@pytest.mark.parametrize("hour,period", [
    (5, "Night"), (6, "Morning"), (11, "Morning"), (12, "Afternoon"), (17, "Afternoon"),
    (18, "Evening"), (22, "Evening"), (23, "Night")])
def test_periods(spark, hour, period):
    f = features(spark, tpep_pickup_datetime=datetime(2024, 1, 8, hour, 0, 0),
                 tpep_dropoff_datetime=datetime(2024, 1, 8, hour, 10, 0))
    assert f["time_of_day"] == period


@pytest.mark.parametrize("day,dow,weekend", [(5, 6, 0), (6, 7, 1), (7, 1, 1)])
def test_weekdays(spark, day, dow, weekend):
    f = features(spark, tpep_pickup_datetime=datetime(2024, 1, day, 8, 0, 0),
                 tpep_dropoff_datetime=datetime(2024, 1, day, 8, 5, 0))
    assert (f["pickup_dayofweek"], f["is_weekend"]) == (dow, weekend)


def test_duration_across_month_and_backwards(spark):
    f = features(spark, tpep_pickup_datetime=datetime(2024, 2, 29, 23, 50, 0),
                 tpep_dropoff_datetime=datetime(2024, 3, 1, 0, 10, 30))
    assert (f["pickup_month"], f["trip_duration_minutes"]) == (2, 20.5)
    assert features(spark, tpep_dropoff_datetime=datetime(2024, 1, 8, 7, 59, 0))[
        "trip_duration_minutes"] == -1.0


def test_null_pickup(spark):
    f = features(spark, tpep_pickup_datetime=None)
    assert f["pickup_hour"] is None and f["trip_duration_minutes"] is None
    assert (f["is_weekend"], f["time_of_day"]) == (0, "Night")


@pytest.mark.parametrize("distance,fare,kept", [
    (5.0, 21.0, False), (6.0, 20.0, False), (5.01, 20.01, True)])
def test_long_expensive(spark, distance, fare, kept):
    df = trips_df(spark, [trip(trip_distance=distance, fare_amount=fare, total_amount=30.0)])
    assert filter_long_expensive(df).count() == (1 if kept else 0)


def test_occupied_fare_has_no_upper_party_bound(spark):
    df = trips_df(spark, [trip(passenger_count=9), trip(passenger_count=0)])
    assert filter_occupied_fare(df).count() == 1


def test_pickup_range_is_half_open(spark):
    rows = [trip(trip_id=1, tpep_pickup_datetime=datetime(2016, 2, 1)),
            trip(trip_id=2, tpep_pickup_datetime=datetime(2016, 3, 1)),
            trip(trip_id=3, tpep_pickup_datetime=None)]
    kept = filter_pickup_range(trips_df(spark, rows), "2016-02-01 00:00:00",
                               "2016-03-01 00:00:00")
    assert [r.trip_id for r in kept.collect()] == [1]


def test_duration_ignores_session_zone_clock_changes(spark):
    # 02:30 does not exist in New York on 13 March 2016; wall-clock arithmetic
    # still gives 40 minutes.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        f = features(spark, tpep_pickup_datetime=datetime(2016, 3, 13, 2, 30),
                     tpep_dropoff_datetime=datetime(2016, 3, 13, 3, 10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert f["trip_duration_minutes"] == 40.0
