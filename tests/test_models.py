"""Held-out accuracy of the learned estimates, and the forecast's shape."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import functions as F

from cabsight.operators import dispatch, forecast, models
from cabsight.plans import model_queries
from cabsight.plans.common import valid_trips
from cabsight.sources.tables import read_zones


def test_fare_model_halves_baseline_error(spark, sf001, scratch):
    trained = models.train_fare_model(valid_trips(spark, sf001), f"{scratch}/model")
    report = trained.report.first()
    test_rows = valid_trips(spark, sf001).where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.pmod("trip_id", F.lit(10)) == 0)).count()
    assert report.test_rows == test_rows
    assert report.rmse <= 0.5 * report.baseline_rmse
    assert abs(report.r2 - (1 - report.rmse ** 2 / _variance(spark, sf001))) < 1e-9
    assert os.path.isdir(f"{scratch}/model/stages")


def test_fare_model_takes_any_zone_id_and_duration(spark, sf001, scratch):
    trips = valid_trips(spark, sf001)
    far = trips.where("trip_id % 10 = 1").withColumns({
        "PULocationID": F.lit(90_000), "RateCodeID": F.lit(None).cast("int")})
    report = models.train_fare_model(trips.unionByName(far), f"{scratch}/model").report.first()
    assert report.rmse <= 0.5 * report.baseline_rmse
    zones = models.fare_features(far).select("pickup_zone").distinct().collect()
    assert zones == [(90_000,)]


def _variance(spark, folder):
    test = valid_trips(spark, folder).where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.pmod("trip_id", F.lit(10)) == 0))
    return test.agg(F.var_pop("fare_amount")).first()[0]


def test_tip_model_beats_mean(spark, sf001, scratch):
    report = models.train_tip_model(valid_trips(spark, sf001), read_zones(spark, sf001),
                                    f"{scratch}/model").report.first()
    assert report.rmse < report.baseline_rmse


def test_hotspots_cover_located_trips(spark, sf001):
    out = model_queries.pickup_hotspot_clusters(spark, sf001, k=6).collect()
    assert len(out) == 6
    located = valid_trips(spark, sf001).where(
        F.col("pickup_longitude").isNotNull() & (F.col("pickup_longitude") != 0)
        & (F.col("pickup_latitude") != 0)).count()
    assert sum(r.trip_count for r in out) == located


def test_forecast_is_mean_of_same_weekday(spark, sf001):
    trips = valid_trips(spark, sf001)
    out = forecast.seasonal_demand_forecast(trips, model_queries.HISTORY)
    rows = out.collect()
    assert rows and len({r.forecast_date for r in rows}) == 1
    target = rows[0].forecast_date
    zone, hour = rows[0].PULocationID, rows[0].pickup_hour
    same_slot = trips.where((F.col("PULocationID") == zone)
                            & (F.hour("tpep_pickup_datetime") == hour)
                            & F.to_date("tpep_pickup_datetime").isin(
                                *[target - timedelta(days=7 * w) for w in range(1, 5)])).count()
    assert rows[0].forecast_trips == same_slot / 4


def test_demand_anomalies_brute_force(spark):
    from datetime import datetime
    from tests.rows import trip, trips_df
    # Made-up history: zone 7 at 09:00 every Monday has 10 trips, then 40 on the
    # fifth Monday and none on the sixth; zone 8 is steady at 6.
    rows, i = [], 0
    mondays = [datetime(2016, 1, 4, 9, 0) + timedelta(weeks=w) for w in range(6)]
    for w, day in enumerate(mondays):
        for zone, n in ((7, [10, 10, 10, 10, 40, 0][w]), (8, 6)):
            for _ in range(n):
                i += 1
                rows.append(trip(trip_id=i, PULocationID=zone, tpep_pickup_datetime=day,
                                 tpep_dropoff_datetime=day.replace(minute=20)))
    # Stray clocks far before and after the history change nothing.
    for year in (2003, 2031):
        rows.append(trip(trip_id=year, tpep_pickup_datetime=datetime(year, 1, 1),
                         tpep_dropoff_datetime=datetime(year, 1, 1, 1)))
    out = [(r.PULocationID, r.pickup_date.day, r.trip_count, r.expected_trips)
           for r in forecast.demand_anomalies(trips_df(spark, rows), ("2016-01-04", "2016-02-09")).collect()]
    # Fifth Monday (1 Feb): mean 10, sd 0 -> z = 30. Sixth (8 Feb): history
    # 10, 10, 10, 40 -> mean 17.5, sd 12.99, z = -1.35, not flagged.
    assert out == [(7, 1, 40, 10.0)]


def test_fare_outliers_exceed_threshold(spark, sf001, scratch):
    trips = valid_trips(spark, sf001)
    trained = models.train_fare_model(trips, f"{scratch}/model")
    rmse = trained.report.first().rmse
    out = models.fare_outliers(trips, trained.model, rmse, k=3.0).collect()
    assert out and all(abs(r.residual) > 3.0 * rmse for r in out)
    assert all(abs(r.fare_amount - r.estimated_fare - r.residual) < 1e-9 for r in out)
    residuals = [abs(r.residual) for r in out]
    assert residuals == sorted(residuals, reverse=True)
    scored = trained.model.transform(models.fare_features(trips.where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())))
    brute = [r for r in scored.select("label", "prediction").collect()
             if abs(r.label - r.prediction) > 3.0 * rmse]
    assert len(brute) == len(out)


def test_shared_rides_equal_largest_matching(spark):
    import random
    from datetime import datetime
    from tests.rows import trip, trips_df
    pick = random.Random(3)
    rows = [trip(trip_id=i, PULocationID=1 + i % 4, DOLocationID=5,
                 tpep_pickup_datetime=datetime(2016, 1, 1, 23, 30) + timedelta(seconds=pick.randrange(9000)))
            for i in range(60)]
    want = {}
    for zone in range(1, 5):
        times = sorted(r["tpep_pickup_datetime"] for r in rows if r["PULocationID"] == zone)
        near = [[a != b and abs(times[a] - times[b]) <= timedelta(minutes=5) for b in range(len(times))]
                for a in range(len(times))]
        want[zone] = (len(times), sum(map(any, near)), _largest_matching(near))
    out = dispatch.shared_ride_potential(trips_df(spark, rows + rows[:5])).collect()
    assert {r.PULocationID: (r.trip_count, r.shareable_trips, r.saved_rides) for r in out} == want


def _largest_matching(near: list[list[bool]]) -> int:
    @lru_cache(None)
    def best(left: frozenset) -> int:
        if len(left) < 2:
            return 0
        first = min(left)
        rest = left - {first}
        return max([best(rest)] + [1 + best(rest - {k}) for k in rest if near[first][k]])

    return best(frozenset(range(len(near))))


def test_models_over_empty_tables(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/yellow_trips.parquet").limit(0).write.parquet(f"{scratch}/yellow_trips.parquet")
    spark.read.parquet(f"{sf001}/taxi_zones.parquet").write.parquet(f"{scratch}/taxi_zones.parquet")
    for query in (model_queries.fare_estimate_model, model_queries.tip_amount_model):
        assert tuple(query(spark, scratch).first()) == (0, None, None, None)
    for query in (model_queries.fare_outlier_trips, model_queries.pickup_hotspot_clusters,
                  model_queries.hourly_demand_forecast, model_queries.zone_demand_anomalies):
        assert query(spark, scratch).count() == 0
