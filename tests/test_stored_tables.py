"""Tables stored by trip id or by month: reuse, lookups and additions."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabsight.operators.enrich import enrich_trips
from cabsight.operators.layout import store_by_key
from cabsight.operators.places import CELL, add_nearest_zones, grid_index, half_chord_squared
from cabsight.operators.reconcile import reconcile_deliveries
from cabsight.operators.reports import mean_fare, passenger_stats, salted_stats
from cabsight.operators.zone_reports import service_zone_stats
from cabsight.plans.archive_queries import SHORT_LIST, find_trips, has_id, store_trip_archive
from cabsight.plans.common import raw_trips
from tests.conftest import same_rows
from tests.rows import trip, trips_df


def test_tables_stored_by_key_are_joined_without_a_shuffle(spark, sf001, scratch):
    name = scratch.rsplit("-", 1)[1]
    trips, log = raw_trips(spark, sf001), spark.read.parquet(f"{sf001}/trip_deliveries.parquet")
    stored = [store_by_key(df, f"{part}_{name}", f"{scratch}/{part}", "trip_id", 4)
              for part, df in (("trips", trips), ("log", log))]
    found = reconcile_deliveries(*stored)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert same_rows(found.collect(), reconcile_deliveries(trips, log).collect())


def _rows_read(df) -> int:
    """Rows that the scans of a finished query gave."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(k).metrics().get("numOutputRows") for k in range(leaves.size())]
    return sum(m.get().value() for m in metrics if m.isDefined())


def test_lookup_reads_few_row_groups(spark, sf001, scratch):
    trips = raw_trips(spark, sf001).repartition(40)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        store_trip_archive(trips, f"{scratch}/archive")
        ids = [r.trip_id for r in trips.select("trip_id").distinct().orderBy("trip_id").limit(100).collect()]
        found = spark.read.parquet(f"{scratch}/archive").where(has_id(ids))
        assert len({r.trip_id for r in found.collect()}) == 100
        assert 100 <= _rows_read(found) < trips.count() / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_of_short_long_and_empty_lists(spark, sf001, scratch):
    trips = raw_trips(spark, sf001)
    store_trip_archive(trips, f"{scratch}/archive")
    known = trips.select("trip_id").distinct().orderBy("trip_id")
    for n in (0, 3, SHORT_LIST + 5):
        listed = known.limit(n).unionByName(known.limit(min(n, 1))).unionByName(
            spark.createDataFrame([(-5,), (None,)] if n else [], "trip_id long"))
        got = find_trips(spark, f"{scratch}/archive", listed)
        assert got.where("found").count() == n and got.where("not found").count() == (n > 0)
        records = trips.join(known.limit(n), "trip_id").distinct().select(*trips.columns)
        assert same_rows(got.where("found").select(*trips.columns).collect(), records.collect())


def test_nearest_zone_ties_and_unusable_points(spark):
    centres = spark.createDataFrame(
        [(9, "East", -73.90, 40.70), (4, "West", -74.00, 40.70), (5, "West", -74.00, 40.70), (7, "Far", 179.99, 10.0)],
        "LocationID int, Borough string, longitude double, latitude double")
    # Made-up points: at two equal centres, far from all, across the date line, and unusable ones.
    points = [(-74.0, 40.7), (-73.94, 40.7), (-20.0, -60.0), (-179.99, 10.0), (0.0, 40.7), (None, 40.7), (200.0, 40.7),
              (float("nan"), 40.7)]
    rows = [trip(trip_id=k, pickup_longitude=x, pickup_latitude=y, dropoff_longitude=-73.9, dropoff_latitude=40.7)
            for k, (x, y) in enumerate(points)]
    got = add_nearest_zones(spark, trips_df(spark, rows), centres).orderBy("trip_id").collect()
    assert [r.pickup_zone_id for r in got] == [4, 9, 9, 7, None, None, None, None]
    assert {(r.dropoff_zone_id, r.dropoff_borough) for r in got} == {(9, "East")}


def test_cells_list_few_centres_and_always_the_nearest(spark):
    # Made-up centres a kilometre apart, and one without a place.
    places = [(k, "East", -74.0 + k % 15 / 100, 40.7 + k // 15 / 100) for k in range(225)] + [(999, "East", None, None)]
    centres = spark.createDataFrame(places, "LocationID int, Borough string, longitude double, latitude double")
    side = round(0.03 / CELL)
    cells = spark.range(side * side).select(
        (F.floor(F.lit(-73.98 / CELL)) + F.col("id") % side).cast("int").alias("cell_x"),
        (F.floor(F.lit(40.72 / CELL)) + F.floor(F.col("id") / side)).cast("int").alias("cell_y"))
    index = grid_index(cells, centres).cache()
    assert index.count() == side * side
    assert index.agg(F.avg(F.size("near"))).first()[0] < 5

    # The corners, the middle and other places of every cell.
    inside = index.select("*", F.explode(F.array(*[F.lit(k / 4) for k in range(5)])).alias("along")).select(
        "*", F.explode(F.array(*[F.lit(k / 4) for k in range(5)])).alias("up")).select(
        "cell_x", "cell_y", "near", ((F.col("cell_x") + F.col("along")) * CELL).alias("x"),
        ((F.col("cell_y") + F.col("up")) * CELL).alias("y"))
    nearest = inside.crossJoin(centres.where("longitude is not null")).groupBy("x", "y", "near").agg(
        F.min(F.struct(half_chord_squared(F.col("x"), F.col("y"), F.col("longitude"), F.col("latitude")),
                       "LocationID")).LocationID.alias("id"))
    assert nearest.where(~F.array_contains(F.col("near.LocationID"), F.col("id"))).count() == 0


def test_sums_count_every_value_as_it_is(spark):
    zones = spark.createDataFrame([(142, "A", "Z", "Core")], "LocationID int, Borough string, Zone string, service_zone string")
    fine = trips_df(spark, [trip(fare_amount=10.00004), trip(fare_amount=0.000001)])
    assert salted_stats(fine, ["VendorID"], {"total": "fare_amount"}).first().total == 10.000041
    assert salted_stats(fine, ["VendorID"], {"total": "fare_amount"}, None).first().total == 10.000041
    assert mean_fare(fine).first().mean_fare == 5.0000205
    large = enrich_trips(trips_df(spark, [trip(tip_amount=2e15), trip(tip_amount=1.0)]))
    assert passenger_stats(large).first().avg_tip == 1e15 + 0.5
    nan = enrich_trips(trips_df(spark, [trip(tip_amount=float("nan")), trip(tip_amount=1.0)]))
    assert str(passenger_stats(nan).first().avg_tip_pct) == "nan"
    assert str(service_zone_stats(nan, zones).first().avg_tip_pct) == "nan"
