"""Taxi runs, pickup hotspots and chains against plain Python that works through all rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cabsight.operators import chains, hotspots
from cabsight.operators.taxi_runs import taxi_runs
from cabsight.plans import dispatch_queries, model_queries, place_queries, release_queries
from cabsight.operators.quality import dedup_trips
from cabsight.plans.common import valid_trips
from cabsight.sources.tables import read_zone_shapes, read_zones
from tests.rows import BASE, trip, trips_df


def _runs(trips, wait=timedelta(minutes=15)):
    """Serve every pickup in order from a list of waiting taxis."""
    trips = {t.trip_id: t for t in trips if t.tpep_pickup_datetime and t.tpep_dropoff_datetime
             and t.tpep_dropoff_datetime > t.tpep_pickup_datetime}
    freed = defaultdict(list)
    for t in sorted(trips.values(), key=lambda t: (t.tpep_dropoff_datetime, t.trip_id)):
        freed[t.DOLocationID].append(t)
    run_of, runs = {}, {}
    for t in sorted(trips.values(), key=lambda t: (t.tpep_pickup_datetime, t.trip_id)):
        at, waiting = t.tpep_pickup_datetime, freed[t.PULocationID]
        taxi = next((f for f in waiting if at - wait <= f.tpep_dropoff_datetime <= at), None)
        run = t.trip_id
        if taxi:
            waiting.remove(taxi)
            run = run_of[taxi.trip_id]
            runs[run][3] += (at - taxi.tpep_dropoff_datetime).total_seconds() / 60
        run_of[t.trip_id] = run
        found = runs.setdefault(run, [0, at, None, 0.0, 0.0])
        found[0] += 1
        found[2] = max(found[2] or t.tpep_dropoff_datetime, t.tpep_dropoff_datetime)
        found[4] += t.total_amount
    return {(k, *v[:3], round(v[3], 6), round(v[4], 4)) for k, v in runs.items()}


def _rounded(df):
    return {(r.run_id, r.trip_count, r.run_start, r.run_end, round(r.waiting_minutes, 6), round(r.revenue, 4))
            for r in df.collect()}


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_taxi_runs_equal_serving_pickups_one_by_one(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    assert _rounded(dispatch_queries.taxi_runs(spark, folder)) == _runs(valid_trips(spark, folder).collect())


def test_taxi_runs_of_one_crowded_zone(spark):
    # Made up: one zone where taxis and riders meet, across many blocks of time, with ties.
    start = BASE["tpep_pickup_datetime"]
    rows = [trip(trip_id=n, PULocationID=1, DOLocationID=1,
                 tpep_pickup_datetime=start + timedelta(minutes=n * 7919 % 600),
                 tpep_dropoff_datetime=start + timedelta(minutes=n * 7919 % 600 + 1 + n * 31 % 45))
            for n in range(1, 900)]
    rows += [rows[0], trip(trip_id=900, tpep_dropoff_datetime=None), trip(trip_id=901, tpep_dropoff_datetime=start)]
    trips = trips_df(spark, rows)
    assert _rounded(taxi_runs(spark, trips)) == _runs(trips.collect())
    assert taxi_runs(spark, trips.limit(0)).collect() == []
    with pytest.raises(ValueError):
        taxi_runs(spark, trips, max_wait_minutes=90)


def test_chain_ends(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(40, 40), (50, 7), (60, 60)]
    ends = chains.chain_ends(spark, spark.createDataFrame(links, "node long, next long"))
    assert dict(ends.collect()) == {n: 60 if n == 60 else 40 for n, _ in links}


def _in_shape(xs, ys, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(zip(xs, ys), zip(xs[1:] + xs[:1], ys[1:] + ys[:1])):
        if ((bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx)
                and min(ay, by) <= y <= max(ay, by)):
            return True
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _hotspots(points, shapes, zones):
    cells = defaultdict(list)
    for x, y in points:
        cells[x * 500 // 1, y * 500 // 1].append((x, y))

    def peak(c):
        best = min(((c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (c[0] + i, c[1] + j) in cells),
                   key=lambda d: (-len(cells[d]), d))
        return c if best == c else peak(best)

    spots = defaultdict(list)
    for c, found in cells.items():
        spots[peak(c)] += found
    out = set()
    for c, found in spots.items():
        if len(found) * 1000 < len(points):
            continue
        held = Counter(min((s.LocationID for s in shapes if _in_shape(s.longitudes, s.latitudes, *p)), default=None)
                       for p in cells[c])
        del held[None]
        zone = min(held, key=lambda z: (-held[z], z), default=None)
        out.add((int(c[0]), int(c[1]), len(found), round(sum(p[0] for p in found) / len(found), 6),
                 round(sum(p[1] for p in found) / len(found), 6), zone, *zones.get(zone, (None, None))))
    return out


def _spots(df):
    return {(*r[:3], round(r.longitude, 6), round(r.latitude, 6), *r[5:]) for r in df.collect()}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_named_hotspots_equal_climbing_cell_by_cell(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    points = [(t.pickup_longitude, t.pickup_latitude) for t in dedup_trips(valid_trips(spark, folder)).collect()
              if t.pickup_longitude and t.pickup_latitude
              and abs(t.pickup_longitude) <= 180 and abs(t.pickup_latitude) <= 90]
    zones = {z.LocationID: (z.Zone, z.Borough) for z in read_zones(spark, folder).collect()}
    want = _hotspots(points, read_zone_shapes(spark, folder).collect(), zones)
    got = place_queries.named_pickup_hotspots(spark, folder)
    assert _spots(got) == want
    assert got.columns == ["cell_x", "cell_y", "trip_count", "longitude", "latitude", "LocationID", "zone_name", "borough"]


def test_points_on_a_border_belong_to_the_lowest_zone(spark):
    square = "array(0.0D, 0.001D, 0.001D, 0.0D) as longitudes, array(1.0D, 1.0D, 1.001D, 1.001D) as latitudes"
    shapes = spark.sql(f"select 9 as LocationID, {square} union all select 5, {square}"
                       " union all select 1, array(), array()")
    points = spark.sql("select struct(0L as x, 500L as y) as cell, 0.001D as longitude, 1.0005D as latitude")
    assert hotspots.zones_of_cells(points.select("cell"), points, shapes).first().LocationID == 5
    outside = points.selectExpr("cell", "0.0015D as longitude", "latitude")
    assert hotspots.zones_of_cells(points.select("cell"), outside, shapes).collect() == []


def test_hotspots_without_usable_points(spark, sf001):
    trips = trips_df(spark, [trip(pickup_longitude=0.0), trip(trip_id=2, pickup_latitude=None)])
    assert hotspots.named_hotspots(spark, trips, read_zone_shapes(spark, sf001), read_zones(spark, sf001)).collect() == []


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_duration_model_halves_baseline_error(spark, data_root, table_set):
    report = model_queries.trip_duration_model(spark, os.path.join(data_root, table_set)).first()
    assert report.test_trips > 0
    assert report.mae <= 0.5 * report.baseline_mae


def test_duration_model_without_training_trips(spark, scratch):
    from cabsight.operators import models
    trips = trips_df(spark, [trip(trip_id=10)])
    assert tuple(models.duration_report(trips, f"{scratch}/model").first()) == (1, None, None)


def test_release_counts_every_trip_once(spark, sf001):
    released = release_queries.anonymous_trip_release(spark, sf001)
    assert released.where("trip_count < 10").isEmpty()
    from cabsight.session import job_root
    counts = spark.read.parquet(f"{job_root(spark, 'anonymous_trip_release')}/counts").first()
    timed = dedup_trips(valid_trips(spark, sf001)).where("tpep_pickup_datetime is not null").count()
    assert counts.released_trips == sum(r.trip_count for r in released.collect())
    assert counts.released_trips + counts.withheld_trips == timed
