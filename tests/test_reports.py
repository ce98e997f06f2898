"""Report properties, empty input, salting, and plans."""

from __future__ import annotations

import contextlib
import io
import math
import os

from pyspark.sql import functions as F

from cabsight.operators import distribution, insights, reports
from cabsight.operators.zones import join_zones
from cabsight.plans import insight_queries as iq
from cabsight.plans import report_queries as rq
from cabsight.plans import trip_queries as tq
from cabsight.plans import zone_queries as zq
from cabsight.plans.common import enrich_valid, enriched_trips, valid_trips
from cabsight.sources.tables import read_zones
from tests.conftest import same_rows
from tests.rows import trip, trips_df


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_counts_add_up_to_valid_rows(spark, sf001):
    valid = valid_trips(spark, sf001).count()
    for report in (rq.hourly_stats, rq.passenger_stats, rq.payment_time_stats,
                   rq.weekend_comparison):
        assert report(spark, sf001).agg(F.sum("trip_count")).first()[0] == valid


def test_empty_input(spark):
    empty = enrich_valid(trips_df(spark, [trip(passenger_count=0)]))
    for report in (reports.hourly_stats, reports.passenger_stats, reports.payment_time_stats,
                   reports.weekend_comparison):
        assert report(empty).count() == 0
    assert reports.count_trips(empty).first()[0] == 0
    assert reports.mean_fare(empty).first()[0] is None


def test_frequent_counts_threshold(spark):
    rows = ([trip(trip_id=i, passenger_count=1) for i in range(1000)]
            + [trip(trip_id=2000 + i, passenger_count=2) for i in range(1001)])
    out = reports.frequent_passenger_counts(trips_df(spark, rows)).collect()
    assert [(r.passenger_count, r["count"]) for r in out] == [(2, 1001)]


def test_salted_equals_plain(spark, sf001):
    trips = valid_trips(spark, sf001).repartition(13)
    measures = {"total_fare": "fare_amount", "total_revenue": "total_amount"}
    salted = reports.salted_stats(trips, ["PULocationID"], measures, salts=16).collect()
    plain = reports.salted_stats(trips, ["PULocationID"], measures, salts=None).collect()
    assert sorted(salted) == sorted(plain)


def test_zone_join_keeps_rows_and_broadcasts(spark, sf001):
    trips = valid_trips(spark, sf001)
    joined = join_zones(trips, read_zones(spark, sf001))
    assert joined.count() == trips.count()
    plan = plan_text(joined)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_zone_join_falls_back_when_lookup_is_large(spark, sf001):
    trips = valid_trips(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        joined = join_zones(trips, read_zones(spark, sf001))
        assert "SortMergeJoin" in plan_text(joined)
        assert joined.count() == trips.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parquet_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = plan_text(tq.parquet_trip_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount)" in plan
    assert "GreaterThanOrEqual(fare_amount,50.0)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "passenger_count" not in read_schema and "trip_id" in read_schema


def test_no_python_evaluation_in_reports(spark, sf001):
    for query in (rq.hourly_stats, iq.weekend_lift, zq.borough_flow_matrix, iq.peak_hours):
        plan = plan_text(query(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_order_of_sorted_reports(spark, sf001):
    hours = [r.pickup_hour for r in rq.hourly_stats(spark, sf001).collect()]
    assert hours[0] is None and hours[1:] == sorted(hours[1:])
    comparison = [(r.day_type, r.time_of_day) for r in rq.weekend_comparison(spark, sf001).collect()]
    order = {"Morning": 0, "Afternoon": 1, "Evening": 2, "Night": 3}
    assert comparison == sorted(comparison, key=lambda x: (x[0], order[x[1]]))


def test_shares_add_up(spark, sf001):
    shares = [r.share_pct for r in iq.party_size_share(spark, sf001).collect()]
    assert abs(sum(shares) - 100) < 0.05
    for _, rows in _groups(iq.day_type_hourly_share(spark, sf001).collect(), "day_type"):
        assert abs(sum(r.share_pct for r in rows) - 100) < 0.2


def _groups(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out.items()


def test_weekend_pivot_fills_missing_day_type(spark):
    rows = [trip(trip_id=1)]
    comparison = reports.weekend_comparison(enrich_valid(trips_df(spark, rows)))
    out = [tuple(r) for r in insights.weekend_pivot(comparison).collect()]
    assert out == [("Morning", 1, 0), ("Afternoon", 0, 0), ("Evening", 0, 0), ("Night", 0, 0)]


def test_quantiles_within_rank_error(spark, sf001):
    out = {r.pickup_hour: r for r in iq.fare_quantiles_by_hour(spark, sf001).collect()}
    fares = {}
    for r in enriched_trips(spark, sf001).where(F.col("pickup_hour").isNotNull()).select(
            "pickup_hour", "fare_amount").collect():
        fares.setdefault(r.pickup_hour, []).append(r.fare_amount)
    for hour, values in fares.items():
        values.sort()
        n = len(values)
        assert out[hour].trip_count == n
        for q, got in ((0.5, out[hour].median_fare), (0.9, out[hour].p90_fare)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_duration_quantiles_are_group_values(spark, sf001):
    out = zq.duration_quantiles_by_borough(spark, sf001).collect()
    assert sum(r.trip_count for r in out) == enriched_trips(spark, sf001).where(
        F.col("trip_duration_minutes") > 0).count()
    assert all(r.p50_minutes <= r.p95_minutes for r in out)


def test_approx_distinct_routes_within_five_percent(spark, sf001):
    trips = enriched_trips(spark, sf001).where(F.col("tpep_pickup_datetime").isNotNull())
    got = {r.pickup_date: r for r in iq.approx_distinct_routes_daily(spark, sf001).collect()}
    exact = (valid_trips(spark, sf001).where(F.col("tpep_pickup_datetime").isNotNull())
             .groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_distinct("PULocationID", "DOLocationID").alias("routes")).collect())
    assert len(exact) == len(got) and trips.count() == sum(r.n for r in exact)
    for r in exact:
        assert got[r.d].trip_count == r.n
        assert abs(got[r.d].route_count - r.routes) <= 0.05 * r.routes


def test_histogram_bucket_edges(spark):
    df = spark.createDataFrame([(5.0,), (4.99,), (0.5,), (None,)], "v double")
    out = [tuple(r) for r in distribution.histogram(df, "v", 5.0).collect()]
    assert out == [(0.0, 5.0, 2), (5.0, 10.0, 1)]


def test_stage_counts_on_empty_table(spark):
    empty = trips_df(spark, [trip()]).where(F.lit(False))
    assert tuple(reports.stage_counts(empty).first()) == (0, 0, 0, 0)


def test_odd_tables_keep_all_copies(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{folder}/yellow_trips.parquet")
    assert tq.trip_dedup(spark, folder).count() == raw.select("trip_id").distinct().count()


def test_validity_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(rq.hourly_stats(spark, sf001))
    for pushed in ("GreaterThan(passenger_count,0)", "LessThan(trip_distance,100.0)",
                   "LessThan(fare_amount,500.0)", "LessThan(total_amount,600.0)"):
        assert pushed in plan


def test_partitioning_changes_no_answer(spark, sf001):
    from cabsight.operators.layout import partition_trips
    trips = enriched_trips(spark, sf001)
    spread = partition_trips(trips, "pickup_hour", 16)
    assert spread.rdd.getNumPartitions() == 16
    assert same_rows(reports.hourly_stats(spread).collect(),
                     reports.hourly_stats(trips).collect(), True)


def test_dashboard_one_pass_equals_report_based(spark, sf001):
    trips = enriched_trips(spark, sf001)
    two_reports = insights.dashboard_series(reports.hourly_stats(trips),
                                            reports.passenger_stats(trips))
    assert same_rows(insights.dashboard_series_from_trips(trips).collect(), two_reports.collect())


def test_cached_subset_is_released(spark, sf001):
    out = rq.cached_long_trip_summary(spark, sf001).first()
    assert out.trip_count == out.recount
    expected = valid_trips(spark, sf001).where(
        (F.col("trip_distance") > 5) & (F.col("fare_amount") > 20))
    assert out.trip_count == expected.count()
    assert abs(out.mean_fare - expected.agg(F.avg("fare_amount")).first()[0]) < 1e-9
    with reports.cached_trips(expected) as kept:
        assert kept.is_cached
    assert not expected.is_cached
