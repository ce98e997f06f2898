"""Each query against the same answer written as DuckDB SQL, on the stored
tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cabsight.plans import archive_queries as aq
from cabsight.plans import dispatch_queries as dq
from cabsight.plans import insight_queries as iq
from cabsight.plans import jobs
from cabsight.plans import model_queries as mq
from cabsight.plans import place_queries as pq
from cabsight.plans import quality_queries as qq
from cabsight.plans import release_queries as rel
from cabsight.plans import report_queries as rq
from cabsight.plans import trip_queries as tq
from cabsight.plans import zone_queries as zq
from cabsight.streaming import jobs as streams
from tests.conftest import duck_for, rows_of, same_rows

# (query, its SQL, whether row order is part of the answer)
CASES = {
    "zones_from_coordinates": (pq.zones_from_coordinates, pq.ZONES_FROM_COORDINATES_SQL, False),
    "anonymous_trip_release": (rel.anonymous_trip_release, rel.ANONYMOUS_TRIP_RELEASE_SQL, False),
    "delivery_reconciliation": (aq.delivery_reconciliation, aq.DELIVERY_RECONCILIATION_SQL, False),
    "trip_lookup": (aq.trip_lookup, aq.TRIP_LOOKUP_SQL, False),
    "month_close_restatement": (qq.month_close_restatement, qq.MONTH_CLOSE_RESTATEMENT_SQL, False),
    "zone_taxi_balance": (dq.zone_taxi_balance, dq.ZONE_TAXI_BALANCE_SQL, False),
    "late_record_delay": (qq.late_record_delay, qq.LATE_RECORD_DELAY_SQL, False),
    "monthly_trip_load": (jobs.monthly_trip_load, jobs.MONTHLY_TRIP_LOAD_SQL, False),
    "hourly_stats_merge": (jobs.hourly_stats_merge, jobs.HOURLY_STATS_MERGE_SQL, True),
    "invalid_trip_reasons": (jobs.invalid_trip_reasons, jobs.INVALID_TRIP_REASONS_SQL, False),
    "compact_trip_files": (jobs.compact_trip_files, jobs.COMPACT_TRIP_FILES_SQL, False),
    "stream_enriched_trips": (streams.enriched_stream_result, streams.STREAM_ENRICHED_TRIPS_SQL,
                              False),
    "stream_hourly_stats": (streams.hourly_stream_result, rq.HOURLY_STATS_SQL, True),
    "stream_window_counts": (streams.window_stream_result, streams.STREAM_WINDOW_COUNTS_SQL,
                             True),
    "trip_report_job_parquet": (jobs.trip_report_job_parquet, jobs.TRIP_REPORT_JOB_PARQUET_SQL,
                                False),
    "zone_demand_anomalies": (mq.zone_demand_anomalies, mq.ZONE_DEMAND_ANOMALIES_SQL, True),
    "csv_trip_ingest": (jobs.csv_trip_ingest, jobs.CSV_TRIP_INGEST_SQL, False),
    "valid_trips": (tq.valid_trips_query, tq.VALID_TRIPS_SQL, False),
    "occupied_fare_trips": (tq.occupied_fare_trips, tq.OCCUPIED_FARE_TRIPS_SQL, False),
    "pickup_window_trips": (tq.pickup_window_trips, tq.PICKUP_WINDOW_TRIPS_SQL, False),
    "long_expensive_trips": (tq.long_expensive_trips, tq.LONG_EXPENSIVE_TRIPS_SQL, False),
    "enrich_trip_features": (tq.enrich_trip_features, tq.ENRICH_TRIP_FEATURES_SQL, False),
    "fare_per_mile_rows": (tq.fare_per_mile_rows, tq.FARE_PER_MILE_ROWS_SQL, False),
    "trip_preview": (tq.trip_preview, tq.TRIP_PREVIEW_SQL, True),
    "trip_dedup": (tq.trip_dedup, tq.TRIP_DEDUP_SQL, False),
    "zone_enriched_trips": (tq.zone_enriched_trips, tq.ZONE_ENRICHED_TRIPS_SQL, False),
    "clock_fault_trips": (tq.clock_faults, tq.CLOCK_FAULT_TRIPS_SQL, False),
    "implausible_speed_trips": (tq.implausible_speeds, tq.IMPLAUSIBLE_SPEED_TRIPS_SQL, False),
    "parquet_trip_scan": (tq.parquet_trip_scan, tq.PARQUET_TRIP_SCAN_SQL, False),
    "hourly_stats": (rq.hourly_stats, rq.HOURLY_STATS_SQL, True),
    "weekend_comparison": (rq.weekend_comparison, rq.WEEKEND_COMPARISON_SQL, True),
    "passenger_stats": (rq.passenger_stats, rq.PASSENGER_STATS_SQL, True),
    "payment_time_stats": (rq.payment_time_stats, rq.PAYMENT_TIME_STATS_SQL, True),
    "frequent_passenger_counts": (rq.frequent_passenger_counts,
                                  rq.FREQUENT_PASSENGER_COUNTS_SQL, False),
    "passenger_counts": (rq.passenger_counts, rq.PASSENGER_COUNTS_SQL, True),
    "stage_counts": (rq.stage_counts, rq.STAGE_COUNTS_SQL, False),
    "cached_long_trip_summary": (rq.cached_long_trip_summary,
                                 rq.CACHED_LONG_TRIP_SUMMARY_SQL, False),
    "pickup_zone_stats": (rq.pickup_zone_stats, rq.PICKUP_ZONE_STATS_SQL, True),
    "dashboard_series": (rq.dashboard_series, rq.DASHBOARD_SERIES_SQL, False),
    "weekend_pivot": (rq.weekend_pivot, rq.WEEKEND_PIVOT_SQL, True),
    "peak_hours": (iq.peak_hours, iq.PEAK_HOURS_SQL, True),
    "fare_extremes": (iq.fare_extremes, iq.FARE_EXTREMES_SQL, True),
    "party_size_share": (iq.party_size_share, iq.PARTY_SIZE_SHARE_SQL, True),
    "day_type_hourly_share": (iq.day_type_hourly_share, iq.DAY_TYPE_HOURLY_SHARE_SQL, True),
    "weekend_lift": (iq.weekend_lift, iq.WEEKEND_LIFT_SQL, True),
    "tips_by_day_type": (iq.tips_by_day_type, iq.TIPS_BY_DAY_TYPE_SQL, True),
    "tips_by_payment": (iq.tips_by_payment, iq.TIPS_BY_PAYMENT_SQL, True),
    "fare_by_distance_band": (iq.fare_by_distance_band, iq.FARE_BY_DISTANCE_BAND_SQL, False),
    "duration_by_period": (iq.duration_by_period, iq.DURATION_BY_PERIOD_SQL, False),
    "busiest_pickup_zones": (iq.busiest_pickup_zones, iq.BUSIEST_PICKUP_ZONES_SQL, True),
    "hour_weekday_heatmap": (iq.hour_weekday_heatmap, iq.HOUR_WEEKDAY_HEATMAP_SQL, True),
    "daily_revenue": (iq.daily_revenue, iq.DAILY_REVENUE_SQL, True),
    "daily_trips_rolling_7d": (iq.daily_trips_rolling_7d, iq.DAILY_TRIPS_ROLLING_7D_SQL, True),
    "monthly_summary": (iq.monthly_summary, iq.MONTHLY_SUMMARY_SQL, True),
    "fare_histogram": (iq.fare_histogram, iq.FARE_HISTOGRAM_SQL, True),
    "tip_percentage_histogram": (iq.tip_percentage_histogram,
                                 iq.TIP_PERCENTAGE_HISTOGRAM_SQL, True),
    "payment_mix_by_hour": (iq.payment_mix_by_hour, iq.PAYMENT_MIX_BY_HOUR_SQL, True),
    "borough_flow_matrix": (zq.borough_flow_matrix, zq.BOROUGH_FLOW_MATRIX_SQL, False),
    "top_routes": (zq.top_routes, zq.TOP_ROUTES_SQL, True),
    "top_zones_per_hour": (zq.top_zones_per_hour, zq.TOP_ZONES_PER_HOUR_SQL, True),
    "service_zone_stats": (zq.service_zone_stats, zq.SERVICE_ZONE_STATS_SQL, False),
    "borough_daily_revenue": (zq.borough_daily_revenue, zq.BOROUGH_DAILY_REVENUE_SQL, False),
    "tip_rate_by_zone": (zq.tip_rate_by_zone, zq.TIP_RATE_BY_ZONE_SQL, True),
    "airport_trip_stats": (zq.airport_trip_stats, zq.AIRPORT_TRIP_STATS_SQL, True),
    "unmatched_zone_trips": (zq.unmatched_zone_trips, zq.UNMATCHED_ZONE_TRIPS_SQL, False),
    "revenue_by_payment_method": (zq.revenue_by_payment_method,
                                  zq.REVENUE_BY_PAYMENT_METHOD_SQL, True),
    "data_quality_summary": (qq.data_quality_summary, qq.DATA_QUALITY_SUMMARY_SQL, True),
    "vendor_data_quality": (qq.vendor_data_quality, qq.VENDOR_DATA_QUALITY_SQL, True),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, table_set, name):
    folder = os.path.join(data_root, table_set)
    query, sql, ordered = CASES[name]
    df = query(spark, folder)
    rel = duck_for(folder).sql(sql)
    assert df.columns == rel.columns
    got, want = df.collect(), rel.fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want, ordered), (rows_of(got)[:3], rows_of(want)[:3])
