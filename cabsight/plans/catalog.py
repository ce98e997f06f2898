"""Every runnable query by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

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

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Query name to function ``(spark, folder) -> DataFrame``."""
    return {
        "trip_report_job_parquet": jobs.trip_report_job_parquet,
        "csv_trip_ingest": jobs.csv_trip_ingest,
        "monthly_trip_load": jobs.monthly_trip_load,
        "zones_from_coordinates": pq.zones_from_coordinates,
        "named_pickup_hotspots": pq.named_pickup_hotspots,
        "anonymous_trip_release": rel.anonymous_trip_release,
        "delivery_reconciliation": aq.delivery_reconciliation,
        "trip_lookup": aq.trip_lookup,
        "hourly_stats_merge": jobs.hourly_stats_merge,
        "invalid_trip_reasons": jobs.invalid_trip_reasons,
        "compact_trip_files": jobs.compact_trip_files,
        "processed_trips_sample": jobs.processed_trips_sample,
        "stream_enriched_trips": streams.enriched_stream_result,
        "stream_hourly_stats": streams.hourly_stream_result,
        "stream_window_counts": streams.window_stream_result,
        "fare_estimate_model": mq.fare_estimate_model,
        "tip_amount_model": mq.tip_amount_model,
        "trip_duration_model": mq.trip_duration_model,
        "pickup_hotspot_clusters": mq.pickup_hotspot_clusters,
        "hourly_demand_forecast": mq.hourly_demand_forecast,
        "zone_demand_anomalies": mq.zone_demand_anomalies,
        "fare_outlier_trips": mq.fare_outlier_trips,
        "valid_trips": tq.valid_trips_query,
        "occupied_fare_trips": tq.occupied_fare_trips,
        "pickup_window_trips": tq.pickup_window_trips,
        "long_expensive_trips": tq.long_expensive_trips,
        "enrich_trip_features": tq.enrich_trip_features,
        "fare_per_mile_rows": tq.fare_per_mile_rows,
        "trip_preview": tq.trip_preview,
        "trip_dedup": tq.trip_dedup,
        "zone_enriched_trips": tq.zone_enriched_trips,
        "clock_fault_trips": tq.clock_faults,
        "implausible_speed_trips": tq.implausible_speeds,
        "parquet_trip_scan": tq.parquet_trip_scan,
        "hourly_stats": rq.hourly_stats,
        "weekend_comparison": rq.weekend_comparison,
        "passenger_stats": rq.passenger_stats,
        "payment_time_stats": rq.payment_time_stats,
        "frequent_passenger_counts": rq.frequent_passenger_counts,
        "passenger_counts": rq.passenger_counts,
        "stage_counts": rq.stage_counts,
        "cached_long_trip_summary": rq.cached_long_trip_summary,
        "pickup_zone_stats": rq.pickup_zone_stats,
        "dashboard_series": rq.dashboard_series,
        "weekend_pivot": rq.weekend_pivot,
        "peak_hours": iq.peak_hours,
        "fare_extremes": iq.fare_extremes,
        "party_size_share": iq.party_size_share,
        "day_type_hourly_share": iq.day_type_hourly_share,
        "weekend_lift": iq.weekend_lift,
        "tips_by_day_type": iq.tips_by_day_type,
        "tips_by_payment": iq.tips_by_payment,
        "fare_by_distance_band": iq.fare_by_distance_band,
        "duration_by_period": iq.duration_by_period,
        "busiest_pickup_zones": iq.busiest_pickup_zones,
        "hour_weekday_heatmap": iq.hour_weekday_heatmap,
        "daily_revenue": iq.daily_revenue,
        "daily_trips_rolling_7d": iq.daily_trips_rolling_7d,
        "monthly_summary": iq.monthly_summary,
        "fare_histogram": iq.fare_histogram,
        "tip_percentage_histogram": iq.tip_percentage_histogram,
        "payment_mix_by_hour": iq.payment_mix_by_hour,
        "fare_quantiles_by_hour": iq.fare_quantiles_by_hour,
        "approx_distinct_routes_daily": iq.approx_distinct_routes_daily,
        "borough_flow_matrix": zq.borough_flow_matrix,
        "top_routes": zq.top_routes,
        "top_zones_per_hour": zq.top_zones_per_hour,
        "service_zone_stats": zq.service_zone_stats,
        "borough_daily_revenue": zq.borough_daily_revenue,
        "tip_rate_by_zone": zq.tip_rate_by_zone,
        "airport_trip_stats": zq.airport_trip_stats,
        "unmatched_zone_trips": zq.unmatched_zone_trips,
        "revenue_by_payment_method": zq.revenue_by_payment_method,
        "duration_quantiles_by_borough": zq.duration_quantiles_by_borough,
        "late_record_delay": qq.late_record_delay,
        "month_close_restatement": qq.month_close_restatement,
        "zone_taxi_balance": dq.zone_taxi_balance,
        "shared_ride_potential": dq.shared_ride_potential,
        "taxi_runs": dq.taxi_runs,
        "data_quality_summary": qq.data_quality_summary,
        "vendor_data_quality": qq.vendor_data_quality,
    }
