"""Streaming jobs: several micro-batches, restarts from the checkpoint, late rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from cabsight.operators import reports
from cabsight.plans.common import enrich_valid, raw_trips
from cabsight.streaming import jobs
from cabsight.streaming.jobs import (
    read_stream_report,
    stream_enriched_trips,
    stream_hourly_stats,
    stream_window_counts,
)
from tests.conftest import same_rows
from tests.rows import trip, trips_df


def _arrive(spark, df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_enriched_stream_restart_without_duplicates(spark, sf001, scratch):
    raw = raw_trips(spark, sf001)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    _arrive(spark, halves[0], src)
    stream_enriched_trips(spark, src, sink, ckpt)
    _arrive(spark, halves[1], src)
    stream_enriched_trips(spark, src, sink, ckpt)
    stream_enriched_trips(spark, src, sink, ckpt)
    assert same_rows(spark.read.parquet(sink).collect(), enrich_valid(raw).collect())


def test_hourly_stream_equals_batch_report(spark, sf001, scratch):
    raw = raw_trips(spark, sf001)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    for part in parts:
        _arrive(spark, part, src)
        stream_hourly_stats(spark, src, sink, ckpt, max_files_per_trigger=1)
    got = reports.sort_report(read_stream_report(spark, sink), "pickup_hour")
    assert same_rows(got.collect(), reports.hourly_stats(enrich_valid(raw)).collect(), True)


def test_window_counts_drop_only_late_rows(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    start = datetime(2016, 3, 10, 12, 0, 0)

    def at(i, ts, total=10.0):
        return trip(trip_id=i, tpep_pickup_datetime=ts,
                    tpep_dropoff_datetime=ts + timedelta(minutes=10), total_amount=total)

    first = [at(1, start), at(2, start + timedelta(minutes=5)),
             at(3, start + timedelta(days=5)),
             at(4, datetime(2031, 1, 1))]  # a far-off clock outside the span
    _arrive(spark, trips_df(spark, first), src)
    stream_window_counts(spark, src, sink, ckpt)
    late = [at(5, start + timedelta(days=4, hours=23)),  # within 72 hours: counts
            at(6, start + timedelta(minutes=30))]  # over 72 hours late: may be dropped
    _arrive(spark, trips_df(spark, late), src)
    stream_window_counts(spark, src, sink, ckpt)
    rows = {r.window_start: (r.trip_count, r.revenue)
            for r in read_stream_report(spark, sink, "windows").collect()}
    assert rows[start] == (2, 20.0)  # the row over 72 hours late was dropped
    assert rows[start + timedelta(days=5)] == (1, 10.0)
    assert rows[start + timedelta(days=4, hours=23)] == (1, 10.0)
    assert all(ts.year == 2016 for ts in rows)


def test_window_counts_restart_does_not_double_count(spark, sf001, scratch):
    from cabsight.functions.checks import is_valid
    from pyspark.sql import functions as F
    raw = raw_trips(spark, sf001)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _arrive(spark, raw, src)
    stream_window_counts(spark, src, sink, ckpt)
    first = read_stream_report(spark, sink, "windows").collect()
    stream_window_counts(spark, src, sink, ckpt)
    assert same_rows(read_stream_report(spark, sink, "windows").collect(), first)
    ts = F.col("tpep_pickup_datetime")
    eligible = raw.where(is_valid() & (ts >= F.lit("2016-01-01").cast("timestamp_ntz"))
                         & (ts < F.lit("2016-07-01").cast("timestamp_ntz")))
    assert sum(r.trip_count for r in first) == eligible.count()


def test_streams_read_a_table_of_part_files(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(f"{scratch}/yellow_trips.parquet")
    for result in (jobs.hourly_stream_result, jobs.enriched_stream_result):
        whole, parts = result(spark, sf001), result(spark, scratch)
        assert whole.count() == parts.count() > 0
