"""Batch jobs as queries: each reads the stored tables, runs a job that writes
its outputs to a new folder under the session's shared folder, and returns
what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabsight.operators.quality import with_reasons
from cabsight.plans.common import enriched_trips, raw_trips
from cabsight.plans.hourly_merge import backfill_hourly_totals
from cabsight.plans.ingest import ingest_trip_lines
from cabsight.plans.sql_text import VALID, features_cte, sum2
from cabsight.plans.monthly_load import load_trips_by_month, months_in, read_trip_table
from cabsight.plans.report_job import run_trip_report
from cabsight.schema import ENRICHED_COLUMNS, TRIP_COLUMNS, TRIP_FILE_COLUMNS, column_type
from cabsight.session import job_root, new_run_id, run_dir
from cabsight.sources.sinks import (
    compact_dataset,
    mark_finished,
    publish_run,
    run_path,
    write_partitioned,
)
from cabsight.sources.tables import read_csv_lines


def csv_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw trip CSV lines into typed rows, quarantining bad lines."""
    return ingest_trip_lines(spark, read_csv_lines(spark, folder),
                             job_root(spark, "csv_trip_ingest")).accepted


def monthly_trip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips into a table partitioned by pickup month, without copies."""
    root = run_dir(spark, "monthly_trip_load")
    trips = raw_trips(spark, folder)
    load_trips_by_month(spark, trips, root, months_in(trips))
    return read_trip_table(spark, root)


def hourly_stats_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date, per-hour totals maintained by merging monthly batches."""
    return backfill_hourly_totals(spark, raw_trips(spark, folder),
                                  run_dir(spark, "hourly_stats_merge"))


def invalid_trip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records with the checks they fail, written to a quarantine dataset."""
    root = job_root(spark, "invalid_trip_reasons")
    run = publish_run(spark, root, {"quarantine": with_reasons(raw_trips(spark, folder))})
    return spark.read.parquet(f"{run}/quarantine").select("trip_id", "reasons")


def compact_trip_files(spark: SparkSession, folder: str,
                       target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The trip table rewritten as files of about ``target_bytes``, read back."""
    dst = f"{run_dir(spark, 'compact_trip_files')}/yellow_trips"
    compact_dataset(spark, f"{folder.rstrip('/')}/yellow_trips.parquet", dst, target_bytes)
    return spark.read.parquet(dst).select(*TRIP_COLUMNS)


def processed_trips_sample(spark: SparkSession, folder: str, limit: int = 100_000) -> DataFrame:
    """At most ``limit`` enriched valid trips written by pickup hour, read back."""
    root = job_root(spark, "processed_trips_sample")
    run_id = new_run_id()
    path = f"{run_path(root, run_id)}/processed_trips"
    trips = enriched_trips(spark, folder)
    write_partitioned(trips, path, "pickup_hour", limit)
    mark_finished(spark, root, run_id, ("processed_trips",))
    return spark.read.schema(trips.schema).parquet(path).select(*ENRICHED_COLUMNS)


def _csv_ingest_sql() -> str:
    """DuckDB SQL of the accepted rows of :func:`csv_trip_ingest`."""
    blanks = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || '\"'"
    fields, values, checks = [], [], []
    for i, name in enumerate(TRIP_FILE_COLUMNS):
        fields.append(f"NULLIF(trim(f[{i + 1}], {blanks}), '') AS f{i}")
        dtype = column_type(name)
        x = f"f{i}"
        if isinstance(dtype, T.IntegerType):
            v = f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
        elif isinstance(dtype, T.DoubleType):
            v = (f"CASE WHEN lower({x}) = 'nan' THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match("
                 f"{x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END")
        elif isinstance(dtype, T.TimestampNTZType):
            v = (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                 f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN "
                 f"TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END")
        else:
            v = x
        values.append(f"{v} AS {name}")
        checks.append(f"({x} IS NULL OR {name} IS NOT NULL)")
    header = ",".join(TRIP_FILE_COLUMNS)
    return f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM trip_csv_lines),
c AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM l),
d AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM c
      WHERE NOT (regexp_matches(text, '^\\s*$') OR starts_with(text, '#') OR text = '{header}')),
g AS (SELECT file_name, line_no, len(f) AS arity, {', '.join(fields)} FROM d),
p AS (SELECT *, {', '.join(values)} FROM g)
SELECT file_name, line_no, {', '.join(TRIP_FILE_COLUMNS)} FROM p
WHERE arity = {len(TRIP_FILE_COLUMNS)} AND {' AND '.join(checks)}"""


CSV_TRIP_INGEST_SQL = _csv_ingest_sql()


def trip_report_job_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The report job over the stored Parquet trip table instead of CSV files:
    the same four reports and capped trip dataset, returned as the enriched
    valid trips."""
    base = job_root(spark, "trip_report_job_parquet")
    return run_trip_report(spark, f"{folder.rstrip('/')}/yellow_trips.parquet", base,
                           source_format="parquet").enriched


# The enriched valid trips the Parquet report job returns, as DuckDB SQL.
TRIP_REPORT_JOB_PARQUET_SQL = (
    f"WITH {features_cte()} SELECT {', '.join(ENRICHED_COLUMNS)} FROM t")

# What the CSV report job returns: the same enriched valid trips.
TRIP_REPORT_JOB_SQL = TRIP_REPORT_JOB_PARQUET_SQL

MONTHLY_TRIP_LOAD_SQL = (
    f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)}, strftime(tpep_pickup_datetime, '%Y-%m') "
    "AS pickup_ym FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL")

HOURLY_STATS_MERGE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM yellow_trips
           WHERE {VALID} AND tpep_pickup_datetime IS NOT NULL)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count,
  {sum2('total_amount')} AS total_revenue, {sum2('tip_amount')} AS total_tips
FROM d GROUP BY 1, 2 ORDER BY 1, 2"""

INVALID_TRIP_REASONS_SQL = """
SELECT trip_id, list_filter([
    CASE WHEN NOT COALESCE(passenger_count > 0 AND passenger_count <= 6, FALSE)
         THEN 'passenger_count' END,
    CASE WHEN NOT COALESCE(trip_distance > 0 AND trip_distance < 100
                           AND NOT isnan(trip_distance), FALSE) THEN 'trip_distance' END,
    CASE WHEN NOT COALESCE(fare_amount > 0 AND fare_amount < 500, FALSE) THEN 'fare_amount' END,
    CASE WHEN NOT COALESCE(total_amount > 0 AND total_amount < 600, FALSE)
         THEN 'total_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM yellow_trips WHERE len(reasons) > 0"""

COMPACT_TRIP_FILES_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM yellow_trips"
