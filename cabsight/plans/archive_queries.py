"""Queries on trip tables that are stored by trip id."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators.layout import store_by_key
from cabsight.operators.reconcile import reconcile_deliveries
from cabsight.plans.common import raw_trips
from cabsight.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabsight.session import job_root, new_run_id, run_dir
from cabsight.sources.sinks import write_report
from cabsight.sources.tables import read_table

# Lists up to this length are looked up by filters that Parquet checks against each row group,
# longer ones by a join. A Parquet filter holds at most ten values.
SHORT_LIST, FILTER_VALUES = 1000, 10


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records that were received but are not stored, or the other way round. Both tables are
    stored by trip id first, so that this and later joins between them need no shuffle."""
    run, buckets = new_run_id(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix, base = run.replace("-", "_"), run_dir(spark, "tables_by_trip_id")
    trips = store_by_key(raw_trips(spark, folder), f"trips_by_id_{suffix}", f"{base}/trips", "trip_id", buckets)
    log = store_by_key(read_table(spark, folder, "trip_deliveries"), f"deliveries_by_trip_{suffix}",
                       f"{base}/deliveries", "trip_id", buckets)
    out = f"{job_root(spark, 'delivery_reconciliation')}/findings"
    write_report(reconcile_deliveries(trips, log), out)
    return spark.read.parquet(out)


DELIVERY_RECONCILIATION_SQL = """
WITH s AS (SELECT trip_id, COUNT(*) AS stored_rows FROM yellow_trips GROUP BY 1),
d AS (SELECT trip_id, COUNT(DISTINCT delivery_id) AS logged_deliveries, MIN(received_at) AS first_received_at
      FROM trip_deliveries GROUP BY 1),
b AS (SELECT trip_id, COALESCE(stored_rows, 0) AS stored_rows, COALESCE(logged_deliveries, 0) AS logged_deliveries,
        first_received_at FROM s FULL JOIN d USING (trip_id))
SELECT *, CASE WHEN stored_rows = 0 THEN 'lost' WHEN logged_deliveries = 0 THEN 'unlogged'
  ELSE 'count_differs' END AS finding FROM b WHERE stored_rows <> logged_deliveries"""


def store_trip_archive(trips: DataFrame, path: str) -> None:
    """Write ``trips`` at ``path`` sorted by trip id, with a Bloom filter of the ids in each row
    group, so that :func:`find_trips` reads few of them. Earlier output there is replaced."""
    write_report(trips.repartitionByRange("trip_id").sortWithinPartitions("trip_id"), path,
                 {"parquet.bloom.filter.enabled#trip_id": "true"})


def has_id(ids: list[int]) -> Column:
    """Whether ``trip_id`` is one of ``ids``, as filters that Parquet can check."""
    groups = [sorted(ids)[k:k + FILTER_VALUES] for k in range(0, len(ids), FILTER_VALUES)]
    return reduce(or_, [F.col("trip_id").isin(g) for g in groups], F.lit(False))


def find_trips(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The full record of every trip in ``ids`` (``trip_id``) from the archive at ``path``.

    One row for each different id that is not NULL, with ``found``; the other columns are NULL
    where the archive lacks the trip.
    """
    wanted = ids.select("trip_id").dropna().distinct()
    archive = spark.read.schema(TRIP_SCHEMA).parquet(path)
    short = [r[0] for r in wanted.limit(SHORT_LIST + 1).collect()]
    if len(short) <= SHORT_LIST:
        wanted = spark.createDataFrame([(i,) for i in short], "trip_id long")
        archive = archive.where(has_id(short))
    else:
        archive = archive.join(wanted, "trip_id", "left_semi")
    records = archive.dropDuplicates(["trip_id"]).withColumn("found", F.lit(True))
    return wanted.join(records, "trip_id", "left").select(
        "trip_id", F.coalesce("found", F.lit(False)).alias("found"), *TRIP_COLUMNS[1:])


def trip_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Full records of the trips whose time of arrival the receiver did not log."""
    path = f"{job_root(spark, 'trip_lookup')}/archive"
    store_trip_archive(raw_trips(spark, folder), path)
    return find_trips(spark, path, read_table(spark, folder, "trip_deliveries").where("received_at IS NULL"))


TRIP_LOOKUP_SQL = f"""
WITH w AS (SELECT DISTINCT trip_id FROM trip_deliveries WHERE received_at IS NULL),
t AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)}, TRUE AS found FROM yellow_trips)
SELECT w.trip_id, COALESCE(found, FALSE) AS found, {', '.join(TRIP_COLUMNS[1:])} FROM w LEFT JOIN t USING (trip_id)"""
