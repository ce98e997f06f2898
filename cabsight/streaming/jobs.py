"""Streaming trip jobs.

Each job reads trip files as a stream, keeps its progress (source offsets and
aggregation state) in a checkpoint folder, and writes to a sink that is safe
to replay: Spark's file sink commits each micro-batch exactly once, and the
report sinks write each micro-batch as a new finished version keyed by batch
id, so a batch replayed after a restart overwrites nothing and counts nothing
twice. ``trigger_once=True`` processes what is available and stops, which is
how the jobs are scheduled in batch; without it they run until stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabsight.functions.aggregates import mean_half_up, sum_half_up
from cabsight.functions.checks import is_valid
from cabsight.functions.features import seconds_between
from cabsight.operators.reports import sort_report
from cabsight.plans.common import enrich_valid
from cabsight.plans.sql_text import VALID, features_cte, sum2
from cabsight.schema import ENRICHED_COLUMNS, PICKUP, TRIP_SCHEMA
from cabsight.session import new_run_id, run_dir
from cabsight.sources.sinks import latest_run, publish_run

# The stored trip table inside a table folder, as a pattern: a stream can read a pattern whether
# the table is one file or a folder of part files.
TRIP_FILES = "{yellow_trips.parquet}"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wallclock_instant(ts: Column) -> Column:
    """A wall-clock time as the instant with the same UTC reading, for event-time
    operators that need an instant; independent of the session time zone."""
    return F.timestamp_seconds(seconds_between(_epoch(), ts))


def instant_wallclock(ts: Column) -> Column:
    """Inverse of :func:`wallclock_instant`."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch())


def read_trip_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Trip records arriving as Parquet files in the folder ``source``, oldest
    file first; ``file_glob`` keeps only matching file names."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query: StreamingQuery, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, trigger_once: bool, mode: str):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if trigger_once else writer


def stream_enriched_trips(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          trigger_once: bool = True, max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> StreamingQuery:
    """Append valid trips with the eight features to the Parquet sink ``sink``."""
    enriched = enrich_valid(read_trip_stream(spark, source, max_files_per_trigger, file_glob))
    query = _writer(enriched, checkpoint, trigger_once, "append").format("parquet").start(sink)
    return _run(query, trigger_once)


def hourly_report_state(trips: DataFrame) -> DataFrame:
    """Streaming hourly report over valid trips; exact, so replay-safe."""
    return trips.where(is_valid()).groupBy(F.hour(PICKUP).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("trip_distance").alias("avg_distance"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("tip_amount").alias("avg_tip"),
        mean_half_up("total_amount").alias("avg_total"),
        sum_half_up("total_amount").alias("total_revenue"))


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}-{new_run_id()}"


def stream_hourly_stats(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        trigger_once: bool = True, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> StreamingQuery:
    """Keep the hourly report at ``sink`` up to date as trip files arrive.

    The aggregation state lives in the checkpoint; after each micro-batch the
    whole report (24 or 25 rows) is written as a new finished version.
    """
    report = hourly_report_state(read_trip_stream(spark, source, max_files_per_trigger,
                                                  file_glob))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_run(batch.sparkSession, sink, {"report": batch.repartition(1)},
                    run_id=_version(batch_id))

    query = _writer(report, checkpoint, trigger_once, "complete").foreachBatch(publish).start()
    return _run(query, trigger_once)


def read_stream_report(spark: SparkSession, sink: str, name: str = "report") -> DataFrame | None:
    """Newest finished report written by a streaming job, or None."""
    run = latest_run(spark, sink)
    return None if run is None else spark.read.parquet(f"{run}/{name}")


def window_counts_state(trips: DataFrame, lateness: str = "72 hours",
                        span: tuple[str, str] = ("2016-01-01", "2016-07-01")) -> DataFrame:
    """Valid trips and revenue per one-hour pickup window, with a watermark.

    Only eligible rows (valid, pickup inside ``span``) reach the watermark, so
    a record with a far-off clock cannot move it. Windows older than the
    watermark are finalised and their state dropped; rows later than
    ``lateness`` behind the newest pickup seen are dropped.
    """
    lo = F.lit(span[0]).cast("timestamp_ntz")
    hi = F.lit(span[1]).cast("timestamp_ntz")
    ts = F.col(PICKUP)
    eligible = trips.where(is_valid() & (ts >= lo) & (ts < hi)).select(
        wallclock_instant(ts).alias("event_time"), "total_amount")
    return (eligible.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 sum_half_up("total_amount").alias("revenue"))
            .select(instant_wallclock(F.col("window.start")).alias("window_start"),
                    instant_wallclock(F.col("window.end")).alias("window_end"),
                    "trip_count", "revenue"))


def stream_window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         lateness: str = "72 hours",
                         span: tuple[str, str] = ("2016-01-01", "2016-07-01"),
                         trigger_once: bool = True, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> StreamingQuery:
    """Count valid trips and revenue per pickup hour window into ``sink``.

    Runs in update mode: each micro-batch emits only the windows it changed,
    which are upserted by window_start into a new version of the (small)
    windows table. A window still open when the input ends is already in the
    table with its current count.
    """
    counts = window_counts_state(
        read_trip_stream(spark, source, max_files_per_trigger, file_glob), lateness, span)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = read_stream_report(session, sink, "windows")
        merged = batch if current is None else current.join(
            batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        publish_run(session, sink, {"windows": merged.repartition(1)}, run_id=_version(batch_id))

    query = _writer(counts, checkpoint, trigger_once, "update").foreachBatch(upsert).start()
    return _run(query, trigger_once)


def stream_query_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """(sink, checkpoint) folders for a new run of a streaming job."""
    base = run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def _trip_files(folder: str) -> str:
    return f"{folder.rstrip('/')}/{TRIP_FILES}"


def enriched_stream_result(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enriched-trips stream over the stored trip table and read its sink."""
    sink, checkpoint = stream_query_folders(spark, "stream_enriched_trips")
    stream_enriched_trips(spark, _trip_files(folder), sink, checkpoint)
    return spark.read.parquet(sink)


def hourly_stream_result(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly-report stream over the stored trip table and read the report."""
    sink, checkpoint = stream_query_folders(spark, "stream_hourly_stats")
    stream_hourly_stats(spark, _trip_files(folder), sink, checkpoint)
    report = read_stream_report(spark, sink)
    if report is None:
        return spark.createDataFrame([], _HOURLY_SCHEMA)
    return sort_report(report, "pickup_hour")


def window_stream_result(spark: SparkSession, folder: str) -> DataFrame:
    """Run the windowed-count stream over the stored trip table and read the windows."""
    sink, checkpoint = stream_query_folders(spark, "stream_window_counts")
    stream_window_counts(spark, _trip_files(folder), sink, checkpoint)
    windows = read_stream_report(spark, sink, "windows")
    if windows is None:
        return spark.createDataFrame([], _WINDOW_SCHEMA)
    return windows.orderBy("window_start")


_HOURLY_SCHEMA = T.StructType([
    T.StructField("pickup_hour", T.IntegerType()), T.StructField("trip_count", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("avg_distance", "avg_fare", "avg_tip", "avg_total", "total_revenue")]])
_WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("trip_count", T.LongType()), T.StructField("revenue", T.DoubleType())])


# What the three streams return over a table delivered as one file, as DuckDB
# SQL: every valid row, the hourly report, and every eligible row per window.
STREAM_ENRICHED_TRIPS_SQL = (f"WITH {features_cte()} SELECT {', '.join(ENRICHED_COLUMNS)} "
                             "FROM t")
STREAM_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS trip_count, {sum2('total_amount')} AS revenue
FROM yellow_trips
WHERE {VALID} AND tpep_pickup_datetime >= TIMESTAMP '2016-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2016-07-01 00:00:00'
GROUP BY 1, 2 ORDER BY 1"""
