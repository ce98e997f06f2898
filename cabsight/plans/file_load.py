"""Loads delivered trip CSV files into a trip table, each file once.

Layout under the table folder::

    load=<load id>/part=trips/pickup_ym=2016-03/   trips of the files that the load found new
    load=<load id>/part=quarantine/                lines that do not parse
    load=<load id>/part=files/                     the ledger: one row per loaded file

A load writes beside the table and is moved into it whole at its end. So the ledger always names
exactly the files whose trips the table has, and a stopped load leaves nothing. Only one load may
run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.plans.monthly_load import pickup_month_key
from cabsight.schema import TRIP_COLUMNS, TRIP_FILE_COLUMNS, TRIP_SCHEMA
from cabsight.session import new_run_id
from cabsight.sources.csv import ACCEPTED, REJECTED
from cabsight.sources.deliveries import SKIPPED, list_files, read_delivered_lines
from cabsight.sources.sinks import replaced_folder

COUNTS = ("line_count", "skipped_lines", "quarantined_lines", "accepted_lines", "repeated_lines", "loaded_trips")
_LEDGER = "file_name string, file_no long, " + ", ".join(f"{c} long" for c in COUNTS)
_TRIPS = T.StructType([*TRIP_SCHEMA.fields, T.StructField("pickup_ym", T.StringType())])
_QUARANTINE = "file_name string, line_no long, line string"
# Bits of a trip id that hold the line number; the file's number in the ledger stands above.
_LINE_BITS = 32


def _loaded(spark: SparkSession, table: str, part: str, schema: T.StructType | str) -> DataFrame:
    none = spark.createDataFrame([], schema)
    try:
        found = (spark.read.schema(schema).option("basePath", table)
                 .parquet(f"{table.rstrip('/')}/load=*/part={part}"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return none
    return found.select(*none.columns)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row per loaded file: its name and number, and what became of its lines."""
    return _loaded(spark, table, "files", _LEDGER)


def read_loaded_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trips of all loaded files, with ``pickup_ym``, their pickup month."""
    return _loaded(spark, table, "trips", _TRIPS)


def read_quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of every rejected line."""
    return _loaded(spark, table, "quarantine", _QUARANTINE)


def load_new_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the CSV files below ``folder`` that ``table`` does not have yet; returns the ledger.

    Lines of a file whose 21 values are all equal give one trip, that of the first of them. A
    trip's id is made of its file's number in the ledger and its line number, so it is unique,
    and a load that is run again after a stop gives the same ids.
    """
    ledger = read_ledger(spark, table)
    # The names of new files pass through the driver, as Spark's own list of files to read does.
    new = list_files(spark, folder).join(ledger, "file_name", "left_anti").orderBy("file_name").collect()
    if not new:
        return ledger
    start = (ledger.agg(F.max("file_no")).first()[0] or 0) + 1
    files = spark.createDataFrame([(f["file_name"], start + k) for k, f in enumerate(new)],
                                  "file_name string, file_no long")
    lines = read_delivered_lines(spark, folder, [f["path"] for f in new])
    with replaced_folder(spark, f"{table.rstrip('/')}/load={new_run_id()}") as staged:
        (lines.where(F.col("status") == REJECTED).select("file_name", "line_no", "line")
         .write.parquet(f"{staged}/part=quarantine"))
        trips = (lines.where(F.col("status") == ACCEPTED).groupBy("file_name", *TRIP_FILE_COLUMNS)
                 .agg(F.min("line_no").alias("line_no")).join(files, "file_name")
                 .withColumn("trip_id", F.shiftleft("file_no", _LINE_BITS) + F.col("line_no"))
                 .select(*TRIP_COLUMNS, pickup_month_key().alias("pickup_ym")))
        trips.hint("rebalance", "pickup_ym").write.partitionBy("pickup_ym").parquet(f"{staged}/part=trips")
        _account(files, lines, spark.read.schema(_TRIPS).parquet(f"{staged}/part=trips")).write.parquet(f"{staged}/part=files")
    return read_ledger(spark, table)


def _account(files: DataFrame, lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Ledger rows of ``files``: their lines by status, and the trips they gave."""
    def status(name: str) -> Column:
        return F.count_if(F.col("status") == name)

    counted = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), status(SKIPPED).alias("skipped_lines"),
        status(REJECTED).alias("quarantined_lines"), status(ACCEPTED).alias("accepted_lines"))
    loaded = trips.groupBy(F.shiftright("trip_id", _LINE_BITS).alias("file_no")).agg(
        F.count(F.lit(1)).alias("loaded_trips"))
    rows = files.join(counted, "file_name", "left").join(loaded, "file_no", "left").fillna(0)
    return rows.withColumn("repeated_lines", F.col("accepted_lines") - F.col("loaded_trips")).select(
        "file_name", "file_no", *COUNTS)
