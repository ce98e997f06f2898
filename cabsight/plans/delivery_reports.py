"""The trip reports of each delivery of CSV files.

A delivery is a folder of trip files, such as one month's. Files need neither trip ids nor zone
ids, and their headers may differ. Output replaces what an earlier run left at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators.enrich import enrich_trips
from cabsight.operators.filters import filter_valid, select_trip_columns
from cabsight.operators.reports import cached_trips
from cabsight.plans.report_job import REPORT_PARTS_SQL, TRIPS_VIEW, query_trips, reports_from_parts
from cabsight.sources.csv import ACCEPTED
from cabsight.sources.deliveries import list_files, read_delivered_lines
from cabsight.sources.sinks import replaced_folder

def report_deliveries(spark: SparkSession, source: str, out: str) -> dict[str, DataFrame]:
    """Four reports for every folder of trip CSV files below ``source``.

    Writes ``hourly_stats``, ``weekend_comparison``, ``passenger_stats`` and
    ``payment_time_stats``, each with a column ``folder``, and ``processed_trips``, all valid
    trips with the eight features, one folder per pickup hour, under ``out``. Returns the reports
    by name, read back. A trip belongs to its file's folder, whatever its pickup time says.
    """
    paths = [f["path"] for f in list_files(spark, source).select("path").collect()]
    if not paths:
        raise FileNotFoundError(f"no CSV files below {source}")
    lines = read_delivered_lines(spark, source, paths).where(F.col("status") == ACCEPTED)
    # Files without a slash in their name belong to the empty folder.
    lines = lines.withColumn("folder", F.regexp_extract("file_name", r"(?s)^(.*)/[^/]*$", 1))
    trips = enrich_trips(select_trip_columns(filter_valid(lines), keep=("folder",)))
    with replaced_folder(spark, out) as staged:
        path = f"{staged}/processed_trips"
        trips.hint("rebalance", "pickup_hour").write.partitionBy("pickup_hour").parquet(path)
        written = spark.read.schema(trips.schema).parquet(path)
        parts = query_trips(written, REPORT_PARTS_SQL.format(view=TRIPS_VIEW, by="folder, "))
        with cached_trips(parts) as kept:
            built = reports_from_parts(kept, by=("folder",))
            for name, report in built.items():
                report.write.parquet(f"{staged}/{name}")
    return {name: spark.read.parquet(f"{out.rstrip('/')}/{name}") for name in built}
