"""Ingest of raw trip CSV files held as one row per line.

Every data line is parsed once and written in one pass, partitioned by status:
``status=accepted`` holds the typed trip rows and ``status=rejected`` the
quarantined lines with their file name and line number. A per-file header
check is written beside them; the run becomes visible only when all are
written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from cabsight.schema import TRIP_FILE_COLUMNS
from cabsight.sources.csv import ACCEPTED, REJECTED, parse_trip_lines
from cabsight.sources.sinks import publish_run


@dataclass
class IngestResult:
    """Datasets written by one ingest run, read back."""

    run_folder: str
    accepted: DataFrame
    quarantine: DataFrame
    file_headers: DataFrame


def ingest_trip_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> IngestResult:
    """Parse ``lines`` (file_name, line_no, line) and write accepted trips,
    rejected lines and the header check as Parquet in a new run."""
    parsed = parse_trip_lines(lines)
    folder = publish_run(spark, out_root, {"lines": parsed.lines,
                                           "file_headers": parsed.file_headers},
                         partition_by={"lines": ["status"]})
    written = spark.read.schema(parsed.lines.schema).parquet(f"{folder}/lines")
    accepted = written.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *TRIP_FILE_COLUMNS)
    quarantine = written.where(F.col("status") == REJECTED).select("file_name", "line_no", "line")
    return IngestResult(folder, accepted, quarantine,
                        spark.read.parquet(f"{folder}/file_headers"))
