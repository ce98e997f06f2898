"""Readers and writers: Parquet and CSV trip data, lookups, reports and runs."""

from cabsight.sources.csv import parse_trip_lines, read_trips_csv
from cabsight.sources.parquet import read_trips_parquet
from cabsight.sources.sinks import (
    compact_dataset,
    latest_run,
    publish_run,
    replaced_folder,
    write_partitioned,
    write_report,
)
from cabsight.sources.tables import read_payment_types, read_table, read_trips, read_zones

__all__ = [
    "compact_dataset", "latest_run", "parse_trip_lines", "publish_run", "read_payment_types",
    "read_table", "read_trips", "read_trips_csv", "read_trips_parquet", "read_zones", "replaced_folder",
    "write_partitioned", "write_report",
]
