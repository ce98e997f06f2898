"""Delivered CSV files: mixed headers, line numbers across blocks, single loading and reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabsight.operators import reports
from cabsight.plans import file_load
from cabsight.plans.common import enrich_valid
from cabsight.plans.delivery_reports import report_deliveries
from cabsight.plans.file_load import load_new_files, read_ledger, read_loaded_trips, read_quarantined_lines
from cabsight.schema import REPORT_COLUMNS, TRIP_FILE_HEADER
from cabsight.sources.deliveries import list_files, read_delivered_lines
from tests.conftest import same_rows

# Made-up trips: one as in a file with all columns, one as in a file without zone ids.
FULL = "1,2016-01-05 08:00:00,2016-01-05 08:10:00,1,1.5,-73.9,40.7,1,N,-73.8,40.8,1,{fare},0,0.5,1,0,0.3,9.8,7,9"
SHORT_HEADER = ",".join(REPORT_COLUMNS)
SHORT = "2016-02-05 09:00:00,2016-02-05 09:10:00,2,2.5,{fare},1,9.8,1,-73.9,40.7,-73.8,40.8"


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        out.write("".join(line + end for line in lines))


def _paths(spark, folder):
    return [r.path for r in list_files(spark, folder).collect()]


def test_lines_are_numbered_across_blocks(spark, scratch):
    fares = {f"2016-0{m}/a b+[{m}]%.csv": [f"{n}.{m}" for n in range(1, 400 * m)] for m in (1, 2, 3)}
    for name, values in fares.items():
        _write(scratch, name, [TRIP_FILE_HEADER, *[FULL.format(fare=v) for v in values]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_delivered_lines(spark, scratch, _paths(spark, scratch))
        assert lines.rdd.getNumPartitions() > 3
        got = lines.where("status = 'accepted'").select("file_name", "line_no", "fare_amount").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted(
        (name, k, float(v)) for name, values in fares.items() for k, v in enumerate(values, 2))


def test_files_are_read_by_their_own_headers(spark, scratch):
    turned = ",".join(reversed(TRIP_FILE_HEADER.split(",")))
    _write(scratch, "a/full.csv", [TRIP_FILE_HEADER, FULL.format(fare=7.5), "# note", "", TRIP_FILE_HEADER, "1,2"], "\r\n")
    _write(scratch, "a/turned.csv", [turned, ",".join(reversed(FULL.format(fare=8.5).split(",")))])
    _write(scratch, "b/short.csv", [SHORT_HEADER, SHORT.format(fare=9.5)])
    _write(scratch, "b/no_header.csv", [FULL.format(fare=1), FULL.format(fare=2)])
    _write(scratch, "b/unknown.csv", [SHORT_HEADER + ",colour", SHORT.format(fare=1) + ",red"])
    _write(scratch, "b/notes.txt", ["not a trip file"])
    lines = read_delivered_lines(spark, scratch, _paths(spark, scratch)).collect()
    taken = {r.file_name: (r.fare_amount, r.passenger_count, r.PULocationID) for r in lines if r.status == "accepted"}
    assert taken == {"a/full.csv": (7.5, 1, 7), "a/turned.csv": (8.5, 1, 7), "b/short.csv": (9.5, 2, None)}
    assert sorted((r.file_name, r.line_no) for r in lines if r.status == "rejected") == [
        ("a/full.csv", 6), ("b/no_header.csv", 1), ("b/no_header.csv", 2), ("b/unknown.csv", 1), ("b/unknown.csv", 2)]
    assert sum(r.status == "skipped" for r in lines) == 6


def test_each_file_is_loaded_once(spark, scratch, monkeypatch):
    source, table = f"{scratch}/in", f"{scratch}/table"
    _write(source, "m/1.csv", [TRIP_FILE_HEADER, FULL.format(fare=1), FULL.format(fare=2), FULL.format(fare=1), "junk"])
    _write(source, "m/empty.csv", [])
    first = load_new_files(spark, source, table).collect()
    assert {r.file_name: tuple(r)[2:] for r in first} == {"m/1.csv": (5, 1, 1, 3, 1, 2)}
    trips = read_loaded_trips(spark, table).collect()
    assert same_rows(load_new_files(spark, source, table).collect(), first)

    # A load that stops before its end changes nothing; the next one loads the file.
    _write(source, "m/0.csv", [SHORT_HEADER, SHORT.format(fare=3)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(file_load, "_account", stop)
        load_new_files(spark, source, table)
    assert same_rows(read_loaded_trips(spark, table).collect(), trips)
    assert read_ledger(spark, table).count() == 1
    load_new_files(spark, source, table)
    loaded = read_loaded_trips(spark, table)
    assert same_rows(loaded.where("pickup_ym = '2016-01'").collect(), trips)
    assert [r.fare_amount for r in loaded.where("pickup_ym = '2016-02'").collect()] == [3.0]
    assert loaded.select("trip_id").distinct().count() == 3
    assert [tuple(r) for r in read_quarantined_lines(spark, table).collect()] == [("m/1.csv", 5, "junk")]


def test_reports_of_each_delivery_replace_earlier_ones(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _write(source, "jan/1.csv", [TRIP_FILE_HEADER, *[FULL.format(fare=f) for f in (5, 7, 7, -1)]])
    _write(source, "feb/1.csv", [SHORT_HEADER, SHORT.format(fare=9)])
    report_deliveries(spark, source, out)
    _write(source, "feb/2.csv", [SHORT_HEADER, SHORT.format(fare=10)])
    built = report_deliveries(spark, source, out)
    lines = read_delivered_lines(spark, source, _paths(spark, source)).where("status = 'accepted'")
    for folder, n in (("jan", 3), ("feb", 2)):
        trips = enrich_valid(lines.where(F.col("file_name").startswith(folder)))
        assert trips.count() == n
        for name, report in built.items():
            own = report.where(F.col("folder") == folder).drop("folder")
            assert same_rows(own.collect(), getattr(reports, name)(trips).collect()), name
    assert spark.read.parquet(f"{out}/processed_trips").count() == 5
