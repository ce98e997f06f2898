"""Batch jobs: outputs, reruns, restarts and round trips."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabsight.operators import reports
from cabsight.operators.quality import with_reasons
from cabsight.plans import jobs
from cabsight.plans.common import enrich_valid, raw_trips, valid_trips
from cabsight.plans.hourly_merge import batch_totals, merge_hourly_batch, read_hourly_totals
from cabsight.plans.ingest import ingest_trip_lines
from cabsight.schema import ENRICHED_COLUMNS, TRIP_COLUMNS, TRIP_FILE_HEADER
from cabsight.sources.csv import parse_trip_lines
from cabsight.sources.sinks import compact_dataset, replaced_folder, write_report
from tests.conftest import same_rows

FMT = "yyyy-MM-dd HH:mm:ss"


def _export_csv(df, path):
    (df.select(*TRIP_COLUMNS).write.option("header", True).option("timestampNTZFormat", FMT)
     .csv(path))


def test_stopped_write_leaves_earlier_output(spark, scratch):
    for n in (3, 5):
        write_report(spark.range(n), f"{scratch}/report")
        assert spark.read.parquet(f"{scratch}/report").count() == n
    with pytest.raises(RuntimeError), replaced_folder(spark, f"{scratch}/report") as staged:
        spark.range(9).write.parquet(staged)
        raise RuntimeError("stopped")
    assert spark.read.parquet(f"{scratch}/report").count() == 5


def test_processed_sample_is_capped_subset(spark, sf001):
    out = jobs.processed_trips_sample(spark, sf001, limit=500)
    assert out.columns == list(ENRICHED_COLUMNS)
    sample = out.collect()
    assert len(sample) == 500
    full = enrich_valid(raw_trips(spark, sf001))
    assert out.subtract(full).count() == 0


def _python_parse(lines):
    """Brute-force line parser written from the line rules, for comparison."""
    import re
    cols = TRIP_FILE_HEADER.split(",")
    ints = {"VendorID", "passenger_count", "RateCodeID", "payment_type", "PULocationID",
            "DOLocationID"}
    stamps = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    accepted, rejected = {}, {}
    for (name, no, line) in lines:
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip() or text.startswith("#") or text == TRIP_FILE_HEADER:
            continue
        fields = [re.sub(r'^[\s"]+|[\s"]+$', "", f) for f in text.split(",")]
        ok = len(fields) == len(cols)
        values = []
        for col, f in zip(cols, fields):
            if f == "":
                values.append(None)
                continue
            try:
                if col in ints:
                    assert re.fullmatch(r"[+-]?\d+", f)
                    v = int(f)
                    assert -2**31 <= v < 2**31
                elif col in stamps:
                    assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f)
                    v = datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
                elif col == "store_and_fwd_flag":
                    v = f
                elif f.lower() == "nan":
                    v = float("nan")
                else:
                    assert re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f)
                    v = float(f)
            except (AssertionError, ValueError):
                ok = False
                break
            values.append(v)
        if ok:
            accepted[(name, no)] = tuple(values)
        else:
            rejected[(name, no)] = line
    return accepted, rejected


def test_line_parser_matches_brute_force(spark, data_root):
    for table_set in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{data_root}/{table_set}/trip_csv_lines.parquet")
        rows = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
        want_ok, want_bad = _python_parse(sorted(set(rows)))
        parsed = parse_trip_lines(lines)
        got_ok = {(r[0], r[1]): tuple(r[2:]) for r in parsed.accepted.collect()}
        got_bad = {(r[0], r[1]): r[2] for r in parsed.rejected.collect()}
        assert set(got_ok) == set(want_ok) and got_bad == want_bad
        for key, values in want_ok.items():
            assert same_rows([got_ok[key]], [values], True), key


def test_line_parser_odd_lines(spark, scratch):
    # Made-up delivered lines: a header, a comment, a blank line, a good line with
    # padding, quotes and a carriage return, and lines with junk or a wrong arity.
    good = ('1,"2016-01-01 00:00:01", 2016-01-01 00:10:00 ,1,1.5,,,1,N,,,1,7.5,0.5,0.5,1,'
            '0,0.3,9.8,1,2\r')
    lines = [("f.csv", 1, TRIP_FILE_HEADER), ("f.csv", 2, "# comment"), ("f.csv", 3, "  "),
             ("f.csv", 4, good), ("f.csv", 5, good.replace("7.5", "abc")),
             ("f.csv", 6, good.replace(",1,2\r", ",1")), ("f.csv", 7, TRIP_FILE_HEADER),
             ("f.csv", 8, good.replace("1.5", "NaN")),
             ("f.csv", 9, good.replace("2016-01-01 00:00:01", "2016-02-30 00:00:01")),
             ("f.csv", 4, good)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    result = ingest_trip_lines(spark, df, scratch)
    assert sorted(r.line_no for r in result.accepted.collect()) == [4, 8]
    assert sorted(r.line_no for r in result.quarantine.collect()) == [5, 6, 9]
    assert result.file_headers.first().header_ok is True


def test_monthly_load_query_has_one_row_per_trip(spark, sf001):
    out = jobs.monthly_trip_load(spark, sf001)
    raw = raw_trips(spark, sf001)
    expected = raw.where(F.col("tpep_pickup_datetime").isNotNull()).select("trip_id").distinct()
    assert out.count() == expected.count() == out.select("trip_id").distinct().count()


def test_hourly_merge_is_order_and_repeat_independent(spark, sf001, scratch):
    trips = raw_trips(spark, sf001)
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    batches = ["2016-03", "2016-01", "2016-03", "2016-02", "2016-06", "2016-04", "2016-05"]
    for m in batches:
        merge_hourly_batch(spark, trips.where(month == m), scratch)
    got = read_hourly_totals(spark, scratch)
    in_span = trips.where(month.isin(*batches))
    assert same_rows(got.collect(), batch_totals(in_span).collect())


def test_hourly_merge_query_matches_single_batch(spark, sf001):
    got = jobs.hourly_stats_merge(spark, sf001)
    assert same_rows(got.collect(), batch_totals(raw_trips(spark, sf001)).collect())


def test_compaction_round_trip(spark, sf001, scratch):
    src, dst = f"{scratch}/small", f"{scratch}/big"
    raw = raw_trips(spark, sf001)
    raw.repartition(40).write.parquet(src)
    compact_dataset(spark, src, dst, target_bytes=256 * 1024)
    out = spark.read.parquet(dst)
    assert out.schema == spark.read.parquet(src).schema
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0
    n_in = len(glob.glob(f"{src}/*.parquet"))
    sizes = [os.path.getsize(f) for f in glob.glob(f"{dst}/*.parquet")]
    assert len(sizes) < n_in and max(sizes) < 2 * 256 * 1024


def test_compaction_refuses_its_source(spark, scratch):
    with pytest.raises(ValueError):
        compact_dataset(spark, scratch, scratch + "/")


def test_invalid_reasons_are_written(spark, sf001):
    out = jobs.invalid_trip_reasons(spark, sf001)
    expected = with_reasons(raw_trips(spark, sf001)).select("trip_id", "reasons")
    assert same_rows(out.collect(), expected.collect())
    assert out.count() == raw_trips(spark, sf001).count() - valid_trips(spark, sf001).count()


def test_csv_reader_with_inferred_types(spark, sf001, scratch):
    from cabsight.sources.csv import read_trips_csv
    raw = raw_trips(spark, sf001)
    _export_csv(raw, f"{scratch}/in")
    inferred = read_trips_csv(spark, f"{scratch}/in", schema=None)
    assert dict(inferred.dtypes)["trip_distance"] == "double"
    got = reports.hourly_stats(enrich_valid(inferred)).collect()
    assert same_rows(got, reports.hourly_stats(enrich_valid(raw)).collect(), True)


def test_csv_reader_checks_header_names(spark, scratch):
    from cabsight.sources.csv import read_trips_csv
    # A made-up file whose header names the columns in another order.
    with open(f"{scratch}/bad.csv", "w") as out:
        out.write("VendorID,trip_id\n1,2\n")
    with pytest.raises(Exception):
        read_trips_csv(spark, f"{scratch}/bad.csv").collect()


def test_compaction_keeps_partition_layout(spark, sf001, scratch):
    src, dst = f"{scratch}/by_vendor", f"{scratch}/compact"
    raw = raw_trips(spark, sf001)
    raw.repartition(12).write.partitionBy("VendorID").parquet(src)
    compact_dataset(spark, src, dst, partition_by=["VendorID"])
    out = spark.read.parquet(dst)
    assert [f.endswith(".parquet") for f in os.listdir(f"{dst}/VendorID=1")].count(True) == 1
    assert out.select(*TRIP_COLUMNS).exceptAll(raw).count() == 0
    assert out.count() == raw.count()


def test_hourly_merge_ignores_a_stopped_merge(spark, sf001, scratch):
    trips = raw_trips(spark, sf001)
    january = trips.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2016-01")
    merge_hourly_batch(spark, january, scratch)
    done = read_hourly_totals(spark, scratch).collect()
    # A merge that stopped after writing its rows but before recording itself.
    batch_totals(trips).write.parquet(f"{scratch}/run=99999999T000000000000-stopped/totals")
    assert same_rows(read_hourly_totals(spark, scratch).collect(), done)


def test_jobs_over_empty_tables(spark, sf001, scratch):
    for table in ("yellow_trips", "trip_csv_lines"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.processed_trips_sample, jobs.csv_trip_ingest, jobs.trip_report_job_parquet):
        assert job(spark, scratch).count() == 0
