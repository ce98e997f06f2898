"""Shared fixtures: one local Spark session, the stored test tables and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("yellow_trips", "taxi_zones", "payment_types", "trip_csv_lines", "trip_deliveries")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabsight-test-"))
    yield session


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cabsight-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(rows, digits: int = 6) -> list[tuple]:
    return [tuple(normalize(v, digits) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a, b, ordered: bool = False) -> bool:
    a, b = rows_of(a), rows_of(b)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b
