"""Stages shared by the queries: raw, valid and enriched trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.functions.features import duration_seconds
from cabsight.operators.enrich import enrich_trips, with_day_type, with_pickup_date
from cabsight.operators.filters import filter_valid, select_trip_columns
from cabsight.sources.tables import read_trips


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered trip records."""
    return read_trips(spark, folder)


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Records passing the four validity checks, all columns."""
    return filter_valid(read_trips(spark, folder))


def enrich_valid(df: DataFrame) -> DataFrame:
    """Valid trips reduced to trip_id, where there is one, and the report columns, plus the
    features."""
    keep = ("trip_id",) if "trip_id" in df.columns else ()
    return enrich_trips(select_trip_columns(filter_valid(df), keep=keep))


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with the eight features: trip_id, the twelve report columns,
    then the features."""
    return enrich_valid(read_trips(spark, folder))


def analysis_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with every column, the features, day_type, pickup_date and
    duration_seconds, for the analyses; unused columns are pruned by Catalyst."""
    df = enrich_trips(valid_trips(spark, folder))
    return with_pickup_date(with_day_type(df)).withColumn("duration_seconds", duration_seconds())
