"""Parquet trip scans that read as little as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_trips_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                       where: Column | None = None) -> DataFrame:
    """Read trips stored as Parquet, keeping ``where`` rows and ``columns``.

    The filter is applied before the projection, so Catalyst pushes it into the
    scan (``PushedFilters``: row groups whose statistics cannot match are
    skipped; ``PartitionFilters``: partition folders are never listed) and the
    scan reads only the columns the filter and the projection need
    (``ReadSchema``).
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
