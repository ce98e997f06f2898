"""Distributions: histograms, approximate quantiles and approximate distinct counts.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``): each task builds a sketch
per group and only sketches are shuffled, so a group holding a third of all
trips costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: Column | str, width: float) -> DataFrame:
    """Rows per bucket ``[bucket_low, bucket_low + width)`` where bucket_low is
    the largest multiple of ``width`` not above the value; NULLs left out."""
    v = F.col(value) if isinstance(value, str) else value
    low = (F.floor(v / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (df.select(low.alias("bucket_low")).where(F.col("bucket_low").isNotNull())
            .groupBy("bucket_low").agg(F.count(F.lit(1)).alias("trip_count"))
            .select("bucket_low", (F.col("bucket_low") + F.lit(float(width))).alias("bucket_high"),
                    "trip_count")
            .orderBy("bucket_low"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: Column | str,
                     quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``keys``.

    The rank error of each quantile is at most n / ``accuracy``.
    """
    v = F.col(value) if isinstance(value, str) else value
    qs = list(quantiles.values())
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(v, qs, accuracy).alias("_q"))
    return out.select(*keys, "trip_count",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def route_key(pickup: str = "PULocationID", dropoff: str = "DOLocationID") -> Column:
    """One long per ordered (pickup, drop-off) zone pair, without collisions."""
    return F.shiftleft(F.col(pickup).cast("long"), 32).bitwiseOR(
        F.col(dropoff).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def approx_distinct_routes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trip count and approximate distinct routes."""
    return (df.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct(route_key(), rsd).alias("route_count"))
        .orderBy("pickup_date"))
