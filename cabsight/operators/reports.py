"""Grouped trip reports, counts and sorts.

Every grouped report runs as a partial aggregate in each task followed by one
shuffle of the partial rows on the group key, so a key that holds a third of
all trips still sends only one partial row per task. Means and sums are exact
decimals rounded half up (see :mod:`cabsight.functions.aggregates`), so the
answer does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.functions.aggregates import (
    exact_mean,
    exact_sum,
    mean_half_up,
    sum_from_parts,
    sum_half_up,
    sum_parts,
)
from cabsight.functions.checks import is_long_expensive, is_occupied_fare, is_valid
from cabsight.functions.features import day_type
from cabsight.operators.filters import filter_moving
from cabsight.schema import DAY_TYPES, PERIODS


def _period_order(col: str = "time_of_day") -> Column:
    c = F.col(col)
    expr = None
    for i, name in enumerate(PERIODS, start=1):
        expr = F.when(c == name, i) if expr is None else expr.when(c == name, i)
    return expr


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort on ``keys``, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_by_period(df: DataFrame, day_col: str = "day_type",
                   period_col: str = "time_of_day", by: Sequence[str] = ()) -> DataFrame:
    """Weekdays before weekends, then Morning, Afternoon, Evening, Night, within each ``by``."""
    day_rank = F.when(F.col(day_col) == DAY_TYPES[0], 0).otherwise(1)
    return df.orderBy(*by, day_rank, _period_order(period_col))


def preview_trips(df: DataFrame, n: int = 10, columns: Sequence[str] | None = None,
                  order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the ``n`` smallest, in order.

    A sort followed by a limit plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its own ``n`` best rows and only those reach one task.
    """
    if columns is not None:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def hourly_stats(df: DataFrame) -> DataFrame:
    """Per pickup hour (NULL a group, first): trip_count, avg_distance, avg_fare,
    avg_tip, avg_total and total_revenue, sorted by hour."""
    out = df.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("trip_distance").alias("avg_distance"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("tip_amount").alias("avg_tip"),
        mean_half_up("total_amount").alias("avg_total"),
        sum_half_up("total_amount").alias("total_revenue"),
    )
    return sort_report(out, "pickup_hour")


def weekend_comparison(df: DataFrame) -> DataFrame:
    """Weekday against weekend trips per period of the day, over moving trips:
    trip_count and the means of distance, fare, tip percentage and fare per
    mile, Weekday first, periods in day order."""
    out = (filter_moving(df).groupBy("is_weekend", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("trip_distance").alias("avg_distance"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("tip_percentage").alias("avg_tip_pct"),
        mean_half_up("fare_per_mile").alias("avg_fare_per_mile"),
    ).withColumn("day_type", day_type("is_weekend")))
    return (out.orderBy(F.col("is_weekend").asc_nulls_first(), _period_order())
            .select("day_type", "time_of_day", "trip_count", "avg_distance", "avg_fare",
                    "avg_tip_pct", "avg_fare_per_mile"))


def passenger_stats(df: DataFrame) -> DataFrame:
    """Per party size: trip_count, avg_distance, avg_fare, avg_tip, avg_tip_pct
    and total_revenue, sorted by party size."""
    out = df.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("trip_distance").alias("avg_distance"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("tip_amount").alias("avg_tip"),
        mean_half_up("tip_percentage").alias("avg_tip_pct"),
        sum_half_up("total_amount").alias("total_revenue"),
    )
    return sort_report(out, "passenger_count")


def payment_time_stats(df: DataFrame) -> DataFrame:
    """Per payment code and period: trip_count, avg_fare, avg_tip and
    avg_tip_pct, sorted by code (NULL first) then period name."""
    out = df.groupBy("payment_type", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("tip_amount").alias("avg_tip"),
        mean_half_up("tip_percentage").alias("avg_tip_pct"),
    )
    return sort_report(out, "payment_type", "time_of_day")


def frequent_passenger_counts(df: DataFrame, more_than: int = 1000) -> DataFrame:
    """Party sizes (NULL a group) seen in more than ``more_than`` rows: the
    count filter runs after the aggregate, as a HAVING clause."""
    return df.groupBy("passenger_count").count().where(F.col("count") > more_than)


def passenger_counts(df: DataFrame) -> DataFrame:
    """Number of rows per party size."""
    return df.groupBy("passenger_count").count()


def count_trips(df: DataFrame) -> DataFrame:
    """One row, ``trip_count``: the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias("trip_count"))


def stage_counts(df: DataFrame) -> DataFrame:
    """Rows at each cleaning stage, counted in one scan: raw, occupied with a
    fare in range, valid, and valid long expensive trips."""
    valid = is_valid()
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_occupied_fare()).alias("occupied_fare_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & is_long_expensive()).alias("long_expensive_rows"),
    )


def mean_fare(df: DataFrame) -> DataFrame:
    """One row, ``mean_fare``: the unrounded mean fare, NULL on empty input.

    The mean is taken over exact decimals, then returned as a double, so it
    does not depend on the order rows are summed in.
    """
    return df.agg(exact_mean("fare_amount").alias("mean_fare"))


@contextmanager
def cached_trips(df: DataFrame,
                 level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for repeated use inside the block and release it afterwards.

    Blocks lost with an executor are recomputed from the lineage, so the cache
    speeds repeated actions up without being needed for correctness.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.05) -> list[int]:
    """Hashes of the key values that hold at least ``min_share`` of all rows, and perhaps of some
    that hold a little less. One pass with a summary of fixed size, so at most ``1 / min_share``
    values or so come back, however many keys there are."""
    at_most = math.ceil(1 / min_share)
    found, rows = df.agg(F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(at_most), F.lit(64 * at_most)),
                         F.count(F.lit(1))).first()
    return [item for item, count in found or () if count >= min_share * rows]


def salted_stats(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str],
                 salts: int | None = 16, min_share: float = 0.05) -> DataFrame:
    """Exact count and sums of ``measures`` per ``keys``, aggregated through a salt for hot keys.

    The first aggregate groups by the keys plus a salt. It is taken from the input partition for
    keys with ``min_share`` of all rows, which are so spread over up to ``salts`` reducers, and is
    the same for all others; the second combines at most ``salts`` partial rows per key. Sums are
    exact decimals, so the result equals the unsalted aggregate. ``measures`` maps output names to
    input columns; sums come back as doubles. With ``salts=None`` it is one plain
    partial-and-final aggregate.
    """
    hot = hot_keys(df, keys, min_share) if salts else []
    if not hot:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("trip_count"),
            *[exact_sum(col).alias(name) for name, col in measures.items()])
    salt = F.when(F.xxhash64(*keys).isin(hot), F.pmod(F.spark_partition_id(), F.lit(salts))).otherwise(0)
    first = df.withColumn("_salt", salt).groupBy(*keys, "_salt").agg(
        F.count(F.lit(1)).alias("_n"),
        *[part.alias(f"_{name}_{k}") for name, col in measures.items() for k, part in enumerate(sum_parts(col))],
    )
    return first.groupBy(*keys).agg(
        F.sum("_n").alias("trip_count"),
        *[sum_from_parts(*[F.sum(f"_{name}_{k}") for k in range(3)]).alias(name) for name in measures],
    )
