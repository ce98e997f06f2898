"""Validity checks of trip records.

Comparisons with NULL are NULL and NaN compares above every number, so NaN is
excluded explicitly. The filters are plain conjunctions of comparisons, which
Spark pushes into Parquet scans (a NULL result drops the row, as a failed
check should); where a check is used as a value, NULL is turned into false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabsight.schema import DEFAULT_BOUNDS, Bounds

# Names of the four checks, in reporting order.
CHECK_NAMES = ("passenger_count", "trip_distance", "fare_amount", "total_amount")


def _open(c: Column, high: float) -> Column:
    """0 < c < high; NULL for NULL, false for NaN."""
    return (c > 0) & (c < high) & ~F.isnan(c)


def _checks(bounds: Bounds) -> dict[str, Column]:
    pc = F.col("passenger_count")
    return {
        "passenger_count": (pc > 0) & (pc <= bounds.max_passengers),
        "trip_distance": _open(F.col("trip_distance"), bounds.max_distance),
        "fare_amount": _open(F.col("fare_amount"), bounds.max_fare),
        "total_amount": _open(F.col("total_amount"), bounds.max_total),
    }


def check_passes(bounds: Bounds = DEFAULT_BOUNDS) -> dict[str, Column]:
    """One boolean Column per check, true when the record passes it, never NULL."""
    return {n: F.coalesce(c, F.lit(False)) for n, c in _checks(bounds).items()}


def is_valid(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Filter predicate: the record passes all four checks. NULL (which a
    filter drops) when a tested value is NULL."""
    checks = _checks(bounds)
    out = None
    for name in CHECK_NAMES:
        out = checks[name] if out is None else out & checks[name]
    return out


def is_invalid(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """True when the record fails at least one check, never NULL."""
    return ~F.coalesce(is_valid(bounds), F.lit(False))


def failed_checks(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Array of the names of the failed checks, in check order; empty if valid."""
    passes = check_passes(bounds)
    flags = [F.when(~passes[n], F.lit(n)) for n in CHECK_NAMES]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def is_occupied_fare(max_fare: float = 500.0) -> Column:
    """Filter predicate: passenger_count > 0 (no upper bound) and
    0 < fare_amount < max_fare."""
    return (F.col("passenger_count") > 0) & _open(F.col("fare_amount"), max_fare)


def is_long_expensive(distance: float = 5.0, fare: float = 20.0) -> Column:
    """Filter predicate: trip_distance > distance and fare_amount > fare."""
    d, f = F.col("trip_distance"), F.col("fare_amount")
    return (d > distance) & ~F.isnan(d) & (f > fare) & ~F.isnan(f)
