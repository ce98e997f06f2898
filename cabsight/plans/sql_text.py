"""DuckDB SQL fragments shared by the SQL statements of the queries.

They restate the library's rules in plain SQL: the validity predicate, the
eight features, exact half-up rounding of values, sums, means and shares.
"""

from __future__ import annotations

VALID = ("(passenger_count > 0 AND passenger_count <= 6 AND trip_distance > 0 "
         "AND trip_distance < 100 AND NOT isnan(trip_distance) AND fare_amount > 0 "
         "AND fare_amount < 500 AND total_amount > 0 AND total_amount < 600)")

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SECONDS = f"date_diff('second', {PICKUP}, {DROPOFF})"
HOUR = f"CAST(hour({PICKUP}) AS INTEGER)"
DOW = f"CAST(dayofweek({PICKUP}) + 1 AS INTEGER)"


def round2(x: str) -> str:
    """Half-up rounding of a double's shortest decimal form to 2 places."""
    return (f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} ELSE CAST(ROUND(CAST(CAST({x} "
            f"AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END)")


def _dec(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,4))"


def sum2(x: str) -> str:
    """Exact sum rounded half up to 2 places."""
    return f"CAST(ROUND(SUM({_dec(x)}), 2) AS DOUBLE)"


def exact_sum(x: str) -> str:
    """Exact sum as a double."""
    return f"CAST(SUM({_dec(x)}) AS DOUBLE)"


def mean2(x: str) -> str:
    """Exact mean, skipping NULLs, rounded half up to 2 places."""
    i = f"CAST(SUM({_dec(x)}) * 10000 AS HUGEINT)"
    n = f"COUNT({x})"
    return (f"(CASE WHEN {n} = 0 THEN NULL WHEN {i} >= 0 "
            f"THEN CAST(({i} * 2 + 100 * {n}) // (200 * {n}) AS DOUBLE) / 100 "
            f"ELSE -CAST(((-{i}) * 2 + 100 * {n}) // (200 * {n}) AS DOUBLE) / 100 END)")


def ratio2(num: str, den: str) -> str:
    """num / den for integers (den >= 0) to 2 places, halves away from zero."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL WHEN {n} >= 0 "
            f"THEN CAST(({n} * 200 + {d}) // (2 * {d}) AS DOUBLE) / 100 "
            f"ELSE -CAST(((-{n}) * 200 + {d}) // (2 * {d}) AS DOUBLE) / 100 END)")


def pct2(part: str, whole: str) -> str:
    """100 * part / whole for counts, rounded half up to 2 places."""
    return ratio2(f"({part}) * 100", whole)


def minutes2(seconds: str) -> str:
    """Mean of whole seconds in minutes, rounded half up to 2 places."""
    return ratio2(f"SUM({seconds})", f"COUNT({seconds}) * 60")


PERIOD_OF = ("CASE WHEN {h} BETWEEN 6 AND 11 THEN 'Morning' WHEN {h} BETWEEN 12 AND 17 "
             "THEN 'Afternoon' WHEN {h} BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END")


def features_cte(where: str = VALID, name: str = "t") -> str:
    """A CTE of the trip columns plus the eight features, over rows ``where``."""
    h = f"hour({PICKUP})"
    return f"""{name} AS (
  SELECT *,
    {HOUR} AS pickup_hour,
    {DOW} AS pickup_dayofweek,
    CAST(month({PICKUP}) AS INTEGER) AS pickup_month,
    {SECONDS} / 60.0 AS trip_duration_minutes,
    {SECONDS} AS duration_seconds,
    CASE WHEN trip_distance > 0 THEN {round2('fare_amount / trip_distance')}
         ELSE CAST(0 AS DOUBLE) END AS fare_per_mile,
    CASE WHEN fare_amount > 0 THEN {round2('tip_amount / fare_amount * 100')}
         ELSE CAST(0 AS DOUBLE) END AS tip_percentage,
    CASE WHEN dayofweek({PICKUP}) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN dayofweek({PICKUP}) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    {PERIOD_OF.format(h=h)} AS time_of_day,
    CAST({PICKUP} AS DATE) AS pickup_date
  FROM yellow_trips WHERE {where})"""
