"""Per-trip features as Spark Columns.

All of these are built-in expressions, so they stay inside whole-stage code
generation. Timestamps are wall-clock times; durations are differences of
wall-clock times and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabsight.schema import DROPOFF, PICKUP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: Column | str = PICKUP) -> Column:
    """Hour of the pickup, 0-23; NULL for a NULL time."""
    return F.hour(_col(ts))


def pickup_dayofweek(ts: Column | str = PICKUP) -> Column:
    """Day of week of the pickup, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def pickup_month(ts: Column | str = PICKUP) -> Column:
    """Month of the pickup, 1-12."""
    return F.month(_col(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``. For wall-clock times this is
    plain calendar arithmetic, the same in every session time zone (also for
    times that a zone skips or repeats when its clocks change)."""
    return (end - start).cast("interval second").cast("long")


def duration_seconds(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Whole wall-clock seconds from pickup to drop-off; may be zero or negative."""
    return seconds_between(_col(pickup), _col(dropoff))


def trip_duration_minutes(pickup: Column | str = PICKUP,
                          dropoff: Column | str = DROPOFF) -> Column:
    """Wall-clock minutes from pickup to drop-off, unrounded."""
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def fare_per_mile_or_null(fare: Column | str = "fare_amount",
                          distance: Column | str = "trip_distance") -> Column:
    """Fare / distance to 2 places (halves up): NULL for a zero or NULL distance.

    NaN distance gives NaN. ``try_divide`` keeps a zero divisor from failing the
    query under ANSI mode.
    """
    return F.round(F.try_divide(_col(fare), _col(distance)), 2)


def fare_per_mile(fare: Column | str = "fare_amount",
                  distance: Column | str = "trip_distance") -> Column:
    """Fare / distance to 2 places (halves up) when distance > 0, otherwise 0.0."""
    d = _col(distance)
    return F.when(d > 0, F.round(_col(fare) / d, 2)).otherwise(F.lit(0.0))


def tip_percentage(tip: Column | str = "tip_amount",
                   fare: Column | str = "fare_amount") -> Column:
    """(tip / fare) * 100 to 2 places (halves up) when fare > 0, otherwise 0.0.

    A NULL tip with a positive fare gives NULL; the value is not capped.
    """
    f = _col(fare)
    return F.when(f > 0, F.round((_col(tip) / f) * 100, 2)).otherwise(F.lit(0.0))


def is_weekend(dayofweek: Column | str = "pickup_dayofweek") -> Column:
    """1 for Sunday (1) or Saturday (7), otherwise 0, also for NULL."""
    return F.when(_col(dayofweek).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def time_of_day(hour: Column | str = "pickup_hour") -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-22; Night for 23, 0-5 and NULL."""
    h = _col(hour)
    return (F.when(h.between(6, 11), F.lit("Morning"))
            .when(h.between(12, 17), F.lit("Afternoon"))
            .when(h.between(18, 22), F.lit("Evening"))
            .otherwise(F.lit("Night")))


def day_type(weekend_flag: Column | str = "is_weekend") -> Column:
    """``Weekend`` when the weekend flag is 1, otherwise ``Weekday``."""
    return F.when(_col(weekend_flag) == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))


# Labels of the payment codes the reports name; any other code is "Unknown".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}


def payment_label(code: Column | str = "payment_type") -> Column:
    """Label of a payment code: 1-4 named, anything else (NULL too) ``Unknown``."""
    c = _col(code)
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(c == value, F.lit(label)) if expr is None
                else expr.when(c == value, F.lit(label)))
    return expr.otherwise(F.lit("Unknown"))
