"""Column expressions: features, validity checks and exact rounded aggregates."""

from cabsight.functions.aggregates import (
    exact_mean,
    exact_sum,
    mean_from_scaled,
    mean_half_up,
    pct_half_up,
    round_half_up,
    scaled_sum,
    sum_from_scaled,
    sum_half_up,
)
from cabsight.functions.checks import (
    CHECK_NAMES,
    failed_checks,
    is_long_expensive,
    is_occupied_fare,
    is_valid,
)
from cabsight.functions.features import (
    day_type,
    duration_seconds,
    fare_per_mile,
    fare_per_mile_or_null,
    is_weekend,
    payment_label,
    pickup_dayofweek,
    pickup_hour,
    pickup_month,
    time_of_day,
    tip_percentage,
    trip_duration_minutes,
)

__all__ = [
    "CHECK_NAMES", "day_type", "duration_seconds", "exact_mean", "exact_sum",
    "failed_checks", "fare_per_mile", "fare_per_mile_or_null", "is_long_expensive",
    "is_occupied_fare", "is_valid", "is_weekend", "mean_from_scaled", "mean_half_up",
    "payment_label", "scaled_sum", "sum_from_scaled",
    "pct_half_up", "pickup_dayofweek", "pickup_hour", "pickup_month", "round_half_up",
    "sum_half_up", "time_of_day", "tip_percentage", "trip_duration_minutes",
]
