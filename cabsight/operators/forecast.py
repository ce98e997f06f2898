"""Next-day pickup demand per zone and hour from the history of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.schema import PICKUP
from cabsight.session import shared_dir


def _cell_counts(trips: DataFrame, history: tuple[str, str]) -> DataFrame:
    """Trips per pickup zone, hour and date, for dates from the first of ``history`` up to, and
    without, the second."""
    date = F.to_date(PICKUP)
    first, end = (F.to_date(F.lit(d)) for d in history)
    return (trips.where((date >= first) & (date < end))
            .groupBy("PULocationID", F.hour(PICKUP).alias("pickup_hour"), date.alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def seasonal_demand_forecast(trips: DataFrame, history: tuple[str, str], weeks: int = 4) -> DataFrame:
    """Forecast pickups per pickup zone and hour for the day on which ``history`` ends.

    ``history`` is the first date with data and the date after the last. The forecast for each
    zone and hour is the mean count at that hour on the same weekday over the last ``weeks``
    weeks (a week without trips counts 0).
    """
    target = F.to_date(F.lit(history[1]))
    lag_days = F.datediff(target, F.col("pickup_date"))
    return (_cell_counts(trips, history).where((lag_days % 7 == 0) & (lag_days <= 7 * weeks))
            .groupBy("PULocationID", "pickup_hour")
            .agg((F.sum("trip_count") / F.lit(float(weeks))).alias("forecast_trips"),
                 F.count(F.lit(1)).cast("int").alias("weeks_with_trips"))
            .select(target.alias("forecast_date"), "PULocationID", "pickup_hour",
                    "forecast_trips", "weeks_with_trips")
            .orderBy("PULocationID", "pickup_hour"))


def demand_anomalies(trips: DataFrame, history: tuple[str, str], weeks: int = 4,
                     min_expected: float = 5.0, threshold: float = 3.0) -> DataFrame:
    """Pickup zone and hour cells whose trips on a date deviate strongly from
    the same weekday and hour over the ``weeks`` weeks before.

    expected_trips is the mean count of those earlier weeks (a week without
    trips counts 0) and z_score = (trip_count - expected) / max(stddev, 1),
    with the population standard deviation of the earlier counts. Cells with
    ``expected_trips >= min_expected`` and ``|z_score| >= threshold`` are
    reported, including drops to zero trips. ``history`` is the first date with
    data and the date after the last; dates in it with ``weeks`` weeks before
    them are judged, and records with a stray clock outside it count nowhere.

    Each daily count is sent forward to the dates it is history for and summed
    there, so the history needs one aggregate, and one join against the
    actual counts, both over per-cell rows rather than trips. The per-cell
    counts are checkpointed, so the trips are read once.
    """
    shared_dir(trips.sparkSession)
    counts = _cell_counts(trips, history).checkpoint()
    first, end = (F.to_date(F.lit(d)) for d in history)
    usual = (counts.select("PULocationID", "pickup_hour", "trip_count",
                             F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_w"),
                             "pickup_date")
               .select("PULocationID", "pickup_hour", "trip_count",
                       F.date_add("pickup_date", F.col("_w") * 7).alias("pickup_date"))
               .groupBy("PULocationID", "pickup_hour", "pickup_date")
               .agg(F.sum("trip_count").alias("_s"),
                    F.sum(F.col("trip_count") * F.col("trip_count")).alias("_ss")))
    judged = usual.where((F.col("pickup_date") >= F.date_add(first, 7 * weeks))
                         & (F.col("pickup_date") < end))
    joined = judged.join(counts, ["PULocationID", "pickup_hour", "pickup_date"], "left")
    mean = F.col("_s") / F.lit(float(weeks))
    var = F.col("_ss") / F.lit(float(weeks)) - mean * mean
    spread = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(1.0))
    actual = F.coalesce(F.col("trip_count"), F.lit(0)).cast("long")
    return (joined.select("PULocationID", "pickup_date", "pickup_hour",
                          actual.alias("trip_count"), mean.alias("expected_trips"),
                          ((actual - mean) / spread).alias("z_score"))
            .where((F.col("expected_trips") >= min_expected)
                   & (F.abs(F.col("z_score")) >= threshold))
            .orderBy("pickup_date", "PULocationID", "pickup_hour"))
