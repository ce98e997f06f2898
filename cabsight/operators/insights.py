"""Findings behind the published trip analysis, and the dashboard tables.

Each report aggregates trips first and runs any window over the aggregated
rows (24 hours, four periods, a few hundred zones), never over trips. Totals
for shares come from a scalar subquery over the same aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.functions.aggregates import mean_half_up, pct_half_up, round_half_up
from cabsight.functions.features import payment_label
from cabsight.schema import DAY_TYPES, PERIODS

DEFAULT_RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)
DEFAULT_LATE_NIGHT_HOURS = (23, 0, 1, 2, 3, 4, 5)


def _spine(df: DataFrame, name: str, values: Sequence, dtype: T.DataType) -> DataFrame:
    """A small fixed dimension (hours, periods) to report every value, even empty."""
    schema = T.StructType([T.StructField(name, dtype, False),
                           T.StructField("_order", T.IntegerType(), False)])
    return df.sparkSession.createDataFrame([(v, i) for i, v in enumerate(values)], schema)


def _ordinal(col: str, values: Sequence[str]) -> Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(F.col(col) == v, i) if expr is None else expr.when(F.col(col) == v, i)
    return expr


def hourly_counts(df: DataFrame) -> DataFrame:
    """Trips per pickup hour 0-23, with 0 for an hour without trips."""
    counts = df.where(F.col("pickup_hour").isNotNull()).groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"))
    hours = _spine(df, "pickup_hour", list(range(24)), T.IntegerType())
    return (hours.join(counts, "pickup_hour", "left")
            .select("pickup_hour", F.coalesce("trip_count", F.lit(0)).alias("trip_count")))


def peak_hours(df: DataFrame) -> DataFrame:
    """Rank the 24 hours by trip volume; flag local peaks and the quietest hours.

    ``volume_rank`` is 1 for the busiest hour, ties sharing a rank. An hour is a
    peak when its count is strictly above both neighbours, hour 23 neighbouring
    hour 0; ``is_lowest`` marks every hour with the smallest count.
    """
    whole = Window.orderBy("pickup_hour").rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    ordered = Window.orderBy("pickup_hour")
    c = F.col("trip_count")
    prev = F.coalesce(F.lag(c).over(ordered), F.last(c).over(whole))
    nxt = F.coalesce(F.lead(c).over(ordered), F.first(c).over(whole))
    return (hourly_counts(df).select(
        "pickup_hour", "trip_count",
        F.rank().over(Window.orderBy(c.desc())).alias("volume_rank"),
        ((c > prev) & (c > nxt)).alias("is_peak"),
        (c == F.min(c).over(whole)).alias("is_lowest"))
        .orderBy("pickup_hour"))


def fare_extremes(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours with the highest and the ``k`` with the lowest mean fare
    (rounded); equal means go to the earlier hour."""
    means = df.where(F.col("pickup_hour").isNotNull()).groupBy("pickup_hour").agg(
        mean_half_up("fare_amount").alias("avg_fare"))
    high = means.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("avg_fare").desc(), "pickup_hour"))).withColumn(
        "extreme", F.lit("highest"))
    low = means.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("avg_fare").asc(), "pickup_hour"))).withColumn(
        "extreme", F.lit("lowest"))
    return (high.unionByName(low).where(F.col("position") <= k)
            .select("extreme", F.col("position").cast("int"), "pickup_hour", "avg_fare")
            .orderBy("extreme", "position"))


def party_size_share(df: DataFrame) -> DataFrame:
    """Share of trips, mean fare and mean distance for parties of 1, 2 and 3-6."""
    pc = F.col("passenger_count")
    party = F.when(pc == 1, "1").when(pc == 2, "2").when(pc.between(3, 6), "3-6")
    grouped = df.withColumn("party", party).groupBy("party").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("fare_amount").alias("avg_fare"),
        mean_half_up("trip_distance").alias("avg_distance"))
    # Three rows at most: the total is a window over the grouped rows.
    total = F.sum("trip_count").over(Window.partitionBy())
    return (grouped.select("party", "trip_count",
                           pct_half_up(F.col("trip_count"), total).alias("share_pct"),
                           "avg_fare", "avg_distance")
            .orderBy("party"))


def day_type_hourly_share(df: DataFrame) -> DataFrame:
    """Each pickup hour's share of the trips of its day type (Weekday, Weekend)."""
    counts = df.where(F.col("pickup_hour").isNotNull()).groupBy("day_type", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"))
    per_type = F.sum("trip_count").over(Window.partitionBy("day_type"))
    return (counts.select("day_type", "pickup_hour", "trip_count",
                          pct_half_up(F.col("trip_count"), per_type).alias("share_pct"))
            .orderBy("day_type", "pickup_hour"))


def weekend_lift(df: DataFrame) -> DataFrame:
    """Weekend against weekday volume per period, per observed calendar date.

    Expects ``day_type``, ``time_of_day`` and ``pickup_date``. One chain of
    aggregates over a single read of the trips: trips per day type and date
    (one column per period), then per day type (dates and trips per period),
    then one row that is spread into the four periods.
    """
    weekday, weekend = DAY_TYPES
    per_date = df.groupBy("day_type", "pickup_date").agg(
        *[F.count_if(F.col("time_of_day") == p).alias(p) for p in PERIODS])
    per_type = per_date.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("dates"), *[F.sum(p).alias(p) for p in PERIODS])

    def of(kind: str, col: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("day_type") == kind, F.col(col))), F.lit(0))

    one = per_type.agg(
        of(weekday, "dates").alias("wd"), of(weekend, "dates").alias("we"),
        *[of(weekday, p).alias(f"wd_{p}") for p in PERIODS],
        *[of(weekend, p).alias(f"we_{p}") for p in PERIODS])
    rows = one.select("wd", "we", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(p).alias("time_of_day"),
                 F.col(f"wd_{p}").alias("weekday_trips"), F.col(f"we_{p}").alias("weekend_trips"))
        for i, p in enumerate(PERIODS)])).alias("_p"))
    out = rows.select(
        "_p._order", "_p.time_of_day",
        F.col("_p.weekday_trips").cast("long").alias("weekday_trips"),
        F.col("_p.weekend_trips").cast("long").alias("weekend_trips"),
        F.col("wd").cast("long").alias("weekday_dates"),
        F.col("we").cast("long").alias("weekend_dates"))
    wpd = F.try_divide(F.col("weekday_trips").cast("double"), F.col("weekday_dates"))
    epd = F.try_divide(F.col("weekend_trips").cast("double"), F.col("weekend_dates"))
    return (out.withColumns({"weekday_per_date": wpd, "weekend_per_date": epd})
            .withColumn("lift", F.try_divide(F.col("weekend_per_date"),
                                             F.col("weekday_per_date")))
            .orderBy("_order").drop("_order"))


def tips_by_day_type(df: DataFrame) -> DataFrame:
    """Mean per-trip tip percentage of weekday and of weekend trips."""
    return (df.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("tip_percentage").alias("avg_tip_pct"))
        .orderBy("day_type"))


def tips_by_payment(df: DataFrame) -> DataFrame:
    """Mean per-trip tip percentage for each payment code, labelled."""
    return (df.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("tip_percentage").alias("avg_tip_pct"))
        .select("payment_type", payment_label("payment_type").alias("payment_label"),
                "trip_count", "avg_tip_pct")
        .orderBy(F.col("payment_type").asc_nulls_first()))


def fare_by_distance_band(df: DataFrame, edges: tuple[float, float] = (2.0, 10.0)) -> DataFrame:
    """Mean per-trip fare per mile of short (< edges[0]), medium (edges[0] to
    edges[1] inclusive) and long (> edges[1]) trips."""
    d = F.col("trip_distance")
    band = F.when(d < edges[0], "short").when(d <= edges[1], "medium").when(d > edges[1], "long")
    return (df.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_half_up("fare_per_mile").alias("avg_fare_per_mile"))
        .orderBy(_ordinal("band", ("short", "medium", "long"))))


def duration_by_period(df: DataFrame, rush_hours: Sequence[int] = DEFAULT_RUSH_HOURS,
                       late_night_hours: Sequence[int] = DEFAULT_LATE_NIGHT_HOURS) -> DataFrame:
    """Mean duration of rush-hour, late-night and other trips, and overall, with
    each period's percentage difference from the overall mean.

    Expects ``duration_seconds``; trips of zero, negative or unknown duration
    are left out. Means are exact (whole seconds), and the difference is taken
    from the unrounded means before rounding.
    """
    h = F.col("pickup_hour")
    period = (F.when(h.isin(*rush_hours), "rush").when(h.isin(*late_night_hours), "late_night")
              .otherwise("other"))
    kept = df.where(F.col("duration_seconds") > 0).withColumn("period", period)
    grouped = kept.rollup("period").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_seconds").alias("secs"),
        F.grouping("period").alias("_overall"))
    everything = Window.partitionBy()
    big = T.DecimalType(38, 0)
    all_n = F.max(F.when(F.col("_overall") == 1, F.col("trip_count"))).over(everything)
    all_s = F.max(F.when(F.col("_overall") == 1, F.col("secs"))).over(everything)
    # Narrow types leave the quotient its decimal places, so it is rounded only once.
    mean_minutes = (F.col("secs").cast(T.DecimalType(20, 0))
                    / (F.col("trip_count") * 60).cast(T.DecimalType(16, 0)))
    # 100 * (s/n - S/N) / (S/N) = 100 * (s*N - S*n) / (S*n), exact in integers.
    num = (F.col("secs").cast(big) * all_n.cast(big) - all_s.cast(big) * F.col("trip_count")
           .cast(big)) * F.lit(100)
    den = all_s.cast(big) * F.col("trip_count").cast(big)
    return (grouped.select(
        F.when(F.col("_overall") == 1, F.lit("overall")).otherwise(F.col("period"))
        .alias("period"),
        "trip_count",
        round_half_up(mean_minutes).alias("avg_duration_minutes"),
        F.when(F.col("_overall") == 1, F.lit(0.0)).otherwise(round_half_up(num / den))
        .alias("pct_diff"))
        .orderBy(_ordinal("period", ("rush", "late_night", "other", "overall"))))


def busiest_keys(df: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``keys`` with their share of all rows.

    Ties go to the smaller key. The top-k runs distributed (each task keeps its
    own ``k`` best), and only ``k`` rows are ranked at the end.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"))
    total = counts.agg(F.sum("trip_count")).scalar()
    top = counts.orderBy(F.col("trip_count").desc(), *[F.col(c).asc() for c in keys]).limit(k)
    order = Window.orderBy(F.col("trip_count").desc(), *[F.col(c).asc() for c in keys])
    return (top.withColumn("_total", total)
            .select(F.row_number().over(order).cast("int").alias("rank"), *keys, "trip_count",
                    pct_half_up(F.col("trip_count"), F.col("_total")).alias("share_pct"))
            .orderBy("rank"))


def dashboard_series(hourly: DataFrame, passengers: DataFrame) -> DataFrame:
    """One long table ``panel, x, value`` behind the dashboard's charts: trips by
    hour and mean fare by hour (from the hourly report) and trips by party
    size (from the party-size report)."""
    hours = hourly.where(F.col("pickup_hour").isNotNull())
    by_hour = hours.select(F.lit("trips_by_hour").alias("panel"),
                           F.col("pickup_hour").cast("int").alias("x"),
                           F.col("trip_count").cast("double").alias("value"))
    fare = hours.select(F.lit("avg_fare_by_hour").alias("panel"),
                        F.col("pickup_hour").cast("int").alias("x"),
                        F.col("avg_fare").cast("double").alias("value"))
    party = passengers.where(F.col("passenger_count").isNotNull()).select(
        F.lit("trips_by_passengers").alias("panel"),
        F.col("passenger_count").cast("int").alias("x"),
        F.col("trip_count").cast("double").alias("value"))
    return by_hour.unionByName(fare).unionByName(party)


def dashboard_series_from_trips(trips: DataFrame) -> DataFrame:
    """The same table as :func:`dashboard_series`, straight from enriched trips
    in one pass: one aggregate over two grouping sets (pickup hour, party size)
    whose rows are then spread over the three panels."""
    hour, party = F.col("pickup_hour"), F.col("passenger_count")
    grouped = trips.groupingSets([[hour], [party]], hour, party).agg(
        F.grouping("pickup_hour").alias("_by_party"),
        F.count(F.lit(1)).cast("double").alias("_n"),
        mean_half_up("fare_amount").alias("_fare"))
    by_hour = (F.col("_by_party") == 0) & hour.isNotNull()
    by_party = (F.col("_by_party") == 1) & party.isNotNull()

    def panel(cond: Column, name: str, x: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("panel"), x.cast("int").alias("x"),
                                     value.cast("double").alias("value")))

    return (grouped.select(F.explode(F.array(
        panel(by_hour, "trips_by_hour", hour, F.col("_n")),
        panel(by_hour, "avg_fare_by_hour", hour, F.col("_fare")),
        panel(by_party, "trips_by_passengers", party, F.col("_n")))).alias("_p"))
        .where(F.col("_p").isNotNull()).select("_p.*"))


def weekend_pivot(comparison: DataFrame) -> DataFrame:
    """Weekday and weekend trip counts side by side for the four periods, from
    the weekend comparison report; 0 where a combination has no trips."""
    pivoted = (comparison.groupBy("time_of_day").pivot("day_type", list(DAY_TYPES))
               .agg(F.sum("trip_count")))
    periods = _spine(comparison, "time_of_day", list(PERIODS), T.StringType())
    return (periods.join(pivoted, "time_of_day", "left")
            .select("_order", "time_of_day",
                    *[F.coalesce(F.col(d), F.lit(0)).cast("long").alias(d) for d in DAY_TYPES])
            .orderBy("_order").drop("_order"))
