"""Data quality: invalid records and their reasons, copies, clock faults,
implausible speeds, and summaries per check and per meter provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.aggregates import exact_sum, pct_half_up
from cabsight.functions.checks import CHECK_NAMES, check_passes, failed_checks, is_invalid
from cabsight.functions.features import duration_seconds, seconds_between
from cabsight.schema import PICKUP


def with_reasons(df: DataFrame) -> DataFrame:
    """Rows failing at least one validity check, with ``reasons``: the names of
    the failed checks in check order."""
    return df.withColumn("reasons", failed_checks()).where(F.size("reasons") > 0)


def dedup_trips(df: DataFrame, key: str = "trip_id", identical_copies: bool = True) -> DataFrame:
    """One row per ``key``, dropping re-sent copies of a record.

    Copies of a record are identical rows, so by default whole rows are
    de-duplicated: a hash aggregate on all columns that drops copies within
    each task before the shuffle and needs no sort. With
    ``identical_copies=False`` any one row per ``key`` is kept instead.
    """
    return df.dropDuplicates() if identical_copies else df.dropDuplicates([key])


def data_quality_summary(df: DataFrame) -> DataFrame:
    """Rows failing each validity check, failing any, and repeated rows (copies
    of a record, which share its trip_id), with their share of all rows.

    One read; only trip ids are shuffled, to count the distinct ones.
    """
    passes = check_passes()
    rows = F.count(F.lit(1))
    counts = df.agg(
        rows.alias("_rows"), *[F.count_if(~passes[c]).alias(c) for c in CHECK_NAMES],
        F.count_if(is_invalid()).alias("any_check"),
        (rows - F.count_distinct("trip_id")).alias("repeated_row"))
    names = list(CHECK_NAMES) + ["any_check", "repeated_row"]
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(c).alias("check"),
                 F.col(c).cast("long").alias("failing_rows")) for i, c in enumerate(names)
    ])).alias("_c")).select("_rows", "_c.*")
    return (long.select("check", "failing_rows",
                        pct_half_up(F.col("failing_rows"), F.col("_rows")).alias("failing_pct"),
                        "_order")
            .orderBy("_order").drop("_order"))


def vendor_data_quality(df: DataFrame) -> DataFrame:
    """Per meter provider: records delivered, invalid records and their share,
    held-and-forwarded records (flag exactly ``Y``) and re-sent copies."""
    out = df.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_invalid()).alias("invalid_rows"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("forwarded_rows"),
        F.count_distinct("trip_id").alias("_ids"))
    return (out.select("VendorID", "raw_rows", "invalid_rows",
                       pct_half_up(F.col("invalid_rows"), F.col("raw_rows")).alias("invalid_pct"),
                       "forwarded_rows",
                       (F.col("raw_rows") - F.col("_ids")).alias("repeated_rows"))
            .orderBy(F.col("VendorID").asc_nulls_first()))


def clock_fault_trips(df: DataFrame, max_hours: int = 24) -> DataFrame:
    """Records whose meter times are missing, not increasing, or span more than
    ``max_hours``: trip_id, the first fault that applies, and the duration in
    minutes (NULL when a time is missing)."""
    secs = duration_seconds()
    fault = (F.when(F.col("tpep_pickup_datetime").isNull()
                    | F.col("tpep_dropoff_datetime").isNull(), F.lit("missing_time"))
             .when(secs <= 0, F.lit("not_positive"))
             .when(secs > max_hours * 3600, F.lit(f"over_{max_hours}h")))
    return (df.select("trip_id", fault.alias("fault"),
                      (secs / F.lit(60.0)).alias("duration_minutes"))
            .where(F.col("fault").isNotNull()))


def implausible_speed_trips(df: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Trips with both times, drop-off after pickup, and an average speed above
    ``max_mph``: trip_id, trip_distance, duration_seconds and speed_mph."""
    secs = duration_seconds()
    timed = df.select("trip_id", "trip_distance", secs.alias("duration_seconds")).where(
        F.col("duration_seconds") > 0)
    speed = F.col("trip_distance") / (F.col("duration_seconds") / F.lit(3600.0))
    return timed.withColumn("speed_mph", speed).where(F.col("speed_mph") > max_mph)


def late_record_delay(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many whole hours after drop-off held-and-forwarded records arrive.

    One row per VendorID and ``delay_hours`` with ``record_count`` and
    ``cumulative_pct``, the share of the provider's records with a known delay
    that had arrived by then. A record arrives with its first delivery; unknown
    delays have their own row with NULL hours. The running share is taken over
    the counts, of which there are few.
    """
    held = trips.where(F.col("store_and_fwd_flag") == "Y").select(
        "trip_id", "VendorID", "tpep_dropoff_datetime").distinct()
    arrived = deliveries.groupBy("trip_id").agg(F.min("received_at").alias("received_at"))
    secs = seconds_between(F.col("tpep_dropoff_datetime"), F.col("received_at"))
    counts = (held.join(arrived, "trip_id", "left")
              .groupBy("VendorID", F.floor(secs / 3600).cast("long").alias("delay_hours"))
              .agg(F.count(F.lit(1)).alias("record_count")))
    known = F.sum(F.when(F.col("delay_hours").isNotNull(), F.col("record_count")))
    provider = Window.partitionBy("VendorID")
    so_far = known.over(provider.orderBy(F.col("delay_hours").asc_nulls_last()))
    pct = F.lit(100.0) * so_far / known.over(provider)
    return counts.withColumn("cumulative_pct", F.when(F.col("delay_hours").isNotNull(), pct))


def month_close_restatement(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month by when they became known: before the month closed,
    later, or at an unknown time.

    A record arrives with its first delivery, and a month closes when the next one starts.
    Copies of a record count once, and trips without a pickup time are left out.
    """
    once = trips.where(F.col(PICKUP).isNotNull()).select("trip_id", PICKUP, "total_amount").distinct()
    arrived = deliveries.groupBy("trip_id").agg(F.min("received_at").alias("received_at"))
    close = F.add_months(F.trunc(F.to_date(PICKUP), "month"), 1).cast("timestamp_ntz")
    known = F.col("received_at")
    kinds = {"closed": known < close, "late": known >= close, "undated": known.isNull()}

    def revenue(amount: Column) -> Column:
        return F.coalesce(exact_sum(amount), F.lit(0.0))

    parts = [c for name, of in kinds.items() for c in (
        F.count_if(of).alias(f"{name}_trips"),
        revenue(F.when(of, F.col("total_amount"))).alias(f"{name}_revenue"))]
    return (once.join(arrived, "trip_id", "left")
            .groupBy(F.date_format(F.to_date(PICKUP), "yyyy-MM").alias("pickup_ym"))
            .agg(*parts, revenue(F.col("total_amount")).alias("final_revenue")))
