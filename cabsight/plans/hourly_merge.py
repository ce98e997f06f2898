"""Per-date, per-hour trip totals maintained by merging batches.

Each batch (all trip records of one or more pickup months, as delivered) is reduced to
totals per pickup date and hour, counting each trip_id once; these rows then
replace the rows of the same date and hour in the totals table. Replaying a
batch writes the same rows again, so repeated or late batches never double
count, and the final table does not depend on batch order. Every merge writes
a new version of the small totals table and marks it finished; readers take
the newest finished version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.functions.aggregates import sum_half_up
from cabsight.functions.checks import is_valid
from cabsight.operators.quality import dedup_trips
from cabsight.schema import PICKUP
from cabsight.sources.sinks import latest_run, publish_run

KEYS = ("pickup_date", "pickup_hour")


def batch_totals(batch: DataFrame) -> DataFrame:
    """Totals per pickup date and hour over the valid, timed trips of a batch."""
    trips = dedup_trips(batch.where(is_valid() & F.col(PICKUP).isNotNull())
                        .select("trip_id", PICKUP, "total_amount", "tip_amount"))
    return trips.groupBy(F.to_date(PICKUP).alias("pickup_date"),
                         F.hour(PICKUP).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        sum_half_up("total_amount").alias("total_revenue"),
        sum_half_up("tip_amount").alias("total_tips"))


def read_hourly_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished totals table under ``root``, or None before the first merge."""
    run = latest_run(spark, root)
    return None if run is None else spark.read.parquet(f"{run}/totals")


def merge_hourly_batch(spark: SparkSession, batch: DataFrame, root: str) -> str:
    """Upsert the totals of ``batch`` into the totals table at ``root`` by date
    and hour; returns the new version's folder."""
    updates = batch_totals(batch)
    current = read_hourly_totals(spark, root)
    merged = updates if current is None else current.join(
        updates.select(*KEYS), list(KEYS), "left_anti").unionByName(updates)
    return publish_run(spark, root, {"totals": merged.coalesce(1)})


def backfill_hourly_totals(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """Merge the records of any number of months as one batch, in one pass over them, and return
    the final table. Months that are merged again later replace their rows."""
    merge_hourly_batch(spark, trips, root)
    return read_hourly_totals(spark, root).orderBy(*KEYS)
