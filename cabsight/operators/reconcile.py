"""Compares the trip records that are stored with those that were received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_deliveries(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trips whose number of stored rows is not that of their deliveries in the receiver's log.

    Columns: ``trip_id``, ``stored_rows``, ``logged_deliveries`` (entries written twice count
    once), ``first_received_at`` and ``finding``: ``lost`` if no row is stored, ``unlogged`` if
    the log has no entry, else ``count_differs``. Both sides are grouped by ``trip_id`` before
    they meet, so no trip is joined with more than one row.
    """
    stored = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    logged = deliveries.groupBy("trip_id").agg(F.count_distinct("delivery_id").alias("logged_deliveries"),
                                               F.min("received_at").alias("first_received_at"))
    both = stored.join(logged, "trip_id", "full").fillna(0, ["stored_rows", "logged_deliveries"])
    finding = (F.when(F.col("stored_rows") == 0, "lost").when(F.col("logged_deliveries") == 0, "unlogged")
               .otherwise("count_differs"))
    return both.where("stored_rows <> logged_deliveries").select(
        "trip_id", "stored_rows", "logged_deliveries", "first_received_at", finding.alias("finding"))
