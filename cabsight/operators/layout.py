"""Data layout: hash partitioning of trips by a report key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def partition_trips(df: DataFrame, by: str = "pickup_hour", n: int = 200) -> DataFrame:
    """Hash-partition trips into ``n`` partitions by ``by``; rows are unchanged.

    This costs a full shuffle of the trips, and a column with few values (24
    hours) fills at most that many partitions, so reports should not need it:
    their partial aggregates already shrink the data before the one shuffle
    they need. It pays off when several later steps group or join on ``by``
    and can reuse the same partitioning.
    """
    return df.repartition(n, by)


def store_by_key(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as the new table ``table`` with its files under ``path``, arranged by ``key``.

    Rows are dealt to ``buckets`` files by the hash of ``key`` and sorted by it. Grouping such a
    table by ``key``, or joining two with the same number of buckets, needs no shuffle: it is paid
    for once, here. The table is in the session's catalog.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path)
     .saveAsTable(table))
    return df.sparkSession.table(table)
