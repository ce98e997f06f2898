"""Zone lookup joins.

Spark picks the join by the lookup's size in bytes: a small one is sent to every task and trips
are joined where they are read, a large one is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def zone_attributes(zones: DataFrame, prefix: str) -> DataFrame:
    """Zone lookup renamed to ``_zone_key, <prefix>_borough, <prefix>_zone,
    <prefix>_service_zone``; text is kept as stored."""
    return zones.select(
        F.col("LocationID").alias("_zone_key"),
        F.col("Borough").alias(f"{prefix}_borough"),
        F.col("Zone").alias(f"{prefix}_zone"),
        F.col("service_zone").alias(f"{prefix}_service_zone"),
    )


def join_zones(df: DataFrame, zones: DataFrame, key: str = "PULocationID",
               prefix: str = "pickup", how: str = "left") -> DataFrame:
    """Add ``<prefix>_borough``, ``<prefix>_zone`` and ``<prefix>_service_zone``
    from the zone whose LocationID equals ``key``.

    LocationID must be unique in ``zones``, so the row count is unchanged; with
    ``how="left"`` trips without a zone keep NULL attributes.
    """
    lookup = zone_attributes(zones, prefix)
    return df.join(lookup, df[key] == lookup["_zone_key"], how).drop("_zone_key")
