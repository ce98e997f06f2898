"""Trip data for publication, in groups so large that no trip can be singled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.aggregates import sum_from_parts, sum_parts
from cabsight.operators.dispatch import hour_start
from cabsight.operators.quality import dedup_trips
from cabsight.operators.zones import join_zones
from cabsight.schema import PICKUP

AMOUNTS = {"avg_fare": "fare_amount", "avg_total": "total_amount"}


def anonymous_groups(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Timed trips in the finest groups that hold at least ``k`` of them.

    Level 1 groups trips by zones and hour; those in smaller groups are grouped by zones and date
    (level 2), and what is still too few by boroughs and date (level 3). The rest has a NULL level
    and must not be published. Copies of a record count once. Columns: ``level``, ``pickup_area``,
    ``dropoff_area``, ``period_start``, ``trip_count`` and unrounded means of fare and total.

    Trips are counted once, per zones and hour; all levels are made of these counts, so a busy
    route is no burden.
    """
    once = dedup_trips(trips.where(F.col(PICKUP).isNotNull())
                       .select("trip_id", PICKUP, "PULocationID", "DOLocationID", *AMOUNTS.values()))
    cells = once.groupBy("PULocationID", "DOLocationID", hour_start(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        *[part.alias(f"{name}_{i}") for name, col in AMOUNTS.items() for i, part in enumerate(sum_parts(col))])
    cells = join_zones(join_zones(cells, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff")
    date = F.to_date("hour")

    def left_over(smaller: Column, *group: Column | str) -> Column:
        return F.sum(F.when(smaller, F.col("n"))).over(Window.partitionBy(*group, date))

    cells = cells.withColumn("n2", left_over(F.col("n") < k, "PULocationID", "DOLocationID"))
    few = (F.col("n") < k) & (F.col("n2") < k)
    cells = cells.withColumn("n3", left_over(few, "pickup_borough", "dropoff_borough"))
    level = F.when(F.col("n") >= k, 1).when(F.col("n2") >= k, 2).when(F.col("n3") >= k, 3)

    def area(zone: str, borough: str) -> Column:
        return F.when(F.col("level") <= 2, F.col(zone).cast("string")).otherwise(F.col(borough))

    start = F.when(F.col("level") == 1, F.col("hour")).otherwise(date.cast("timestamp_ntz"))
    return (cells.withColumn("level", level)
            .groupBy("level", area("PULocationID", "pickup_borough").alias("pickup_area"),
                     area("DOLocationID", "dropoff_borough").alias("dropoff_area"), start.alias("period_start"))
            .agg(F.sum("n").alias("trip_count"),
                 *[(sum_from_parts(*[F.sum(f"{name}_{i}") for i in range(3)]) / F.sum("n")).alias(name)
                   for name in AMOUNTS]))
