"""Trip data prepared for readers outside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators.release import anonymous_groups
from cabsight.plans.common import valid_trips
from cabsight.plans.sql_text import VALID, exact_sum
from cabsight.session import job_root, run_dir
from cabsight.sources.sinks import write_report
from cabsight.sources.tables import read_zones


def anonymous_trip_release(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Groups of at least ``k`` valid trips, written for publication and read back. The number of
    released and withheld trips is written to ``counts`` beside them."""
    groups_path = f"{run_dir(spark, 'anonymous_groups')}/groups"
    anonymous_groups(valid_trips(spark, folder), read_zones(spark, folder), k).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    root = run_dir(spark, "anonymous_trip_release")
    write_report(groups.agg(*[F.coalesce(F.sum(F.when(which, F.col("trip_count"))), F.lit(0)).alias(name)
                              for name, which in (("released_trips", F.col("level").isNotNull()),
                                                  ("withheld_trips", F.col("level").isNull()))]),
                 f"{job_root(spark, 'anonymous_trip_release')}/counts")
    groups.where("level is not null").write.parquet(f"{root}/release")
    return spark.read.parquet(f"{root}/release")


ANONYMOUS_TRIP_RELEASE_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, PULocationID AS pu, DOLocationID AS d, fare_amount, total_amount,
             date_trunc('hour', tpep_pickup_datetime) AS h, CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day
           FROM yellow_trips WHERE {VALID} AND tpep_pickup_datetime IS NOT NULL),
a AS (SELECT *, COUNT(*) OVER (PARTITION BY pu, d, h) AS n FROM t),
b AS (SELECT *, COUNT(*) OVER (PARTITION BY pu, d, day) AS n2 FROM a WHERE n < 10),
c AS (SELECT b.*, p.Borough AS pb, q.Borough AS db, COUNT(*) OVER (PARTITION BY p.Borough, q.Borough, day) AS n3
      FROM b LEFT JOIN taxi_zones p ON pu = p.LocationID LEFT JOIN taxi_zones q ON d = q.LocationID WHERE n2 < 10),
r AS (SELECT 1 AS level, CAST(pu AS VARCHAR) AS pickup_area, CAST(d AS VARCHAR) AS dropoff_area, h AS period_start,
        fare_amount, total_amount FROM a WHERE n >= 10
      UNION ALL SELECT 2, CAST(pu AS VARCHAR), CAST(d AS VARCHAR), day, fare_amount, total_amount FROM b WHERE n2 >= 10
      UNION ALL SELECT 3, pb, db, day, fare_amount, total_amount FROM c WHERE n3 >= 10)
SELECT level, pickup_area, dropoff_area, period_start, COUNT(*) AS trip_count,
  {exact_sum('fare_amount')} / COUNT(*) AS avg_fare, {exact_sum('total_amount')} / COUNT(*) AS avg_total
FROM r GROUP BY ALL"""
