"""Dispatch queries over the valid trips, with the same answers as DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators import dispatch, taxi_runs as runs
from cabsight.plans import sql_text as q
from cabsight.plans.common import valid_trips


def zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis taken and freed in each zone and hour, and the running balance of the day."""
    return dispatch.zone_taxi_balance(valid_trips(spark, folder))


ZONE_TAXI_BALANCE_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, PULocationID, DOLocationID, tpep_pickup_datetime AS p,
                  tpep_dropoff_datetime AS d FROM yellow_trips WHERE {q.VALID}),
e AS (SELECT PULocationID AS zone_id, date_trunc('hour', p) AS hour_start, 1 AS taken, 0 AS freed FROM t
      UNION ALL SELECT DOLocationID, date_trunc('hour', d), 0, 1 FROM t),
h AS (SELECT zone_id, hour_start, SUM(taken) AS taken, SUM(freed) AS freed, SUM(freed - taken) AS net
      FROM e WHERE hour_start IS NOT NULL GROUP BY 1, 2)
SELECT *, (SELECT SUM(net) FROM h AS x WHERE x.zone_id IS NOT DISTINCT FROM h.zone_id
           AND CAST(x.hour_start AS DATE) = CAST(h.hour_start AS DATE)
           AND x.hour_start <= h.hour_start) AS day_balance
FROM h"""


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Rides each route could save if trips starting within five minutes shared a cab."""
    return dispatch.shared_ride_potential(valid_trips(spark, folder))


def taxi_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest runs of valid trips that taxis waiting up to 15 minutes could have driven."""
    return runs.taxi_runs(spark, valid_trips(spark, folder))
