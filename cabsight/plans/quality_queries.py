"""Data-quality summaries of the delivered trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators import quality
from cabsight.plans import sql_text as q
from cabsight.plans.common import raw_trips, valid_trips
from cabsight.schema import TRIP_COLUMNS
from cabsight.sources.tables import read_table


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records failing each validity check, failing any, and repeated copies."""
    return quality.data_quality_summary(raw_trips(spark, folder))


_FAILS = {
    "passenger_count": "NOT COALESCE(passenger_count > 0 AND passenger_count <= 6, FALSE)",
    "trip_distance": ("NOT COALESCE(trip_distance > 0 AND trip_distance < 100 "
                      "AND NOT isnan(trip_distance), FALSE)"),
    "fare_amount": "NOT COALESCE(fare_amount > 0 AND fare_amount < 500, FALSE)",
    "total_amount": "NOT COALESCE(total_amount > 0 AND total_amount < 600, FALSE)",
    "any_check": f"NOT COALESCE({q.VALID}, FALSE)",
}
_CHECK_ROWS = " UNION ALL ".join(
    f"SELECT {i} AS o, '{name}' AS \"check\", COUNT(*) FILTER (WHERE {cond}) AS failing_rows "
    f"FROM yellow_trips"
    for i, (name, cond) in enumerate(_FAILS.items()))
DATA_QUALITY_SUMMARY_SQL = f"""
WITH c AS ({_CHECK_ROWS}
  UNION ALL SELECT 5, 'repeated_row', (SELECT COUNT(*) FROM yellow_trips) -
    (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM yellow_trips))),
n AS (SELECT COUNT(*) AS total FROM yellow_trips)
SELECT "check", failing_rows, {q.pct2('failing_rows', 'total')} AS failing_pct
FROM c, n ORDER BY o"""


def vendor_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter provider: records, invalid records, forwarded records and copies."""
    return quality.vendor_data_quality(raw_trips(spark, folder))


VENDOR_DATA_QUALITY_SQL = f"""
SELECT VendorID, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {_FAILS['any_check']})
    AS invalid_rows,
  {q.pct2(f"COUNT(*) FILTER (WHERE {_FAILS['any_check']})", 'COUNT(*)')} AS invalid_pct,
  COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS forwarded_rows,
  COUNT(*) - COUNT(DISTINCT trip_id) AS repeated_rows
FROM yellow_trips GROUP BY VendorID ORDER BY VendorID NULLS FIRST"""



def late_record_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from drop-off to arrival of held-and-forwarded records, per meter provider."""
    return quality.late_record_delay(raw_trips(spark, folder),
                                     read_table(spark, folder, "trip_deliveries"))


LATE_RECORD_DELAY_SQL = """
WITH held AS (SELECT DISTINCT trip_id, VendorID, tpep_dropoff_datetime AS dropped
              FROM yellow_trips WHERE store_and_fwd_flag = 'Y'),
first AS (SELECT trip_id, MIN(received_at) AS received_at FROM trip_deliveries GROUP BY trip_id),
c AS (SELECT VendorID, CAST(floor(date_diff('second', dropped, received_at) / 3600.0) AS BIGINT)
        AS delay_hours, COUNT(*) AS record_count
      FROM held LEFT JOIN first USING (trip_id) GROUP BY 1, 2)
SELECT VendorID, delay_hours, record_count, CASE WHEN delay_hours IS NOT NULL THEN
    100.0 * (SELECT SUM(record_count) FROM c AS x WHERE x.VendorID = c.VendorID
             AND x.delay_hours <= c.delay_hours)
    / (SELECT SUM(record_count) FROM c AS x WHERE x.VendorID = c.VendorID
       AND x.delay_hours IS NOT NULL) END AS cumulative_pct
FROM c"""


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's trips and revenue as known at its close, and what came in later."""
    return quality.month_close_restatement(valid_trips(spark, folder),
                                           read_table(spark, folder, "trip_deliveries"))


_CLOSE = "date_trunc('month', tpep_pickup_datetime) + INTERVAL 1 MONTH"
_KNOWN = {"closed": f"received_at < {_CLOSE}", "late": f"received_at >= {_CLOSE}",
          "undated": "received_at IS NULL"}
_KNOWN_SUMS = ", ".join(
    f"COUNT(*) FILTER (WHERE {c}) AS {n}_trips, COALESCE("
    + q.exact_sum(f"CASE WHEN {c} THEN total_amount END") + f", 0.0) AS {n}_revenue"
    for n, c in _KNOWN.items())
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, tpep_pickup_datetime, total_amount FROM yellow_trips
           WHERE {q.VALID} AND tpep_pickup_datetime IS NOT NULL),
a AS (SELECT trip_id, MIN(received_at) AS received_at FROM trip_deliveries GROUP BY trip_id)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_ym, {_KNOWN_SUMS},
  {q.exact_sum('total_amount')} AS final_revenue
FROM t LEFT JOIN a USING (trip_id) GROUP BY 1"""
