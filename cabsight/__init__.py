"""cabsight: taxi trip analytics on Apache Spark.

Load meter records from CSV or Parquet, drop invalid rows, derive time, fare
and tip features, attach zone details, and compute demand, revenue, tipping,
duration and data-quality reports. Every operator is a function over Spark
DataFrames or Columns, so Catalyst can push filters into scans, prune columns
and plan partial aggregation before any shuffle.
"""

__version__ = "0.1.0"
