"""Chains of rows that each name the next one, followed to their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.session import run_dir


def chain_ends(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``end``, the last node of its chain.

    ``links`` has one row for each ``node`` with the ``next`` one; a last node names itself.
    Chains may meet but not run in circles. Each step doubles how far a row looks ahead, so the
    longest chain of n nodes takes about log2(n) joins. Every step is written out.
    """
    base = run_dir(spark, "chains")
    links.select("node", F.col("next").alias("end")).write.parquet(f"{base}/0")
    step = 0
    while True:
        ahead = spark.read.parquet(f"{base}/{step}")
        further = ahead.select(F.col("node").alias("_at"), F.col("end").alias("_end"))
        step += 1
        (ahead.join(further, F.col("end") == F.col("_at"))
         .select("node", F.col("_end").alias("end"), (F.col("_end") != F.col("end")).alias("moved"))
         .write.parquet(f"{base}/{step}"))
        if spark.read.parquet(f"{base}/{step}").where("moved").isEmpty():
            return spark.read.parquet(f"{base}/{step}").select("node", "end")
