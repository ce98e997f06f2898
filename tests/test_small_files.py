"""Packing of small files only, and salting of hot keys only."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabsight.operators.reports import hot_keys, salted_stats
from cabsight.sources.small_files import append_files, live_files, pack_small_files, read_live
from tests.conftest import same_rows


def _files(spark, root):
    return {r.path for r in live_files(spark, root).collect()}


def test_only_small_files_are_packed(spark, scratch):
    rows = spark.range(300_000).select("id", F.xxhash64("id").alias("value"))
    append_files(rows.where("id < 200000").coalesce(1), scratch)
    large = _files(spark, scratch)
    append_files(rows.where("id >= 200000").repartition(20), scratch)
    target = 1_500_000
    assert pack_small_files(spark, scratch, target) == 20
    packed = _files(spark, scratch)
    assert large < packed and len(packed) <= 3
    assert pack_small_files(spark, scratch, target) == 0
    assert _files(spark, scratch) == packed
    assert same_rows(read_live(spark, scratch).collect(), rows.collect())

    # Files that come later are read at once and packed in the next run.
    append_files(rows.where("id < 10").repartition(5), scratch)
    assert read_live(spark, scratch).count() == 300_010
    assert pack_small_files(spark, scratch, target) >= 5
    assert large < _files(spark, scratch)
    assert read_live(spark, scratch).count() == 300_010


def test_only_hot_keys_are_salted(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), (F.col("id") / 8).alias("fare"))
    hot = hot_keys(rows, ["key"])
    assert hot == [r[0] for r in spark.range(1).select(F.xxhash64(F.lit(-1).cast("long"))).collect()]
    salted = salted_stats(rows, ["key"], {"total": "fare"})
    assert "_salt" in salted._jdf.queryExecution().toString()
    assert same_rows(salted.collect(), salted_stats(rows, ["key"], {"total": "fare"}, salts=None).collect())
    assert hot_keys(rows.where("key >= 0"), ["key"]) == []
    assert hot_keys(rows.limit(0), ["key"]) == []
