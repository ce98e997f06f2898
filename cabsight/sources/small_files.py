"""Stored tables that grow by many small files, packed now and then.

A table is a folder of Parquet files and a list of those that are live. Packing rewrites only
small files and then stores a new list, so readers see the old files or the new ones, never
both, and large files are never read or copied. Files that are no longer live stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.session import new_run_id
from cabsight.sources.sinks import latest_run, publish_run, scan_packed

# Files under this share of the target size are small.
SMALL = 0.5


def append_files(df: DataFrame, root: str) -> None:
    """Add rows to the table at ``root``, as new files."""
    df.write.parquet(f"{root.rstrip('/')}/data/{new_run_id()}")


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``bytes`` of the live files of the table at ``root``: those of the newest
    list, and those added since. A packed file counts the bytes that its rows took before."""
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet").load(f"{root.rstrip('/')}/data")
              .select("path", F.col("length").alias("bytes")))
    newest = latest_run(spark, root)
    if newest is None:
        return stored
    listed = spark.read.parquet(f"{newest}/files")
    return listed.where("live").select("path", "bytes").unionByName(stored.join(listed, "path", "left_anti"))


def read_live(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table at ``root``."""
    return spark.read.parquet(*[r.path for r in live_files(spark, root).select("path").collect()])


def pack_small_files(spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the small live files of the table at ``root`` as files of about ``target_bytes``
    and return how many were rewritten: none if there are fewer than two.

    Only names and sizes of files come to the driver, as in any read of them. If packing stops
    before the new list is stored, its files must not count, so they are written beside the data.
    """
    small = [(r.path, r.bytes) for r in live_files(spark, root).where(F.col("bytes") < SMALL * target_bytes).collect()]
    if len(small) < 2:
        return 0
    run = new_run_id()
    packed_path = f"{root.rstrip('/')}/packed/{run}"
    with scan_packed(spark, target_bytes):
        spark.read.parquet(*[path for path, _ in small]).write.parquet(packed_path)
    packed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(packed_path)
              .select("path", F.col("length").alias("bytes")))
    # Larger files are stored more tightly. Without this they might look small and be packed again.
    shrunk = sum(size for _, size in small) / packed.agg(F.sum("bytes")).first()[0]
    gone = spark.createDataFrame(small, "path string, bytes long")
    before = latest_run(spark, root)
    retired = gone.withColumn("live", F.lit(False))
    if before is not None:
        retired = retired.unionByName(spark.read.parquet(f"{before}/files").where("not live"))
    kept = live_files(spark, root).join(gone, "path", "left_anti")
    added = packed.select("path", (F.col("bytes") * shrunk).cast("long").alias("bytes"))
    publish_run(spark, root, {"files": kept.unionByName(added).withColumn("live", F.lit(True)).unionByName(retired)},
                run_id=run)
    return len(small)
