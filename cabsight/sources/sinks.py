"""Writers: reports, partitioned trip datasets, compaction and published runs.

Output goes to a path that its user names, in place of what an earlier run left
there, or, for tables that grow, to a new folder for each run, recorded as
finished last. Either way a rerun replaces earlier output for every reader, a
run that stops half way is never seen, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.session import new_run_id


@contextmanager
def replaced_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write to, which takes the place of ``path`` when the block ends well.

    Earlier output at ``path`` is moved to ``_replaced`` beside it, so readers of ``path`` see
    only the newest output, whole. If the block fails or is stopped, ``path`` stays as it was.
    The switch is two renames: between them ``path`` is missing for a moment, and if the job is
    stopped just there, the next run fills it again.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    run = new_run_id()
    staged, old = f"{parent}/_staged/{name}-{run}", f"{parent}/_replaced/{name}-{run}"
    yield staged
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder, new, aside = hadoop.Path(path.rstrip("/")), hadoop.Path(staged), hadoop.Path(old)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder):
        files.mkdirs(aside.getParent())
        if not files.rename(folder, aside):
            raise OSError(f"cannot move the earlier output at {path}")
    if not files.rename(new, folder):
        raise OSError(f"cannot move the new output from {staged} to {path}")


def write_report(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Write a report as Parquet at ``path``, replacing earlier output there."""
    with replaced_folder(df.sparkSession, path) as folder:
        df.write.options(**(options or {})).parquet(folder)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str] = "pickup_hour",
                      limit: int | None = None,
                      order_by: Sequence[str] | None = None, limit_tasks: int = 8) -> None:
    """Write rows as Parquet, one folder per value of ``by``; with a ``limit``, at most
    that many. Earlier output at ``path`` is replaced.

    Without ``order_by``, which rows are taken is unspecified, and the input is
    first narrowed, without a shuffle, to ``limit_tasks`` tasks that each stop
    reading once they have ``limit`` rows: however large the input, at most
    ``limit_tasks * limit`` rows are read and moved to the one task that keeps
    the first ``limit``. With ``order_by`` the smallest rows in that order are
    kept (a distributed top-k). Rows are then rebalanced by ``by``: few files
    per folder, and adaptive execution splits a large folder's rows over
    several tasks instead of one.
    """
    cols = [by] if isinstance(by, str) else list(by)
    if order_by:
        df = df.orderBy(*order_by)
    elif limit is not None:
        df = df.coalesce(limit_tasks)
    if limit is not None:
        df = df.limit(limit)
    with replaced_folder(df.sparkSession, path) as folder:
        df.hint("rebalance", *cols).write.partitionBy(*cols).parquet(folder)


_COMPACTION_CONF = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
                    "spark.sql.files.minPartitionNum",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes")


@contextmanager
def scan_packed(spark: SparkSession, target_bytes: int) -> Iterator[None]:
    """Inside the block, scans pack small files into read partitions of up to ``target_bytes``."""
    saved = {k: spark.conf.get(k, None) for k in _COMPACTION_CONF}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(int(target_bytes)))
    # A small per-file cost lets many small files share one read partition.
    spark.conf.set("spark.sql.files.openCostInBytes", str(max(int(target_bytes) // 128, 1)))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(int(target_bytes)))
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compact_dataset(spark: SparkSession, src: str, dst: str,
                    target_bytes: int = 128 * 1024 * 1024,
                    partition_by: Sequence[str] = ()) -> None:
    """Rewrite the Parquet dataset at ``src`` as files of about ``target_bytes``.

    Without ``partition_by`` nothing is shuffled: the scan packs input files into
    read partitions of at most ``target_bytes`` of stored bytes, and each is
    written as one file. With it, rows are first brought together by those
    columns, in tasks of about ``target_bytes``, so that a folder does not get a
    small file from every task. Rows, columns, types, NULLs and repeated rows are unchanged. ``dst``
    must be a new path; ``src`` is never written.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    with scan_packed(spark, target_bytes):
        df = spark.read.parquet(src)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(dst)


def _runs_log(root: str) -> str:
    return f"{root.rstrip('/')}/_runs"


def run_path(root: str, run_id: str) -> str:
    """Folder of one run under ``root``."""
    return f"{root.rstrip('/')}/run={run_id}"


def publish_run(spark: SparkSession, root: str, datasets: Mapping[str, DataFrame],
                partition_by: Mapping[str, Sequence[str]] | None = None,
                run_id: str | None = None, finish: bool = True) -> str:
    """Write ``datasets`` into a new run folder under ``root``, then mark it finished.

    Returns the run folder. Each dataset goes to ``<run>/<name>``. With
    ``finish=False`` the caller writes more outputs and then calls
    :func:`mark_finished` itself.
    """
    run_id = run_id or new_run_id()
    folder = run_path(root, run_id)
    for name, df in datasets.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{folder}/{name}")
    if finish:
        mark_finished(spark, root, run_id, tuple(datasets))
    return folder


def mark_finished(spark: SparkSession, root: str, run_id: str,
                  datasets: Sequence[str] = ()) -> None:
    """Record run ``run_id`` under ``root`` as finished."""
    marker = spark.createDataFrame([(run_id, list(datasets))], "run_id string, datasets array<string>")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{_runs_log(root)}/{run_id}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished run under ``root``, or None if there is none."""
    try:
        log = spark.read.option("recursiveFileLookup", True).parquet(_runs_log(root))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    newest = log.agg(F.max("run_id")).first()[0]
    return run_path(root, newest) if newest else None
