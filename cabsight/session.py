"""Session defaults and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings a trip analytics session should run with: adaptive execution to
# coalesce small shuffle partitions and split skewed joins at run time, and a
# fixed session zone so that text timestamps parse the same everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cabsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` and ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs and checkpoints that every executor can reach.

    It is the folder that ``spark.checkpoint.dir`` names, which stays the same
    from one application to the next. When that is unset on a local master, as in tests, a fresh temporary folder is made
    and registered as the checkpoint folder; on a cluster it must be set.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabsight-"))
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """Sortable unique id: UTC time to the microsecond, then random hex."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` under :func:`shared_dir`; each run of the
    job publishes a new run folder inside it, and the newest finished run is
    what readers see."""
    return _join(shared_dir(spark), "cabsight", job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`shared_dir`."""
    return _join(shared_dir(spark), "cabsight", job, new_run_id())


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)
