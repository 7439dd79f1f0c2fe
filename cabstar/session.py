"""Spark session settings and the shared work folder.

Jobs that write tables, checkpoints or exports place them in a fresh folder
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  A
local session without that setting gets a private temporary folder, which is
only acceptable because every task then runs on this machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "cabstar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a session with settings suited to the jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed partitions (the hot company, the busiest taxi).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    The setting is read from the session.  Only a local session without one
    gets a private temporary folder, which is then registered as its
    checkpoint folder so that later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cabstar-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{work_root(spark)}/cabstar-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_concurrently(jobs: list[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions from driver threads, so their jobs share
    the cluster instead of queueing; results come back in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
