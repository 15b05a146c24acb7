"""Spark session setup and helpers for the shared directory that holds intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def job_session(job_name: str) -> SparkSession:
    """Get or create a job's session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(job_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, use a temporary directory in local mode. On a cluster, raise an error
    instead, because a local temporary directory would not be shared between executors.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeline-"))
    return sc.getCheckpointDir()


def unique_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/lakeline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, wait for all of them, then raise the first error, if any."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
