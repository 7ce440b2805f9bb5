"""Helpers for creating a Spark session, estimating data sizes and running independent jobs concurrently."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and housekeeping. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("sensorlake")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add this package's location to the Python workers' ``PYTHONPATH``.

    On a cluster the package is installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*python_paths, root]))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the configured input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jconf.filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job.

    The estimate is based on input file sizes. It tends to be too high after filters, joins and
    aggregations, but does not account for growth from ``explode``. It says nothing about the row count.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the `estimated_bytes` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
