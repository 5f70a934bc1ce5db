"""Build a Spark session configured for the library, and run independent jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# No result depends on these settings; the library runs on any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    _BATCH_BYTES_SETTING: "4000000",
}

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 2_000

# Up to this many partitions, Spark streams shuffle output to disk; above it, Spark buffers first.
_STREAMED_PARTITIONS = 200

_MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "limnoqc",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size on an externally created session, unless already set.

    A Python task holds several copies of its batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, RECOMMENDED_SETTINGS[_BATCH_BYTES_SETTING])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(
    spark: SparkSession, num_rows: float, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate a task count that keeps all cores busy, capped at max(shuffle partitions, 200)."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    target_tasks = max(2, parallelism, math.ceil(num_rows / rows_per_task))
    return min(target_tasks, max(get_shuffle_partitions(spark), _STREAMED_PARTITIONS))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    Results are returned in the order of `jobs`. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
