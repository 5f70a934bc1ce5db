"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from limnoqc.session import estimate_num_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_PER_WRITTEN_TABLE = 6
_ROWS_PER_COMPACT_TASK = 10_000
_init_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The session's own folder below the one that `spark.checkpoint.dir` names.

    Only a session on a single machine falls back to a temporary folder when the setting is unset.
    """
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if not folder and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="limnoqc-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job with no output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, so plans that reuse it don't recompute it."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_coalesced(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but coalesce by row count so small results are read by few tasks."""
    spark = frame.sparkSession
    checkpointed_df = materialize(frame)
    parallelism = spark.sparkContext.defaultParallelism
    if checkpointed_df.rdd.getNumPartitions() <= parallelism:
        return checkpointed_df
    return checkpointed_df.coalesce(
        estimate_num_tasks(
            spark, checkpointed_df.coalesce(parallelism).count(), _ROWS_PER_COMPACT_TASK
        )
    )


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so in a
    loop they grow until query planning stalls. A Parquet table reports its actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_step(frame: DataFrame, step: int) -> DataFrame:
    """Checkpoint loop state, writing it to Parquet instead every few steps. `step` is 1-based."""
    return (
        materialize(frame)
        if step % _STEPS_PER_WRITTEN_TABLE
        else materialize_as_table(frame)
    )
