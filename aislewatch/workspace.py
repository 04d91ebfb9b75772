"""Cluster utilities for jobs: a shared checkpoint directory that survives executor loss, caching and SQL options."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from aislewatch.storage import CreatedPaths

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

# Sorting or grouping this many narrow rows uses about 100-200 MB per task.
ROWS_PER_TASK = 1_000_000


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for one job run."""
    return f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path under the checkpoint directory and delete it on exit."""
    path = new_run_dir(spark, purpose)
    created_paths = CreatedPaths(spark)
    created_paths.claim(path)
    try:
        yield path
    finally:
        created_paths.remove(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a fixed-size shuffle: as configured, or one per core if unset in local mode."""
    config_keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS_SETTING,
    )
    configured = [
        num_partitions
        for key in config_keys
        if (num_partitions := spark.conf.get(key, None))
    ]
    if not configured and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(
        configured[0] if configured else spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )


def estimate_partitions(df: DataFrame, growth: int = 1) -> int:
    """Estimate the partition count for up to ``growth`` rows per input row, no lower than ``get_shuffle_partitions``.

    Adaptive query execution coalesces sort and aggregation partitions but never adds any, so task size would otherwise
    grow with the input. This triggers a count, which reads no columns for an unfiltered Parquet table.
    """
    return max(
        get_shuffle_partitions(df.sparkSession),
        -(-df.count() * growth // ROWS_PER_TASK),
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and truncate its lineage, so executor loss cannot change its rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle.

    Steps inherit the caller's job group, so stopping a query cancels them too. All finish before any error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options and restore their previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
