"""Intermediate results persisted to shared storage so they survive executor loss.

They are deleted when the application exits, or earlier if created within a `short_lived_results` scope.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pledgecast.sources import storage
from pledgecast.sources.tables import write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_RUN_DIR = f"pledgecast-{uuid.uuid4().hex}"
_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def _delete_on_exit(spark: SparkSession, temp_path: str) -> None:
    fs, hadoop_path = storage.resolve_hadoop_path(spark, temp_path)
    fs.deleteOnExit(hadoop_path)


def _register_scoped_cleanup(temp_path: str) -> bool:
    """Register a path for cleanup by the enclosing `short_lived_results` scope. Return False if there is none."""
    temp_paths = _scoped_temp_paths.get()
    if temp_paths is not None:
        temp_paths.append(temp_path)
    return temp_paths is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pledgecast-")
        _delete_on_exit(spark, checkpoint_dir)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    if not _register_scoped_cleanup(checkpoint_path):
        _delete_on_exit(df.sparkSession, checkpoint_path)
    return checkpointed_df


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Checkpoint an RDD, preserving its partitioner. The input is evaluated twice, so it should be cached."""
    get_checkpoint_dir(spark)
    checkpointed_rdd = rdd.mapPartitions(iter, preservesPartitioning=True)
    checkpointed_rdd.checkpoint()
    checkpointed_rdd.count()
    checkpoint_path = checkpointed_rdd.getCheckpointFile()
    if not _register_scoped_cleanup(checkpoint_path):
        _delete_on_exit(spark, checkpoint_path)
    return checkpointed_rdd


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with the value of the aggregate `metric`, computed in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    run_dir = storage.child(get_checkpoint_dir(spark), _RUN_DIR)
    fs, hadoop_path = storage.resolve_hadoop_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        _delete_on_exit(spark, run_dir)
    return storage.child(run_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet. Slower to start than `checkpoint`, but much smaller for large text datasets."""
    path = scratch_path(df.sparkSession, prefix)
    _register_scoped_cleanup(path)
    return write_parquet(df, path, compression)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate results it created."""
    path = scratch_path(spark, prefix)
    _register_scoped_cleanup(path)
    with short_lived_results(spark):
        return write_parquet(compute(), path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data written by `checkpoint` and `materialize` within the block."""
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def lasting_results() -> Iterator[None]:
    """Exempt data written in the block from any enclosing `short_lived_results` cleanup, as cached values require."""
    token = _scoped_temp_paths.set(None)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)


@contextmanager
def short_lived_path(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a `scratch_path` and delete it when the block exits."""
    path = scratch_path(spark, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
