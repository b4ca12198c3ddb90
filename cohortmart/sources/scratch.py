"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cohortmart.operators.sizing import is_broadcastable
from cohortmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directory of each live DataFrame from `materialize`. `release` deletes only these paths.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/cohortmart-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint. It also gives downstream steps column pruning and
    accurate size statistics for join planning. Spark cleans up the shuffle files after the write,
    since only the table is read again.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**write_options).parquet(f"{scratch_dir}/rows")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_cleanup)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _scratch_paths[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of DataFrames returned by `materialize`, ignoring any others."""
    for df in dfs:
        if scratch_dir := _scratch_paths.pop(df, None):
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and release it on exit so that scratch tables do not accumulate."""
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is broadcast-sized and so cheaper to recompute."""
    return df if is_broadcastable(df) else materialize(df)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame followed by aggregate values observed in the same pass."""
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(observation, *[metrics[name].alias(name) for name in metrics])
    )
    return materialized_df, *map(observation.get.get, metrics)
