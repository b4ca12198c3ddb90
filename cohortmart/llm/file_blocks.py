"""Split binary files of any size into byte ranges that tasks can read in parallel."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, sequence

from cohortmart.operators.sizing import shuffle_partitions


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the `path` and `length` of non-empty files without reading their content."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter=pattern).select("path", "length")


def split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each file into one row per `block` and repartition the rows across tasks.

    The rows are tiny but expensive to process, so the partition count is set explicitly to stop
    adaptive query execution from coalescing them into one task.
    """
    last_block = expr(f"(length - 1) div {block_bytes:d}")
    blocks = files.filter(isnotnull("path") & (col("length") > 0))
    blocks = blocks.withColumn("block", explode(sequence(lit(0), last_block)))
    return blocks.repartition(shuffle_partitions(files), "path", "block")


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and the path within it."""
    uri = path if path[0] == "/" else quote(re.sub(r"\As3a:", "s3:", path), safe=":/@")
    return pyarrow.fs.FileSystem.from_uri(uri)


def open_file(path: str) -> pyarrow.NativeFile:
    """Open a file for random-access reads inside a task."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
