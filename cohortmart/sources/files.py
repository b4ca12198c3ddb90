"""Small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    file_system, visible_glob = resolve_hadoop_path(spark, f"{directory}/[^_.]*")
    return [
        status.getPath().getName()
        for status in file_system.globStatus(visible_glob) or []
    ]


def read_first_bytes(
    spark: SparkSession, path: str, max_bytes: int = 2**31 - 1
) -> bytes:
    """Read up to `max_bytes` bytes from the start of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_first_bytes(spark, path).decode()


def create_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a small text file atomically. Raise `FileExistsError` if it already exists."""
    file_system, target_path = resolve_hadoop_path(spark, f"{directory}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{directory}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{directory}/{name} was created by another writer")
