"""Size estimates for choosing between a simple plan and one designed for large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source tables, based on file listings.

    Spark's own estimate shrinks with every dropped column and ignores exploded rows, so it can be
    far too low. This estimate ignores filters and projections, and treats inputs of unknown size
    as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all of the rows' input fits under `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
