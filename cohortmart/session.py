"""SparkSession factory with tuned defaults. The jobs also run with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from
    # adaptive query execution (AQE) unless skewed block sizes are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge join when no partition exceeds this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A monthly run or streaming micro-batch overflows the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A shared class loader lets streaming sessions reuse the codegen cache and speeds up compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site for every column costs more than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every member or booking, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Return a tuned session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("cohortmart").config(
        map=DEFAULT_SPARK_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
