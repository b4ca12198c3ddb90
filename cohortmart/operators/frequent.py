"""Find a column's frequent values (heavy hitters) without shuffling the rare ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

# Use enough buckets per possible result that few reach the threshold from rare values alone.
BUCKETS_PER_RESULT = 16


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return non-null values with frequency at least 1 / `one_in`, with exact `count` and `total`.

    The first pass counts rows per hash bucket; at most `one_in` buckets can reach the threshold.
    The second pass counts only the values in those buckets (Fang et al., "Computing iceberg
    queries efficiently", 1998). The first pass runs eagerly when this function is called.
    """
    values = df.select(column).dropna()
    bucket = pmod(xxhash64(column), lit(one_in * BUCKETS_PER_RESULT))
    bucket_counts = values.select(bucket.alias("bucket")).rollup("bucket").count()
    top_counts = dict(bucket_counts.orderBy(desc("count")).limit(one_in + 1).collect())
    total = top_counts.pop(None, 0)
    min_count = math.ceil(total / one_in)
    candidate_buckets = [
        key for key, row_count in top_counts.items() if row_count >= min_count
    ]
    return (
        values.filter(bucket.isin(candidate_buckets))
        .groupBy(column)
        .count()
        .filter(col("count") >= min_count)
        .withColumn("total", lit(total).cast("bigint"))
    )
