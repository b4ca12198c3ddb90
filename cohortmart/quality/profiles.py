"""Data profiling for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, trim

from cohortmart.functions.numbers import sum_if
from cohortmart.functions.text import normalize_text, normalize_email
from cohortmart.operators.frequent import find_frequent_values
from cohortmart.operators.sets import union_all

PROFILE_KEY = ["table_name", "column_name"]


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a zero-weight row per column so empty tables still appear."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    weighted = df.select(*string_cols, lit(1).alias("weight"))
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    return (
        weighted.unionByName(placeholder, allowMissingColumns=True)
        .unpivot("weight", string_cols, "column_name", "value")
        .withColumn("table_name", lit(table_name))
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty, padded and exact distinct counts and max length per string column.

    Each table is scanned once. Counts are aggregated by value, then by normalized value, then by
    column, so both distinct counts come from regular aggregations over progressively smaller input.
    """
    value = col("value")
    value_counts = (
        union_all(_unpivot_text_columns(name, df) for name, df in tables.items())
        .groupBy(*PROFILE_KEY, value)
        .agg(F.sum("weight").alias("cells"))
    )
    additive_metrics = {
        "row_count": F.sum("cells"),
        "null_rows": sum_if(value.isNull(), "cells"),
        "empty_rows": sum_if(value == "", "cells"),
        "padded_rows": sum_if(value != trim(value), "cells"),
        "distinct_values": count(value),
    }
    normalized_stats = value_counts.groupBy(
        *PROFILE_KEY, normalize_text(value).alias("normalized")
    ).agg(
        *[metric.alias(name) for name, metric in additive_metrics.items()],
        F.max(length(value)).alias("max_length"),
    )
    return normalized_stats.groupBy(*PROFILE_KEY).agg(
        *[F.sum(name).alias(name) for name in additive_metrics],
        count("normalized").alias("distinct_normalized"),
        F.max("max_length").alias("max_length"),
    )


def find_frequent_booker_emails(
    bookings: DataFrame,
    registrations: DataFrame,
    expert_raw: DataFrame,
    one_in: int = 1000,
) -> DataFrame:
    """Return emails on at least 1/`one_in` of feed rows, such as placeholders and shared inboxes.

    All activity for such an email is attributed to a single member.
    """
    feeds = [
        (bookings, "booker_email"),
        (registrations, "email"),
        (expert_raw, "student_email"),
    ]
    emails = union_all(
        df.select(normalize_email(email_col).alias("email")) for df, email_col in feeds
    )
    return find_frequent_values(emails, "email", one_in).toDF(
        "email", "approx_rows", "total_rows"
    )
