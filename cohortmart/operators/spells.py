"""Sessionize rows per key without sorting the individual rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from cohortmart.functions.periods import shift_days
from cohortmart.operators.joins import lookup_join


def with_session_start(
    df: DataFrame, output_col: str, key_col: str, time_col: str, gap_days: int
) -> DataFrame:
    """Add each row's session start time. A gap of more than `gap_days` starts a new session.

    A session cannot end within a day, so the window runs over daily aggregates, which limits each
    partition to one row per calendar day. The session starts are then joined back to the rows.
    Rows with a null key or timestamp are dropped.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    dated = df.withColumn("_day", col(time_col).cast("date")).dropna(
        subset=[key_col, time_col]
    )
    daily = dated.groupBy(key_col, "_day").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key_col).orderBy("_day")
    is_same_session = col("first") <= shift_days(lag("last").over(window), gap_days)
    boundaries = daily.withColumn(
        "opening", when(is_same_session, None).otherwise(col("first"))
    )
    session_starts = boundaries.select(
        key_col, "_day", F.max("opening").over(window).alias(output_col)
    )
    return lookup_join(dated, session_starts, [key_col, "_day"], "inner").select(
        *df.columns, output_col
    )
