"""Running aggregates and ranks that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from cohortmart.operators.joins import lookup_join
from cohortmart.operators.sizing import is_broadcastable, shuffle_partitions
from cohortmart.sources.scratch import materialize, materialize_if_needed

# Null-safe functions for merging two partial results of each supported aggregate.
_COMBINE = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.max: greatest,
}


def running_total(
    value: Column | str, order: Column | str, *partition_by: Column | str
) -> Column:
    """Return an inclusive cumulative sum, for reports with one row per day, term or year."""
    return F.sum(value).over(Window.partitionBy(*partition_by).orderBy(order))


def with_running_aggregate(
    df: DataFrame,
    aggregate: Callable[[Column], Column],
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the sum or max of each named value over a key's preceding rows (null for the first row).

    Keys must not be null. Input too large to broadcast is range-partitioned by key and sort order,
    so a hot key spans multiple tasks. Each partition is aggregated independently, then combined
    with the totals of the preceding partitions.
    """

    def aggregate_preceding(
        columns: dict[str, Column], partition_by: Sequence[str], *order_by
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate(column).over(preceding_rows)
            for name, column in columns.items()
        }

    if is_broadcastable(df):
        return df.withColumns(aggregate_preceding(values, keys, *order))

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    repartitioned = df.repartitionByRange(shuffle_partitions(df), *keys, *order)
    with_range_id = materialize(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    range_key = [*keys, "_range"]
    carry_names = {name: f"_carried_{name}" for name in values}
    totals = with_range_id.groupBy(range_key).agg(
        *[aggregate(value).alias(carry_names[name]) for name, value in values.items()]
    )
    carry_columns = aggregate_preceding(
        {name: col(name) for name in carry_names.values()}, keys, "_range"
    )
    combined = [
        _COMBINE[aggregate](col(name), col(carry_names[name])).alias(name)
        for name in values
    ]
    return (
        with_range_id.withColumns(aggregate_preceding(values, range_key, *order))
        .join(totals.withColumns(carry_columns), range_key)
        .select(*df.columns, *combined)
    )


def with_rank(
    df: DataFrame, rank_col: str, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its key by descending `score_col`, leaving gaps after ties.

    Only the distinct scores are sorted, not the rows.
    """
    df = materialize_if_needed(df)
    score_counts = df.groupBy(*keys, score_col).count()
    running_counts = with_running_aggregate(
        score_counts, F.sum, keys, [desc(score_col)], _above=col("count")
    )
    ranks = running_counts.select(
        *keys, score_col, (zeroifnull("_above") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, [*keys, score_col], "inner").select(
        *df.columns, rank_col
    )
