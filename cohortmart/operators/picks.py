"""Select one row per key. Both helpers reduce each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct


def top_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Columns passed by name sort ascending with nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles
    only one row per input partition.
    """
    ordering = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def least_row(*order: Column | str) -> Column:
    """Build an aggregate that returns a group's minimum row by `order` as a struct, nulls last.

    Columns passed by name become struct fields of that name. Unlike `top_row`, this can share a
    shuffle with other aggregates and works in streaming aggregations.
    """
    fields = []
    for position, value in enumerate(order):
        fields.append(isnull(value).alias(f"_missing_{position}"))
        fields.append(
            value if isinstance(value, str) else value.alias(f"_value_{position}")
        )
    return F.min(struct(*fields))
