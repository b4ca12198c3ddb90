"""Helpers for passing input columns through an operator without name collisions.

An operator packs the input row into a struct, adds its own working columns alongside it, and
unpacks it at the end. An output column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

DIGEST_BYTES = 16


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct and append `extra_cols`."""
    return df.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in extra_cols.items()]
    )


def unpack_row(df: DataFrame, *output_cols: Column | str) -> DataFrame:
    """Restore the columns packed by `pack_row` and append `output_cols`."""
    return with_fields(df, struct(*output_cols), "row.*")


def with_fields(df: DataFrame, fields: Column, columns: str = "*") -> DataFrame:
    """Select `columns` and append the fields of a struct, evaluating the struct only once."""
    temp_col = "_" * (1 + max(map(len, df.select(columns).columns)))
    combined = df.select(columns, fields.alias(temp_col))
    return (
        combined.drop(*combined.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def digest(data: Column | str) -> Column:
    """Return the first half of the SHA-256 digest, for use as a compact shuffle key."""
    return substring(unhex(sha2(data, 256)), 1, DIGEST_BYTES)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
