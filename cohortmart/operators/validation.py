"""Row validation, plus the unique key and not-null constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

REASON = "reason"
EXAMPLES_IN_ERROR = 5


class DataError(ValueError):
    """A load failed because of invalid data rather than a bug."""


class ConstraintError(DataError):
    """Rows about to be published violate a table's constraints."""


class RejectedRowsError(DataError):
    """A strict load found rows that a non-strict load would quarantine."""

    def __init__(self, source: str, count: int, example_reason: str):
        super().__init__(
            f"{source}: {count} rejected row(s), for example: {example_reason}"
        )
        self.count = count


class ValidationResult(NamedTuple):
    """The accepted rows, and the rejected rows with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


class Verdict(NamedTuple):
    """The result of a data quality check, which passes when `findings` is empty."""

    findings: DataFrame

    def passed(self) -> bool:
        """Run the check and return True if there are no findings."""
        return self.findings.isEmpty()


def split_by_rejection_reason(df: DataFrame) -> ValidationResult:
    """Split rows into accepted (null `reason`) and rejected (non-null `reason`)."""
    reason = col(REASON)
    return ValidationResult(
        df.filter(reason.isNull()).drop(REASON), df.filter(reason.isNotNull())
    )


def validate_rows(
    df: DataFrame, rejection_rules: dict[str, Column]
) -> ValidationResult:
    """Reject rows that match any rejection rule, recording the first match as the reason."""
    reason = coalesce(
        *[when(condition, message) for message, condition in rejection_rules.items()]
    )
    return split_by_rejection_reason(df.withColumn(REASON, reason))


def check_constraints(
    df: DataFrame, key_cols: Sequence[str], required: Sequence[str] = ()
) -> Verdict:
    """Find duplicate keys, and keys whose rows have a null in a key or required column."""
    has_null = array_contains(array(*map(isnull, [*key_cols, *required])), True)
    key_counts = df.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"), count_if(has_null).alias("incomplete_rows")
    )
    is_duplicate = col("row_count") > 1 if key_cols else lit(False)
    return Verdict(key_counts.filter(is_duplicate | (col("incomplete_rows") > 0)))


def enforce_constraints(
    df: DataFrame, key_cols: Sequence[str], required: Sequence[str], table: str
) -> None:
    """Raise `ConstraintError` unless `check_constraints` passes."""
    violations = check_constraints(df, key_cols, required).findings
    if example_rows := violations.orderBy(desc("row_count")).take(EXAMPLES_IN_ERROR):
        examples = [row.asDict() for row in example_rows]
        raise ConstraintError(
            f"{table}: repeated keys or missing values, for example {examples}"
        )
