"""Parse CSV records from the expert export into typed columns.

Spark's CSV reader silently repairs malformed quoting and parses numbers and timestamps leniently.
The load must account for every record, so records are tokenized with Spark's regex functions
instead. The patterns use possessive quantifiers to avoid backtracking on long fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cohortmart.functions.parsing import parse_integer, parse_timestamp
from cohortmart.operators.validation import (
    REASON,
    ValidationResult,
    split_by_rejection_reason,
)
from cohortmart.sources.schemas import EXPERT_EXPORT, EXPERT_RAW

OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?>{OPEN_QUOTE_PATTERN}"|[^",\r\n]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text
    if field.dataType == TimestampNTZType():
        return parse_timestamp(text)
    return parse_integer(text, field.dataType)


def parse_records(
    records: DataFrame, schema: StructType = EXPERT_RAW, required: Sequence[str] = ()
) -> DataFrame:
    """Parse records against `schema`. Invalid records keep their raw text and get a rejection reason.

    An unquoted empty field becomes null and a quoted one becomes an empty string. An existing
    `reason` is preserved.

    Args:
        required: Columns that must be non-null for a record to be valid.
    """
    fields = regexp_extract_all(
        concat("csv_text", lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    # Explode a single-element array so downstream filters do not re-run the regex for every field.
    tokenized = records.withColumn(
        "fields", explode(array(transform(fields, _unquote)))
    )
    raw_values = {field: get("fields", index) for index, field in enumerate(schema)}
    typed_values = {
        field: _cast_field(text, field) for field, text in raw_values.items()
    }

    field_count = size("fields")
    reason = when(
        ~col("csv_text").rlike(rf"\A{RECORD_PATTERN}\z"), "broken quoting"
    ).when(
        field_count != len(schema),
        format_string(f"%d fields instead of {len(schema)}", field_count),
    )
    for field in schema:
        if field.dataType != StringType():
            cast_failed = raw_values[field].isNotNull() & typed_values[field].isNull()
            reason = reason.when(cast_failed, f"invalid {field.name}")
        if field.name in required:
            reason = reason.when(raw_values[field].isNull(), f"missing {field.name}")
    columns = [value.alias(field.name) for field, value in typed_values.items()]
    if REASON in records.columns:
        reason = coalesce(REASON, reason)
    parsed = tokenized.select(
        *records.drop(REASON).columns, *columns, reason.alias(REASON)
    )
    return parsed.withColumn("csv_text", when(isnotnull(REASON), col("csv_text")))


def split_parsed_records(parsed: DataFrame) -> ValidationResult:
    """Split accepted from rejected records. Rejects keep only source metadata, raw text and reason."""
    accepted, rejected = split_by_rejection_reason(parsed)
    return ValidationResult(accepted, rejected.select(*EXPERT_EXPORT.names, REASON))
