"""Strict parsers for string columns in exports.

Spark's casts are lenient: they parse '2026' as a timestamp and accept trailing tabs on a number.
These functions accept a single format and return null for anything else, so the caller can decide
whether to quarantine the row or fail the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when
from pyspark.sql.types import DataType

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an optionally signed integer that fits in `data_type`."""
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def parse_optional_int(text: Column) -> Column:
    """Parse a manually entered integer of up to nine digits, optionally signed or space-padded."""
    return _cast_if_matches(text, " *[+-]?[0-9]{1,9} *", "int")


def parse_timestamp(text: Column, separator: str = " ") -> Column:
    """Parse a valid yyyy-MM-dd<separator>HH:mm:ss string as `timestamp_ntz`."""
    return _cast_if_matches(
        text, DATE_PATTERN + separator + TIME_PATTERN, "timestamp_ntz"
    )


def repair_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, removing any quotes the export tool left around the T."""
    return parse_timestamp(replace(text, lit('"T"'), lit("T")), "T")
