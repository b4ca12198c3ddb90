"""String normalization and concatenation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, lower, nullif, trim


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def normalize_email(email: Column | str) -> Column:
    """Normalize an email address to the form used for all comparisons in the mart."""
    return normalize_text(email)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join the non-null name parts with a space, returning an empty string if both are null."""
    return trim(concat_ws(" ", first, last))


def concat_key(separator: str, first: Column, *others: Column) -> Column:
    """Build a composite string key delimited by `separator`, or null if any part is null."""
    parts = [first.cast("string")]
    for column in others:
        parts += [lit(separator), column.cast("string")]
    return concat(*parts)


def starts_with_word(text: Column | str, word: str) -> Column:
    """Check whether the text starts with `word` followed by a space (case-insensitive)."""
    return lower(text).startswith(f"{word.lower()} ")


def fill_null_label(text: Column | str, label: str = "unknown") -> Column:
    """Replace nulls with a placeholder label for reporting."""
    return coalesce(text, lit(label))
