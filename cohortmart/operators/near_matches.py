"""A fuzzy join that finds every pair of strings at edit distance exactly one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
    zeroifnull,
)

from cohortmart.sources.scratch import materialize_with_metrics


def _materialize_with_id(
    df: DataFrame, text_col: str, id_col: str
) -> tuple[DataFrame, int]:
    """Materialize `df` with a text hash in `id_col` and return it with the maximum text length."""
    max_length = zeroifnull(F.max(length(text_col)))
    return materialize_with_metrics(
        df.withColumn(id_col, xxhash64(text_col)), max_length
    )


def _deletion_hashes(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Hash each original string (position 0) and each of its single-character deletion variants."""
    text = col(text_col)
    position = col(f"{id_col}_at")
    exploded = df.withColumn(f"{id_col}_at", explode(sequence(lit(0), length(text))))
    variant = concat(F.left(text, position - 1), substr(text, position + 1))
    return exploded.select(xxhash64(variant).alias("variant"), id_col, position)


def one_edit_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose strings differ by one inserted, deleted or substituted code point.

    Such strings become equal after deleting the same position from both, or one position from the
    longer. Joining on these deletion variants finds every pair. The number of strings per variant
    is bounded by length times alphabet size, not by data volume, so a shared domain or prefix adds
    no cost. Variants are shuffled only as hashes; candidate pairs are verified on the strings.

    Strings must be distinct within each side, and the two sides must not share column names.
    """
    columns = [*left.columns, *right.columns]
    left, left_max_length = _materialize_with_id(left, left_col, "_left")
    right, right_max_length = _materialize_with_id(right, right_col, "_right")
    # Longer strings cannot match, and their variants are the most expensive to generate.
    length_limit = min(left_max_length, right_max_length) + 1
    left_variants = _deletion_hashes(
        left.filter(length(left_col) <= length_limit), left_col, "_left"
    )
    right_variants = _deletion_hashes(
        right.filter(length(right_col) <= length_limit), right_col, "_right"
    )
    left_position = col("_left_at")
    right_position = col("_right_at")
    candidate_pairs = (
        left_variants.join(right_variants.hint("merge"), "variant")
        .filter(
            (left_position == right_position)
            | (left_position == 0)
            | (right_position == 0)
        )
        .select("_left", "_right")
        .distinct()
    )
    return (
        candidate_pairs.join(left, "_left")
        .join(right, "_right")
        .filter(levenshtein(left_col, right_col, threshold=1) == 1)
        .select(columns)
    )
