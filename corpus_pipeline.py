"""Five-stage pipeline from raw documents to token IDs, materializing the output of each stage.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the `documents` and `benchmark` tables.
All stages but the last return exactly their input columns, including extra columns of any name.
Nulls in columns other than `text` pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from cohortmart.llm.decontamination import flag_contaminated
from cohortmart.llm.quality import evaluate_quality
from cohortmart.llm.queries import read_table, load_word_codec
from cohortmart.llm.repeats import remove_repeats
from cohortmart.llm.rows import pack_row, with_fields
from cohortmart.llm.simhash import SimHash, drop_near_duplicates
from cohortmart.sources.scratch import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing a quality rule, including null or empty text. Does not deduplicate."""
    return (
        evaluate_quality(pack_row(docs, text=col("text")))
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates, repeated rows included: the least id's."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, radius=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and recompute `n_chars` where the text changed.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        char_count = when(size("spans") > 0, length("kept_text")).otherwise(
            row["n_chars"]
        )
        row = row.withField("n_chars", char_count)
    return (
        remove_repeats(pack_row(docs, text=col("text")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows with null or empty text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contaminated(pack_row(docs, text=col("text")), benchmark)
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and the decoded text's hash.

    Null or empty text produces no tokens.
    """
    return with_fields(docs, load_word_codec(spark).round_trip("text")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        col("ids").alias("token_ids"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_texts),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
