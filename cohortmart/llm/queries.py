"""Reports that run each operator on the Parquet tables `documents`, `pages` and `benchmark`.

Reports return digests instead of texts and token ids, which keeps them small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    zeroifnull,
)

from cohortmart.llm.decontamination import flag_contaminated
from cohortmart.llm.language_model import score_documents, train_model
from cohortmart.llm.quality import BASE_THRESHOLDS, evaluate_quality
from cohortmart.llm.repeats import remove_repeats
from cohortmart.llm.rows import to_utf8_bytes, with_fields
from cohortmart.llm.sharding import shuffle_into_files
from cohortmart.llm.simhash import near_duplicate_groups
from cohortmart.llm.tokenization import BpeCodec
from cohortmart.llm.url_filter import filter_urls, build_rule_table
from cohortmart.sources.scratch import create_scratch_dir

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
FOLDS, HELD_OUT_FOLD = 7, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the BPE tokenizer with end-of-word markers. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    return BpeCodec(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{WORD_TOKENIZER}"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all duplicated 200-byte substrings."""
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "spans", zero, lambda total, span: total + span.end - span.start
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the largest share of an item it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_share = zeroifnull("overlap.share").alias("item_share")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", item_share, "overlap.item_id"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return with_fields(docs, load_word_codec(spark).round_trip("text")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score every document. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    model = train_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.words.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards balanced by row count and report the rows read back."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = to_utf8_bytes("text")
    return shuffle_into_files(
        docs, f"{create_scratch_dir(spark)}/shards", SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and whether it fails a base rule or passes all rules."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
