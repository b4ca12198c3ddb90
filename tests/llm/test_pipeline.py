"""Test the five pipeline stages on a synthetic corpus with one targeted case per stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from cohortmart.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import make_arrow_table, multiset

PASSAGE = generate_text(60, "passage")
ITEM = generate_text(20, "item")
CLEAN_DOCS = [
    (1, generate_text(200, 1)),
    (2, generate_text(8000, "long")),
    (None, generate_text(200, "no id")),
]
LOW_QUALITY_DOCS = [*enumerate(EDGE_CASE_TEXTS[:-1], 100), (3, "buy now " * 50)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (4, CLEAN_DOCS[0][1].replace(" ", "\t")),
    (5, CLEAN_DOCS[1][1] + " more"),
]
SHARED_PASSAGE_DOCS = [
    (6, f"{generate_text(200, 6)}<{PASSAGE}>"),
    (7, f"[{PASSAGE}]{generate_text(200, 7)}"),
]
PASSAGE_REMOVED_DOCS = [
    (6, f"{generate_text(200, 6)}<>"),
    (7, f"[]{generate_text(200, 7)}"),
]
CONTAMINATED_DOCS = [(8, f"{generate_text(200, 8)} {ITEM}")]
OUTPUT_COLUMNS = (
    "kept",
    "n_words",
    "spans",
    "kept_text",
    "contaminated",
    "token_ids",
    "n_tokens",
)


def table(spark, rows):
    return make_documents_df(spark, rows, *OUTPUT_COLUMNS).withColumn(
        "n_chars", length("text").cast("bigint")
    )


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table(
        StructType.fromDDL("item_id bigint, text string"), [(1, ITEM), (2, None)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("stage", "given", "kept"),
    [
        (
            corpus_pipeline.keep_good_quality,
            LOW_QUALITY_DOCS + DUPLICATE_DOCS,
            DUPLICATE_DOCS,
        ),
        (
            corpus_pipeline.keep_one_of_near_duplicates,
            DUPLICATE_DOCS + LOW_QUALITY_DOCS[:4],
            LOW_QUALITY_DOCS[:1],
        ),
        (
            corpus_pipeline.cut_repeated_passages,
            SHARED_PASSAGE_DOCS + LOW_QUALITY_DOCS[:5] * 2,
            PASSAGE_REMOVED_DOCS + LOW_QUALITY_DOCS[:5] * 2,
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            (CONTAMINATED_DOCS + LOW_QUALITY_DOCS) * 2,
            LOW_QUALITY_DOCS * 2,
        ),
    ],
    ids=["quality", "near duplicates", "passages", "leaks"],
)
def test_stage_changes_only_targeted_rows(spark, folder, stage, given, kept):
    docs_df = table(spark, CLEAN_DOCS + given)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    actual = multiset(
        (*row[:2], row.n_chars)
        for row in assert_input_columns_preserved(result_df, docs_df)
    )
    assert actual == multiset(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in CLEAN_DOCS + kept
    )


def test_encodes_null_and_duplicate_rows(spark, folder):
    encoded_df = corpus_pipeline.encode_texts(
        spark, table(spark, [(None, None), (1, "")] * 2), folder
    )
    assert [row[1:3] for row in encoded_df.collect()] == [(0, [])] * 4


@pytest.mark.parametrize("copies", [1, 0], ids=["planted", "empty"])
def test_pipeline_end_to_end(spark, folder, tokenizer_dir, copies):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    ) * copies
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_TOKENIZER}")
    expected = [
        (doc_id, *tokenizer.encode(text).ids)
        for doc_id, text in CLEAN_DOCS + PASSAGE_REMOVED_DOCS
    ] * copies
    actual = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert multiset((row.doc_id, *row.token_ids) for row in actual) == multiset(
        expected
    )
