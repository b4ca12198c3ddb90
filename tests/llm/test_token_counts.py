"""Test that document offsets and lengths read from flat token files match what was written."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortmart.llm.file_blocks import list_files
from cohortmart.llm.token_counts import document_lengths
from tests.support import multiset, make_df

SEPARATOR_TOKEN_ID = 0x0101


def write(path, lengths, dtype, unfinished=0, stray=b""):
    """Write documents whose bytes mimic the separator across tokens; return the expected rows."""
    token_ids, expected = [], []
    for doc_index, length in enumerate(
        [*lengths, unfinished][: len(lengths) + bool(unfinished)]
    ):
        terminated = doc_index < len(lengths)
        expected.append((path.name, doc_index, len(token_ids), length, terminated))
        token_ids += ([0x0100, 0x0001] * length)[:length] + [
            SEPARATOR_TOKEN_ID
        ] * terminated
    path.write_bytes(np.array(token_ids, dtype).tobytes() + stray)
    return expected


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), (">u4", 1000)])
def test_reads_documents_across_block_boundaries(
    spark, tmp_path, either_plan, dtype, block_tokens
):
    lengths = random.Random(1).choices([0, 1, 5, 6, 7, 13, 14, 40], k=300)
    expected = [
        *write(tmp_path / "many.bin", [0, *lengths, 9000, 0, 0], dtype),
        *write(tmp_path / "cut short 5%.bin", [6, 6], dtype, unfinished=7, stray=b"\1"),
        *write(tmp_path / "no separator.bin", [], dtype, unfinished=30),
        *write(tmp_path / "one byte.bin", [], dtype, stray=b"\1"),
        *write(tmp_path / "empty.bin", [], dtype),
    ]
    listing_df = list_files(spark, str(tmp_path))
    edge_cases_df = make_df(
        spark,
        listing_df.schema.toNullable(),
        [(None, 10), ("/nowhere", None), ("/empty", 0)],
    )
    files_df = (
        listing_df.union(listing_df)
        .union(edge_cases_df)
        .withColumns({"block": lit("x"), "end": lit("y")})
    )
    actual = document_lengths(
        files_df, SEPARATOR_TOKEN_ID, dtype, block_tokens
    ).collect()
    assert multiset(
        (row.path.rpartition("/")[2], *row[1:]) for row in actual
    ) == multiset(expected)


def test_handles_empty_file_listing_and_rejects_out_of_range_separator(spark, tmp_path):
    files_df = list_files(spark, str(tmp_path))
    assert document_lengths(files_df, SEPARATOR_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="separator"):
        document_lengths(files_df, 2**16)
