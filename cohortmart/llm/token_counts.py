"""Compute document lengths in unindexed flat token files by scanning for the end-of-document ID.

Files are split into blocks that are scanned by separate tasks. A prefix scan over one summary row
per block then supplies the start of each block's first document and the number of prior documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from cohortmart.llm.file_blocks import split_into_blocks, open_file
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.running import with_running_aggregate
from cohortmart.sources.schemas import schema
from cohortmart.sources.scratch import materialize

DOCUMENT_END_SCHEMA = schema(
    path="string",
    block="bigint",
    number="bigint",
    end="bigint",
    previous_end="bigint",
    terminated="boolean",
)


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document with its `path`, per-file `doc_index`, `start` and `n_tokens`.

    Offsets and lengths are in tokens, and lengths exclude the separator, so consecutive separators
    produce an empty document. Documents never span files. Tokens after a file's last separator form
    a final document with `terminated` set to false; trailing bytes of a partial token are ignored.
    An empty file has no documents.

    Args:
        files: `path` and `length` in bytes, as returned by `list_files`. Other columns, duplicate
            rows and rows containing a null are ignored.
        dtype: NumPy integer dtype of the token IDs.
    """
    limits = np.iinfo(dtype)
    if not limits.min <= separator <= limits.max:
        raise ValueError(f"the separator {separator} is no {dtype} value")
    doc_ends = materialize(_scan(files, separator, np.dtype(dtype), block_tokens))
    block_keys = ["path", "block"]
    summaries = doc_ends.groupBy(block_keys).agg(
        count("*").alias("ends"), F.max("end").alias("last")
    )
    block_offsets = with_running_aggregate(
        summaries, F.sum, ["path"], ["block"], ends_before=col("ends")
    )
    block_offsets = with_running_aggregate(
        block_offsets, F.max, ["path"], ["block"], last_before=col("last")
    )
    start = coalesce("previous_end", "last_before", lit(-1)) + 1
    return lookup_join(
        doc_ends, materialize(block_offsets), block_keys, "inner"
    ).select(
        "path",
        (zeroifnull("ends_before") + col("number")).alias("doc_index"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _scan(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Find each document's `end`, with its index (`number`) and `previous_end` within the block."""

    def scan_block(path: str, length: int, block: int) -> pa.RecordBatch:
        offset = block * block_tokens
        total_tokens = length // dtype.itemsize
        size = min(block_tokens, total_tokens - offset)
        with open_file(path) as file:
            data = file.read_at(size * dtype.itemsize, offset * dtype.itemsize)
        tokens = np.frombuffer(data, dtype, count=size)
        ends = offset + np.flatnonzero(tokens == separator)
        if size and offset + size == total_tokens and tokens[-1] != separator:
            ends = np.append(ends, total_tokens)
        indices = np.arange(len(ends))
        key_arrays = [pa.repeat(value, len(ends)) for value in (path, block)]
        previous_ends = pa.array(np.roll(ends, 1), mask=indices == 0)
        return pa.record_batch(
            [*key_arrays, indices, ends, previous_ends, ends < total_tokens],
            DOCUMENT_END_SCHEMA.names,
        )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scan_block(**block) for batch in batches for block in batch.to_pylist())

    unique_files = files.groupBy("path").agg(F.max("length").alias("length"))
    return split_into_blocks(unique_files, block_tokens * dtype.itemsize).mapInArrow(
        find_separators, DOCUMENT_END_SCHEMA
    )
