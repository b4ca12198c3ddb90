"""Split CSV files into records, including multiline records, without parsing their fields.

Each file is first split into chunks of complete records. A small file is a single chunk; a large
file is read line by line across many tasks. Both produce the same records and record numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from cohortmart.operators.joins import lookup_join
from cohortmart.operators.running import with_running_aggregate
from cohortmart.operators.sets import union_all
from cohortmart.operators.validation import REASON
from cohortmart.sources import files
from cohortmart.sources.csv_export import (
    FIELD_PATTERN,
    OPEN_QUOTE_PATTERN,
    RECORD_PATTERN,
)
from cohortmart.sources.schemas import EXPERT_RAW
from cohortmart.sources.scratch import materialize, release, temporary

BYTE_ORDER_MARK = r"\x{FEFF}"
# Match a well-formed, possibly multiline record. Fall back to one line to isolate malformed input.
NEXT_RECORD_PATTERN = (
    rf"\G{BYTE_ORDER_MARK}?({RECORD_PATTERN}|[^\r\n]*+)(?:[\r\n]++|\z)"
)
INCOMPLETE_RECORD_PATTERN = rf"(?:{FIELD_PATTERN},)*+{OPEN_QUOTE_PATTERN}\z"
MAX_WHOLE_FILE_BYTES = 32 * 2**20
LINE_END_SAMPLE_BYTES = 2**18
REORDERED_HEADER_REASON = "the file's header has the columns in another order"


def read_export_files(
    spark: SparkSession,
    paths: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from a directory or list of CSV files into a scratch table.

    `record_no` is consecutive from 1, ordered by file name and then position. Records may end in
    LF, CRLF or CR. Blank lines, byte order marks and headers matching the schema are skipped.
    If a header lists the expected columns in a different order, every record in that file gets a
    rejection `reason`, since its fields would map to the wrong columns.
    """
    small_files = spark.read.text(paths, wholetext=True)
    small_files = small_files.filter(col("_metadata.file_size") <= whole_file_bytes)
    large_file_chunks = [
        _merge_lines_into_chunks(
            spark.read.text(large_paths, lineSep=line_sep), line_sep
        )
        for line_sep, large_paths in _group_large_files_by_line_sep(
            spark, paths, whole_file_bytes
        ).items()
    ]
    start = _line_position(lit(0), lit(0)).alias("start")
    chunks = union_all(
        [small_files.select("_metadata.file_name", start, "value"), *large_file_chunks]
    )
    with temporary(_extract_records(chunks)) as chunk_records:
        release(*large_file_chunks)
        return _assign_record_numbers(chunk_records)


def _group_large_files_by_line_sep(
    spark: SparkSession, paths: str | list[str], threshold_bytes: int
) -> dict[str, list[str]]:
    """Group files larger than `threshold_bytes` by their detected line separator."""
    large_files = (
        spark.read.format("binaryFile")
        .load(paths)
        .filter(col("length") > threshold_bytes)
    )
    paths_by_line_sep = defaultdict(list)
    for (path,) in large_files.select("path").collect():
        unquoted_sample = re.sub(
            rb'"[^"]*"?',
            b"",
            files.read_first_bytes(spark, path, LINE_END_SAMPLE_BYTES),
        )
        line_sep = (
            "\r"
            if unquoted_sample.count(b"\r") > 2 * unquoted_sample.count(b"\n")
            else "\n"
        )
        paths_by_line_sep[line_sep].append(files.escape_glob(path))
    return paths_by_line_sep


def _line_position(block_offset: Column, line_id: Column) -> Column:
    return struct(
        block_offset.cast("bigint").alias("block"), line_id.cast("bigint").alias("line")
    )


def _merge_lines_into_chunks(raw_lines: DataFrame, line_sep: str) -> DataFrame:
    """Merge lines into chunks, usually of one record each, and materialize them as a scratch table.

    A line break is part of a record only if an earlier line opened a quote that is still open
    and a later line completes that record. A line outside quotes therefore forms its own chunk,
    and a quote that is never properly closed does not cause lines to be merged.
    """
    value = col("value")
    block_offset = col("place.block")
    line_id = col("place.line")
    quote_prefixed = concat(lit('"'), value)
    classified_lines = raw_lines.select(
        "_metadata.file_name",
        _line_position(
            col("_metadata.file_block_start"), monotonically_increasing_id()
        ).alias("place"),
        value.rlike(
            rf"(?:\A|[\r\n]){BYTE_ORDER_MARK}?{INCOMPLETE_RECORD_PATTERN}"
        ).alias("opens"),
        quote_prefixed.rlike(rf"\A{INCOMPLETE_RECORD_PATTERN}").alias("stays_open"),
        quote_prefixed.rlike(rf"\A{RECORD_PATTERN}(?:[\r\n]|\z)").alias("finishes"),
        value,
    )
    quote_state = when(col("opens") | ~col("stays_open"), struct("place", "opens"))
    reverse_position = _line_position(-block_offset, -line_id).alias("nearness")
    quote_end = when(~col("stays_open"), struct(reverse_position, "finishes"))
    is_continuation = col("behind.opens") & coalesce(quote_end, "ahead")["finishes"]
    chunk_start = when(~is_continuation.eqNullSafe(True), col("place"))
    sorted_lines = sort_array(collect_list(struct("place", value)))["value"]
    file_keys = ["file_name"]
    with temporary(classified_lines) as lines:
        line_states = with_running_aggregate(
            lines.drop("value"), F.max, file_keys, ["place"], behind=quote_state
        )
        line_states = with_running_aggregate(
            line_states, F.max, file_keys, [desc("place")], ahead=quote_end
        )
        line_states = with_running_aggregate(
            line_states, F.max, file_keys, ["place"], begun=chunk_start
        )
        line_to_chunk = line_states.select(
            *file_keys, "place", coalesce(chunk_start, "begun").alias("start")
        )
        grouped_lines = lines.join(line_to_chunk, [*file_keys, "place"]).groupBy(
            *file_keys, "start"
        )
        return materialize(
            grouped_lines.agg(array_join(sorted_lines, line_sep).alias("value"))
        )


def _extract_records(chunks: DataFrame) -> DataFrame:
    """Extract each chunk's records into `texts`, with a `count` and a `reordered` header flag."""
    expected_names = lit(EXPERT_RAW.names)
    max_header_bytes = sum(len(f'"{name}",') for name in EXPERT_RAW.names)

    def parse_header(text: Column) -> Column:
        is_header_candidate = (octet_length(text) <= max_header_bytes) & text.rlike(
            r'\A[\w",]++\z'
        )
        return when(is_header_candidate, split(lower(replace(text, lit('"'))), ","))

    matches = regexp_extract_all("value", lit(NEXT_RECORD_PATTERN))
    record_texts = F.filter(
        matches,
        lambda text: (text != "") & ~parse_header(text).eqNullSafe(expected_names),
    )
    has_reordered_header = exists(
        "texts",
        lambda text: sort_array(parse_header(text)) == sort_array(expected_names),
    )
    chunk_records = chunks.select("file_name", "start", record_texts.alias("texts"))
    return chunk_records.withColumns(
        {"count": size("texts"), "reordered": has_reordered_header}
    )


def _assign_record_numbers(chunk_records: DataFrame) -> DataFrame:
    chunk_keys = ["file_name", "start"]
    counts = chunk_records.select(*chunk_keys, "count")
    offsets = with_running_aggregate(
        counts, F.sum, [], chunk_keys, before=col("count")
    ).drop("count")
    rejected_files = chunk_records.filter("reordered").select(
        "file_name", lit(REORDERED_HEADER_REASON).alias(REASON)
    )
    with temporary(
        lookup_join(offsets, rejected_files.distinct(), "file_name")
    ) as chunk_metadata:
        records = lookup_join(
            chunk_records, chunk_metadata, chunk_keys, "inner"
        ).select("*", posexplode("texts").alias("at", "csv_text"))
        record_no = (zeroifnull("before") + col("at") + 1).alias("record_no")
        return materialize(records.select(record_no, "file_name", "csv_text", REASON))
