"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A corpus-wide suffix array would not fit in one task, so windows are partitioned into blocks such
that identical windows always land in the same block, and one suffix array is built per block.

1. A window's *anchor* is its minimizer (lowest-hash substring), so identical windows share an
   anchor. Consecutive windows with the same anchor form a *segment*, shorter than two windows.
2. Only hashes are shuffled to find duplicate anchors. Segments with a unique anchor cannot repeat.
3. Identical segments are deduplicated with a count and partitioned by *route*, initially their
   anchor. A skewed route with too many distinct segments, such as the boundary of a licence text,
   is split into finer routes.
4. Each block's suffix array identifies repeated windows by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from cohortmart.llm.batches import flat_map, list_array, map_rows, map_texts
from cohortmart.llm.hashing import GOLDEN_RATIO_64, MULTIPLIERS
from cohortmart.llm.rows import (
    digest,
    evaluate_once,
    pack_row,
    unpack_row,
    to_utf8_bytes,
)
from cohortmart.llm.suffix_array import (
    SYMBOL_BYTES,
    find_repeated_ranges,
    sliding_symbol_view,
)
from cohortmart.operators.joins import HotKeySample, lookup_join
from cohortmart.operators.sizing import shuffle_partitions
from cohortmart.sources.scratch import materialize, materialize_with_metrics, temporary

WINDOW_BATCH_SIZE = 2**15
BLOCK_SEGMENTS = 512
# Windows per segment after the first and second split of a skewed route.
FINER_SEGMENT_SIZES = (SYMBOL_BYTES, 1)
# One row represents `copies` consecutive identical segments covering `stretch` additional bytes.
SEGMENT_SCHEMA = "owner binary, start bigint, stretch bigint, copies bigint, route bigint, lead int, data binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    text_col: str = "text",
    route_segments: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    All occurrences are removed, within and across rows, including overlapping ones. Substrings are
    compared on the input's UTF-8 bytes and never span rows. Null or short texts are therefore
    unchanged, while duplicate texts of at least one window are emptied. IDs are not used. Every row
    is returned, and other columns pass through unless an output column of the same name replaces
    them.

    Args:
        route_segments: Maximum distinct segments per route before it is split. This bounds the
            suffix array size and does not affect the result.

    Returns:
        The input rows with `spans`, the sorted maximal removed byte ranges [start, end);
        `kept_bytes`, the remaining bytes (empty for null text); and `kept_text`, the same content
        without partial characters left at span boundaries (null for null text).
    """
    if window < 2 * SYMBOL_BYTES:
        raise ValueError(f"the window must have at least {2 * SYMBOL_BYTES} bytes")
    packed = pack_row(docs, owner=digest(to_utf8_bytes(text_col)))
    text = col("row")[text_col]
    texts = packed.select("owner", to_utf8_bytes(text).alias("data"))
    doc_anchors = materialize(
        texts.select("owner", _extract_anchors(col("data"), window).alias("anchors"))
    )

    candidates = texts.dropDuplicates(["owner"]).join(
        _find_shared_anchors(doc_anchors), "owner"
    )
    repeated_spans = _find_repeated_spans(
        _extract_segments(candidates, window),
        window,
        route_segments,
        FINER_SEGMENT_SIZES,
    )
    duplicate_docs = (
        doc_anchors.filter(F.size("anchors") > 0)
        .groupBy("owner")
        .count()
        .filter("count > 1")
    )
    removals = materialize(
        _merge_spans(repeated_spans).join(duplicate_docs, "owner", "full")
    )

    joined = lookup_join(
        packed, removals, "owner", sample_from=doc_anchors, spread_by=["owner"]
    )
    full_span = array(_span(lit(0), octet_length(text)))
    spans = when(isnotnull("count"), full_span).otherwise(coalesce("spans", array()))
    return unpack_row(
        joined.withColumn("spans", spans),
        "spans",
        coalesce(_remove_spans(text, as_text=False), to_utf8_bytes(text)).alias(
            "kept_bytes"
        ),
        coalesce(_remove_spans(text, as_text=True), text).alias("kept_text"),
    )


def _iter_anchor_runs(data: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor hashes, starts, ends and leads of a text's segments in bounded batches."""
    for offset in range(0, len(data) - window + 1, WINDOW_BATCH_SIZE):
        chunk = memoryview(data)[offset : offset + WINDOW_BATCH_SIZE + window - 1]
        hashes = (sliding_symbol_view(chunk) + GOLDEN_RATIO_64) * MULTIPLIERS[0]
        length = SYMBOL_BYTES
        while 6 * length <= window:
            hashes = (
                (hashes ^ hashes >> 29)[:-length] + hashes[length:]
            ) * MULTIPLIERS[1]
            length *= 2
        # Pack positions into the low bits so each minimum carries its index; ties go leftmost.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - length + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        bounds = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        starts = bounds[:-1]
        anchors = minima[bounds[:-1]].astype(np.uint32)
        leads = (anchors - starts) % SYMBOL_BYTES
        yield hashes[anchors].view(np.int64), offset + starts, offset + bounds[
            1:
        ] + window - 1, leads


def _extract_anchors(data: Column, window: int) -> Column:
    """Return a text's distinct anchors, flagging those that repeat within the text."""

    def anchors(texts: pa.Array) -> pa.Array:
        empty = np.empty(0, np.int64)
        anchor_counts = [
            np.unique_counts(
                np.concatenate(
                    [empty, *(run[0] for run in _iter_anchor_runs(t, window))]
                )
            )
            for t in texts.to_pylist()
        ]
        hashes, counts = (
            np.concatenate(parts) for parts in zip((empty, empty), *anchor_counts)
        )
        entries = pa.StructArray.from_arrays([hashes, counts > 1], ["anchor", "twice"])
        return list_array([len(distinct) for distinct, _ in anchor_counts], entries)

    return map_texts(data, anchors, "array<struct<anchor: bigint, twice: boolean>>")


def _find_shared_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Collect anchors repeated within or across texts, for each distinct text that has any."""
    exploded = doc_anchors.select("owner", inline("anchors"))
    owner_hash = xxhash64("owner")
    is_repeated = (F.min(owner_hash) != F.max(owner_hash)) | bool_or("twice")
    shared = (
        exploded.groupBy("anchor")
        .agg(is_repeated.alias("again"))
        .filter("again")
        .select("anchor")
    )
    with temporary(shared) as materialized:
        matches = lookup_join(
            exploded.drop("twice"), materialized, "anchor", "left_semi"
        )
        return materialize(
            matches.groupBy("owner").agg(collect_set("anchor").alias("shared"))
        )


def _extract_segments(candidates: DataFrame, window: int) -> DataFrame:
    """Extract segments with shared anchors, collapsing each periodic run into one row.

    Identical segments form a run only if no window was skipped between them.
    """

    def iter_shared_segments(data: bytes, shared: np.ndarray) -> Iterator[tuple]:
        windows_emitted = 0
        for run in _iter_anchor_runs(data, window):
            is_shared = (
                shared.take(np.searchsorted(shared, run[0]), mode="clip") == run[0]
            )
            for anchor, start, end, lead in zip(
                *[values[is_shared].tolist() for values in run]
            ):
                windows_skipped = start - windows_emitted
                yield start, (anchor, lead, data[start:end]), windows_skipped
                windows_emitted += end - start - window + 1

    def cut_segments(owner: bytes, data: bytes, shared: list[int]) -> Iterator[tuple]:
        for (segment, _), group in groupby(
            iter_shared_segments(data, np.sort(shared)), key=itemgetter(1, 2)
        ):
            starts = np.fromiter(map(itemgetter(0), group), np.int64)
            yield owner, int(starts[0]), int(starts[-1] - starts[0]), len(
                starts
            ), *segment

    return flat_map(
        candidates.select("owner", "data", "shared"), cut_segments, SEGMENT_SCHEMA
    )


def _find_repeated_spans(
    segments: DataFrame, window: int, route_segments: int, split_sizes: Sequence[int]
) -> DataFrame:
    """Return the `start` and `end` within its `owner` of each segment's repeated span, if any.

    All windows in a segment overlap, so its repeated bytes form a single range.
    """

    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy("route", "segment", "data", "lead").agg(
            F.sum("copies").alias("copies")
        )

    with temporary(segments.withColumn("segment", digest("data"))) as materialized:
        route_sizes = (
            materialized.select("route", "segment").distinct().groupBy("route").count()
        )
        hot_routes = route_sizes.filter(col("count") > route_segments).select("route")
        hot_routes, num_hot_routes = materialize_with_metrics(hot_routes, count("*"))
        if num_hot_routes and split_sizes:
            sample = HotKeySample(materialized, "route")
            regular, skewed = (
                sum_copies(
                    lookup_join(
                        materialized, hot_routes, "route", how, sample, ["segment"]
                    )
                )
                for how in ("left_anti", "left_semi")
            )
            subsegments = _split_segments(skewed, window, split_sizes[0])
            subspans = _find_repeated_spans(
                subsegments, window, route_segments, split_sizes[1:]
            )
            merged = subspans.groupBy("owner").agg(F.min("start"), F.max("end"))
            ranges = _search_blocks(regular, window).union(merged)
        else:
            ranges = _search_blocks(sum_copies(materialized), window)
        occurrences = materialized.select("segment", "owner", "start", "stretch")
        with temporary(ranges) as repeated:
            joined = lookup_join(occurrences, repeated, "segment", "inner")
            span_exprs = (
                "owner",
                "start + low AS start",
                "start + high + stretch AS end",
            )
            return materialize(joined.selectExpr(*span_exprs))


def _split_segments(segments: DataFrame, window: int, size: int) -> DataFrame:
    """Split segments into subsegments of up to `size` windows, routed by their common bytes.

    Splits align with symbol boundaries, so identical windows still share a route. Single windows
    are routed by all of their bytes, which leaves one distinct segment per route.
    """
    last_window = F.length("data") - window
    split_points = sequence(col("lead") % size, last_window + size - 1, lit(size))
    first = greatest(col("cut") - size + 1, lit(0))
    last = least("cut", last_window)
    return segments.withColumn("cut", explode(split_points)).select(
        col("segment").alias("owner"),
        first.cast("bigint").alias("start"),
        lit(0).alias("stretch"),
        "copies",
        xxhash64(substring("data", col("cut") + 1, window - size + 1)).alias("route"),
        pmod(col("lead") - first, lit(SYMBOL_BYTES)).alias("lead"),
        substring("data", first + 1, last - first + window).alias("data"),
    )


def _search_blocks(segments: DataFrame, window: int) -> DataFrame:
    """Batch whole routes into blocks and find each segment's repeated range with a suffix array."""

    def iter_blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        block = []
        for _, route_rows in groupby(rows, key=itemgetter(0)):
            block.extend(route_rows)
            if len(block) >= BLOCK_SEGMENTS:
                yield block
                block = []
        if block:
            yield block

    def search_suffix_arrays(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in iter_blocks(rows):
            _, segment_ids, data, leads, copies = zip(*block)
            low, high = find_repeated_ranges(data, leads, copies, window)
            yield from filter(
                itemgetter(2), zip(segment_ids, low.tolist(), high.tolist())
            )

    partitioned = segments.repartition(shuffle_partitions(segments), "route")
    output_schema = "segment binary, low bigint, high bigint"
    return map_rows(
        partitioned.sortWithinPartitions("route"), search_suffix_arrays, output_schema
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def _merge_spans(repeated_spans: DataFrame) -> DataFrame:
    """Merge each owner's overlapping or adjacent ranges into `spans`.

    Segments share no windows, so sorting by start also sorts by end.
    """

    def merge_intervals(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return zip_with(first_spans["start"], last_spans["end"], _span)

    sorted_spans = sort_array(collect_list(struct("start", "end")))
    grouped = repeated_spans.groupBy("owner").agg(sorted_spans.alias("parts"))
    return grouped.select(
        "owner", evaluate_once(col("parts"), merge_intervals).alias("spans")
    )


def _remove_spans(text: Column, as_text: bool) -> Column:
    """Remove `spans` from a text. Texts without spans return null and never leave the JVM."""

    def remove_ranges(data: bytes, spans: list[dict]) -> bytes | str:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(data),
        ]
        pieces = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return (
            "".join(p.decode(errors="ignore") for p in pieces)
            if as_text
            else b"".join(pieces)
        )

    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans)
        cleaned = (
            remove_ranges(t.as_py(), s.as_py()) if t.is_valid else None for t, s in rows
        )
        return pa.array(cleaned, pa.string() if as_text else pa.binary())

    affected = when(F.size("spans") > 0, text.cast("binary"))
    return arrow_udf(cut_spans, "string" if as_text else "binary")(affected, "spans")
