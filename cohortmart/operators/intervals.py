"""Compute exact interval overlap summaries without enumerating the overlapping pairs.

A self-join is quadratic in the number of concurrent intervals. This approach is O(n log n)
regardless of overlap, and never sorts or collects a whole group in one task:

1. Index each group's distinct start points (coordinate compression). Each interval becomes the
   range [lo, hi) of starts it covers, and two intervals overlap if and only if their ranges do.
   Intervals with no overlap, usually the vast majority, are dropped here.
2. Split each item's ranges into disjoint segments, recording where the previous segment ended.
3. A segment overlaps a query range if it covers the range's first position or starts at a later
   position within the range. Both cases are point-in-span tests. As in a segment tree, a span is
   decomposed into aligned blocks with power-of-two sizes. A point belongs to one block of each
   size, so a point and a span containing it match in exactly one block.
4. Aggregate segments per block, then combine the aggregates of each range's few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cohortmart.operators.joins import lookup_join
from cohortmart.operators.running import with_running_aggregate
from cohortmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)

BLOCK_KEY = ["group", "covering", "level", "block"]
RANGE_KEY = ["group", "lo", "hi"]


def summarize_overlaps(
    df: DataFrame, group_col: str, item_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the distinct intervals that overlap another item's interval in the same group.

    Intervals are half-open, [start, end). Empty intervals and those containing a null are ignored.
    An item may have several intervals. `others` is the number of distinct other items an interval
    overlaps, and `least_other` is the smallest of those items.
    """
    intervals = df.select(group_col, item_col, start_col, end_col).toDF(
        "group", "item", "start", "end"
    )
    intervals = materialize_if_needed(
        intervals.dropna().filter(col("start") < col("end")).distinct()
    )
    overlapping, max_width = materialize_with_metrics(
        _find_overlapping_ranges(intervals), F.max(expr("hi - lo"))
    )
    num_levels = (max_width or 1).bit_length()

    segment_blocks = _explode_blocks(
        materialize(_to_disjoint_ranges(overlapping)), num_levels, asking=False
    )
    range_blocks = _explode_blocks(
        overlapping.select(RANGE_KEY).distinct(), num_levels, asking=True
    )
    summaries = _items_per_range(range_blocks, segment_blocks).filter(col("items") > 1)
    return lookup_join(overlapping, summaries, RANGE_KEY, "inner").select(
        col("item").alias(item_col),
        col("group").alias(group_col),
        col("start").alias(start_col),
        col("end").alias(end_col),
        (col("items") - 1).alias("others"),
        array_min(array_remove("least", col("item"))).alias("least_other"),
    )


def _find_overlapping_ranges(intervals: DataFrame) -> DataFrame:
    """Return overlapping intervals with the number of distinct starts before each endpoint."""
    is_start = (col("side") == "start").cast("int")
    endpoints = (
        intervals.unpivot("group", ["start", "end"], "side", "moment")
        .groupBy("group", "moment")
        .agg(F.max(is_start).alias("is_start"), F.sum(2 * is_start - 1).alias("opened"))
    )
    running_counts = with_running_aggregate(
        endpoints,
        F.sum,
        ["group"],
        ["moment"],
        starts=col("is_start"),
        open=col("opened"),
    )
    open_count = (zeroifnull("open") + col("opened")).alias("open")
    position = zeroifnull("starts").alias("position")
    indexed_endpoints = materialize_if_needed(
        running_counts.select("group", "moment", position, open_count)
    )
    starts = indexed_endpoints.toDF("group", "start", "lo", "open")
    ends = indexed_endpoints.drop("open").toDF("group", "end", "hi")
    with_lower_bound = lookup_join(intervals, starts, ["group", "start"], "inner")
    ranges = lookup_join(
        with_lower_bound, ends, ["group", "end"], "inner", sample_from=intervals
    )
    return ranges.filter((col("open") > 1) | (col("hi") - col("lo") > 1)).drop("open")


def _to_disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Trim from each range the part covered by the item's earlier ranges, up to `previous_hi`."""
    longest_ranges = ranges.groupBy("group", "item", "lo").agg(F.max("hi").alias("hi"))
    with_previous_hi = with_running_aggregate(
        longest_ranges, F.max, ["group", "item"], ["lo"], previous_hi=col("hi")
    )
    segments = with_previous_hi.withColumn("lo", greatest("lo", "previous_hi"))
    return segments.filter(col("lo") < col("hi"))


def _span_blocks(lo: Column, hi: Column, level: int) -> list[Column]:
    """Return the blocks of size 2**level in the coarsest tiling of [lo, hi), null-padded to two."""
    left = shiftright(lo + (2**level - 1), level)
    right = shiftright(hi, level)
    return [
        when((left < right) & (left % 2 == 1), left),
        when((left < right) & (right % 2 == 1), right - 1),
    ]


def _explode_blocks(df: DataFrame, num_levels: int, asking: bool) -> DataFrame:
    """Explode each segment, or each query range if `asking`, into one row per candidate block.

    In `covering` blocks, the segment is the span and the range's first position is the point.
    In the others, the rest of the range is the span and the segment's first position is the point.
    """
    lo, hi = col("lo"), col("hi")
    blocks = []
    for level in range(num_levels):
        span_blocks = _span_blocks(lo + 1 if asking else lo, hi, level)
        tagged_blocks = [(not asking, block) for block in span_blocks] + [
            (asking, shiftright(lo, level))
        ]
        blocks += [
            struct(
                lit(is_covering).alias("covering"),
                lit(level).alias("level"),
                block.alias("block"),
            )
            for is_covering, block in tagged_blocks
        ]
    return df.select("*", inline(array(*blocks))).filter(isnotnull("block"))


def _items_per_range(range_blocks: DataFrame, segment_blocks: DataFrame) -> DataFrame:
    """Count the distinct `items` overlapping each range and list the two smallest in `least`."""
    counts = segment_blocks.groupBy(BLOCK_KEY).agg(count("*").alias("items"))
    smallest_items = (
        segment_blocks.select(*BLOCK_KEY, "item")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("item"))
        )
        .filter(col("place") <= 2)
        .groupBy(BLOCK_KEY)
        .agg(collect_list("item").alias("least"))
    )
    matched = lookup_join(
        range_blocks,
        materialize(counts.join(smallest_items, BLOCK_KEY)),
        BLOCK_KEY,
        "inner",
    )
    corrected = matched.unionByName(
        _duplicate_corrections(range_blocks, segment_blocks), allowMissingColumns=True
    )
    candidates = array_distinct(flatten(collect_list("least")))
    return corrected.groupBy(RANGE_KEY).agg(
        F.sum("items").alias("items"),
        F.slice(sort_array(candidates), 1, 2).alias("least"),
    )


def _duplicate_corrections(
    range_blocks: DataFrame, segment_blocks: DataFrame
) -> DataFrame:
    """Return negative counts per range and block that cancel out double-counted items.

    A segment is a duplicate if it starts inside the range and its item's previous segment ended
    after the range's `lo`.
    """
    repeat_counts = (
        segment_blocks.filter(~col("covering") & isnotnull("previous_hi"))
        .groupBy(*BLOCK_KEY, col("previous_hi").alias("lo"))
        .count()
    )
    affected_ranges = lookup_join(
        range_blocks, repeat_counts.select(BLOCK_KEY).distinct(), BLOCK_KEY, "left_semi"
    )
    combined = affected_ranges.unionByName(repeat_counts, allowMissingColumns=True)
    ranges_first_order = [desc("lo"), asc_nulls_last("hi")]
    running_counts = with_running_aggregate(
        combined, F.sum, BLOCK_KEY, ranges_first_order, items=-col("count")
    )
    return running_counts.filter(isnotnull("hi")).drop("count")
