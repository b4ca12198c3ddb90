"""Uniform random shuffle into exact-size shards using only native functions (Gustedt, 2008).

1. Permute each input partition locally.
2. Sample a communication matrix giving the number of rows each partition sends to each shard. It
   follows the hypergeometric distribution induced by a uniform permutation of all rows.
3. Exchange the rows and permute each shard again.

The matrix is also sampled in Spark, and each shard is sorted by multiple tasks, so neither the
partition count nor the shard size is limited by a single machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cohortmart.llm.rows import evaluate_once, pack_row, unpack_row, with_fields
from cohortmart.operators.sizing import shuffle_partitions
from cohortmart.sources.scratch import materialize, release

# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
RANK_BITS = 33
# By Hoeffding's bound, n draws deviate from their mean by this multiple of sqrt(n) with
# probability below 1e-21.
TAIL_WIDTH = 5
HALVINGS_PER_STAGE = 6
# The permuted partitions, the exchange and the shards each hold a full copy of the texts at once.
COMPRESSION = "zstd"


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding a zero-based `shard` and a contiguous zero-based `slot` in it.

    Shard sizes differ by at most one, with the larger shards first; with fewer rows than shards,
    the trailing shards are empty. Row values are never inspected, so nulls, long texts and
    duplicates are treated like any other row. Input columns named `shard` or `slot` are replaced.
    The result is deterministic for a given seed as long as the input has the same partitions in
    the same order.
    """
    return _assign_shards_and_slots(df, num_shards, seed)[0]


def shuffle_into_files(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the result of `shuffle_into_shards` in the `write_shards` layout and read it back.

    The tasks that permute the shards also write them, so the rows are exchanged only once.
    """
    sharded, permuted = _assign_shards_and_slots(df, num_shards, seed)
    try:
        _write_ranges(sharded, output_dir)
    finally:
        release(permuted)
    stored = df.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return with_fields(stored, struct("shard", "slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard, with file name order matching slot order."""
    _write_ranges(sharded.repartitionByRange("shard", "slot"), output_dir)


def _write_ranges(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame that is already range-partitioned by shard and slot."""
    ordered = df.sortWithinPartitions("shard", "slot")
    ordered.write.option("compression", COMPRESSION).partitionBy("shard").parquet(
        output_dir
    )


def _assign_shards_and_slots(
    df: DataFrame, num_shards: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sharded, range-partitioned rows and the scratch table that backs them."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted = materialize(
        _permute_within_partitions(df, seed), compression=COMPRESSION
    )
    sizes = materialize(permuted.groupBy("source").agg(F.count("*").alias("rows")))
    max_source, max_rows = sizes.agg(F.max("source"), F.max("rows")).first()
    matrix = build_communication_matrix(sizes, (max_source or 0) + 1, num_shards, seed)
    assigned = _assign_shards(
        permuted, matrix, stripe_rows=(max_rows or 0) // num_shards + 1
    )
    return (
        unpack_row(_permute_shards(assigned, num_shards, seed), "shard", "slot"),
        permuted,
    )


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Tag each row with its `source` partition and a random, contiguous `rank` within it."""
    keyed = pack_row(df, draw=xxhash64(lit(seed), monotonically_increasing_id()))
    rank = monotonically_increasing_id().bitwiseAND(2**RANK_BITS - 1)
    return keyed.sortWithinPartitions("draw").select(
        "row", spark_partition_id().alias("source"), rank.alias("rank")
    )


def build_communication_matrix(
    sizes: DataFrame, num_sources: int, num_shards: int, seed: int
) -> DataFrame:
    """Sample `quotas`, the number of rows sent to each shard, for each non-empty `source`.

    Starting from the exact shard sizes, the quotas are split between the two halves of the sources
    by a multivariate hypergeometric sample, recursively down to individual sources.

    Args:
        sizes: The number of `rows` in each `source`, with source IDs in [0, `num_sources`).
    """
    all_sources = sizes.agg(collect_list(struct("source", "rows")).alias("members"))
    shard_sizes_sql = f"transform(sequence({num_shards - 1:d}, 0), spare -> (total + spare) div {num_shards:d})"
    groups = all_sources.withColumn("total", _array_sum(col("members.rows"))).select(
        lit(0).alias("source"), "members", expr(shard_sizes_sql).alias("quotas")
    )
    for depth, level in enumerate(
        reversed(range((num_sources - 1).bit_length())), start=1
    ):
        groups = groups.select(inline(_split_source_group(2**level, seed)))
        if depth % HALVINGS_PER_STAGE == 0 and level:
            groups = groups.repartition(shuffle_partitions(sizes), "source")
    return groups.select("source", "quotas")


def _split_source_group(width: int, seed: int) -> Column:
    """Split a group of sources into its non-empty halves and divide the quotas between them."""
    midpoint = col("source") + width
    quotas = col("quotas")
    lower = F.filter("members", lambda member: member["source"] < midpoint)
    upper = F.filter("members", lambda member: member["source"] >= midpoint)

    def make_group(source: Column, members: Column, group_quotas: Column) -> Column:
        return struct(
            source.alias("source"),
            members.alias("members"),
            group_quotas.alias("quotas"),
        )

    def build_halves(lower_quotas: Column) -> Column:
        upper_quotas = zip_with(
            quotas, lower_quotas, lambda quota, allocated: quota - allocated
        )
        halves = array(
            make_group(col("source"), lower, lower_quotas),
            make_group(midpoint, upper, upper_quotas),
        )
        return F.filter(halves, lambda half: size(half["members"]) > 0)

    key = xxhash64(lit(seed), lit("matrix"), midpoint)
    return evaluate_once(
        _multivariate_hypergeometric(quotas, _array_sum(lower["rows"]), key),
        build_halves,
    )


def _multivariate_hypergeometric(
    category_sizes: Column, draws: Column, key: Column
) -> Column:
    """Sample the count drawn from each category without replacement, one category at a time."""

    def make_state(
        counts: Column, population: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            counts.alias("taken"),
            population.alias("balls"),
            remaining_draws.alias("wanted"),
        )

    def sample_category(acc: Column, category_size: Column) -> Column:
        counts = acc["taken"]
        num_other = acc["balls"] - category_size
        remaining_draws = acc["wanted"]
        count = hypergeometric(
            category_size, num_other, remaining_draws, xxhash64(key, size(counts))
        )
        return evaluate_once(
            count,
            lambda n: make_state(
                concat(counts, array(n)), num_other, remaining_draws - n
            ),
        )

    initial = make_state(
        array().cast("array<bigint>"), _array_sum(category_sizes), draws
    )
    return aggregate(category_sizes, initial, sample_category)["taken"]


def hypergeometric(
    num_good: Column, num_bad: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in draws without replacement, seeded by a random `key`.

    Uses the Gumbel-max trick: a single pass over the possible counts accumulates log weights from
    consecutive probability ratios and selects the highest weight after adding Gumbel noise.
    """
    mean = zeroifnull(try_divide(num_good.cast("double") * draws, num_good + num_bad))
    margin = TAIL_WIDTH * sqrt(least(num_good, draws))
    low = greatest(lit(0), draws - num_bad, floor(mean - margin))
    high = least(num_good, draws, ceil(mean + margin))

    def make_state(weight: Column, score: Column, count: Column) -> Column:
        return struct(
            weight.alias("weight"), score.alias("score"), count.alias("count")
        )

    def update_best(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2**52
        score = acc["weight"] - log(-log(uniform))
        ratio = (
            (num_good - count)
            / (count + 1)
            * (draws - count)
            / (num_bad - draws + count + 1)
        )
        best_count = when(score > acc["score"], count).otherwise(acc["count"])
        return make_state(
            acc["weight"] + log(ratio), greatest(score, acc["score"]), best_count
        )

    initial = make_state(lit(0.0), lit(float("-inf")), low)
    return aggregate(sequence(low, high), initial, update_best)["count"]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _assign_shards(
    permuted: DataFrame, matrix: DataFrame, stripe_rows: int
) -> DataFrame:
    """Add a `shard` column by mapping each source's consecutive rank ranges to successive shards.

    Ranges are bucketed into rank stripes, so an equi-join matches each row to about two ranges,
    and the range table has at most twice as many rows as the matrix has cells.
    """
    cells = matrix.select("source", posexplode("quotas").alias("shard", "rows")).filter(
        "rows > 0"
    )
    end = F.sum("rows").over(Window.partitionBy("source").orderBy("shard"))
    ranges = cells.withColumns({"low": end - col("rows"), "high": end - 1})
    stripes = expr(f"sequence(low div {stripe_rows:d}, high div {stripe_rows:d})")
    range_lookup = materialize(ranges.withColumn("stripe", explode(stripes)))
    striped = permuted.withColumn("stripe", expr(f"rank div {stripe_rows:d}"))
    joined = striped.join(range_lookup, ["source", "stripe"]).filter(
        "rank BETWEEN low AND high"
    )
    return joined.select(*permuted.columns, "shard")


def _permute_shards(assigned: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add a `slot` column by randomly bucketing each shard's rows and permuting every bucket.

    Each task handles consecutive buckets (`piece`). The bucket count depends only on the number of
    tasks and shards, not on the row count.
    """
    num_tasks = shuffle_partitions(assigned)
    num_buckets = 8 * num_tasks // num_shards + 1
    random_key = xxhash64(lit(seed), lit("slot"), "source", "rank")
    bucketed = assigned.withColumns(
        {"draw": random_key, "piece": pmod(random_key, lit(num_buckets))}
    )
    counts = bucketed.groupBy("shard", "piece").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - col(
        "count"
    )
    bucket_offsets = materialize(counts.select("shard", "piece", offset.alias("start")))
    task_id = expr(
        f"int((bigint(shard) * {num_buckets:d} + piece) * {num_tasks:d} div {num_shards * num_buckets:d})"
    )
    routed = bucketed.join(broadcast(bucket_offsets), ["shard", "piece"]).withColumn(
        "task", task_id
    )
    bucket_window = Window.partitionBy("task", "shard", "piece").orderBy(
        "draw", "source", "rank"
    )
    ranked = routed.repartitionById(num_tasks, "task").withColumn(
        "place", row_number().over(bucket_window)
    )
    return ranked.withColumn("slot", col("start") + col("place") - 1)
