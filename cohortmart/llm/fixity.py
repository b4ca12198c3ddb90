"""Fixity audit of replicated WARC files using Merkle trees (Merkle, 1987).

Each copy of a file is split into ordered byte ranges. A range's node hashes its bytes and the
records that start in it, and each parent node hashes its children, up to a single root. The audit
compares root digests across replicas and descends only into mismatched subtrees. Mismatches are
resolved by majority vote: the digest held by more than half of the replicas is assumed correct.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from cohortmart.llm.batches import flat_map
from cohortmart.llm.file_blocks import split_into_blocks, list_files, open_file
from cohortmart.llm.warc import HASH_BYTES, hash_range, read_records
from cohortmart.operators.sets import union_all
from cohortmart.sources import files
from cohortmart.sources.scratch import materialize

LEAF_SCHEMA = (
    "replica string, file string, scope string, offset bigint, length bigint, digest binary,"
    " record_id string, target_uri string"
)


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees, one per replica and file.

    Attributes:
        leaves: One row per record and per range, with the lowest-level `node` it belongs to.
        levels: Nodes by level, from the ranges up to the roots. Node n's parent is n // fanout.
    """

    replicas: list[str]
    leaves: DataFrame
    levels: list[DataFrame]
    fanout: int


def list_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """List the WARC files under each replica's directory, as input for `build_forest`."""

    def list_replica_files(replica: str, directory: str) -> DataFrame:
        file_system, path = files.resolve_hadoop_path(spark, directory)
        prefix = file_system.makeQualified(path).toString().rstrip("/") + "/"
        relative_path = substr("path", lit(len(prefix) + 1))
        warc_files = list_files(spark, directory, "*.warc{,.gz}")
        return warc_files.withColumns({"replica": lit(replica), "file": relative_path})

    # A placeholder row keeps a replica in the audit even if all of its files are missing.
    placeholders = spark.range(1).select(
        explode(lit(list(replica_dirs))).alias("replica")
    )
    return union_all(
        [*(list_replica_files(*item) for item in replica_dirs.items()), placeholders],
        fill_missing=True,
    )


def build_forest(
    replica_files: DataFrame,
    range_bytes: int = 2**16,
    fanout: int = 32,
    block_ranges: int = 256,
) -> MerkleForest:
    """Build a Merkle tree over the full contents of each file in each replica.

    A root digest depends only on its own file and these arguments.

    Args:
        replica_files: Rows of `replica`, `file` (the name shared across replicas), `path` and
            `length`. Other columns and duplicate rows are ignored. A row with a null or empty
            file only registers its replica.
        block_ranges: Number of ranges a task reads at a time, so large files span many tasks.
    """
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    block_bytes = range_bytes * block_ranges

    def hash_block(
        replica: str, name: str, length: int, path: str, block: int
    ) -> Iterator[tuple]:
        start = block * block_bytes
        end = min((block + 1) * block_bytes, length)
        with io.BufferedReader(open_file(path), HASH_BYTES) as file:
            for offset in range(start, end, range_bytes):
                size = min(range_bytes, end - offset)
                digest = hash_range(file, offset, size)
                yield replica, name, "range", offset, size, digest, None, None
            for record in read_records(
                file, start, end, length, gzipped=name.endswith(".gz")
            ):
                yield replica, name, "record", *record

    longest_copies = replica_files.groupBy("replica", "file").agg(
        F.max(struct("length", "path")).alias("copy")
    )
    unique_files = materialize(longest_copies.select("replica", "file", "copy.*"))
    replicas, max_length = unique_files.agg(
        collect_set("replica"), F.max("length")
    ).first()
    leaves = flat_map(
        split_into_blocks(unique_files.dropna(), block_bytes), hash_block, LEAF_SCHEMA
    )
    leaves = materialize(leaves.withColumn("node", expr(f"offset div {range_bytes:d}")))

    levels = [_build_parent_level(leaves, col("node"))]
    while range_bytes * fanout ** (len(levels) - 1) < (max_length or 0):
        levels.append(_build_parent_level(levels[-1], expr(f"node div {fanout:d}")))
    return MerkleForest(sorted(replicas), leaves, levels, fanout)


def _build_parent_level(children: DataFrame, parent_id: Column) -> DataFrame:
    """Hash child nodes into their parents.

    Completed roots propagate unchanged, so they do not depend on the height of other trees.
    """

    def serialize_child(child: Column) -> Column:
        return concat_ws(":", child["scope"], child["offset"], F.hex(child["digest"]))

    nodes = children.groupBy("replica", "file", parent_id.alias("node")).agg(
        F.min("offset").alias("offset"),
        F.sum(when(col("scope") != "record", col("length"))).alias("length"),
        sort_array(collect_list(struct("offset", "scope", "digest"))).alias("children"),
    )
    is_root = expr("node = 0 AND size(children) = 1 AND children[0].scope = 'node'")
    combined_digest = unhex(
        sha2(concat_ws(" ", transform("children", serialize_child)), 256)
    )
    digest = when(is_root, col("children")[0]["digest"]).otherwise(combined_digest)
    nodes = nodes.withColumns({"digest": digest, "scope": lit("node")})
    return materialize(nodes.drop("children"))


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Return a verdict for every file copy, and for each range and record that is not intact.

    Each row has a `scope` ('file', 'range' or 'record'), `offset`, `length`, `digest` and
    `expected_digest`. The `verdict` is 'intact', 'altered', 'missing', 'extra', or 'disputed' when
    no version has a majority, as when two replicas disagree. An unreadable record is reported as
    missing, with the metadata of the majority version. Offsets are part of a file's fixity, so an
    inserted or deleted byte causes mismatches from that offset onward. A single replica is always
    intact, and the result is empty if there are no files.
    """
    *lower_levels, roots = forest.levels
    mismatches = _find_mismatched_nodes(roots, forest)
    for nodes in reversed(lower_levels):
        nodes = nodes.withColumn("parent", expr(f"node div {forest.fanout:d}"))
        parents = mismatches.withColumnRenamed("node", "parent")
        mismatches = _find_mismatched_nodes(
            nodes.join(parents, ["file", "parent"], "left_semi"), forest
        )
    candidate_leaves = forest.leaves.join(mismatches, ["file", "node"], "left_semi")
    digests = union_all(
        [candidate_leaves, roots.withColumn("scope", lit("file"))], fill_missing=True
    )
    verdicts = _vote_on_digests(digests, forest.replicas).filter(
        "scope = 'file' OR verdict != 'intact'"
    )
    return _resolve_file_verdicts(materialize(verdicts))


def _resolve_file_verdicts(verdicts: DataFrame) -> DataFrame:
    """Resolve disputed file verdicts using the range and record verdicts.

    Copies corrupted at different offsets share no root digest, so the root vote cannot decide.
    """
    file_verdicts = verdicts.filter("scope = 'file'")
    leaf_verdicts = verdicts.filter("scope != 'file'")
    is_resolved = col("verdict") != "disputed"
    faults = leaf_verdicts.groupBy("replica", "file").agg(
        bool_or(is_resolved).alias("at_fault")
    )
    verdict = (
        when(is_resolved | ~col("at_fault"), col("verdict"))
        .when(isnull("at_fault"), "intact")
        .when(isnull("digest"), "missing")
        .otherwise("altered")
    )
    resolved = file_verdicts.join(faults, ["replica", "file"], "left").withColumn(
        "verdict", verdict
    )
    return resolved.drop("at_fault").unionByName(leaf_verdicts)


def _find_mismatched_nodes(nodes: DataFrame, forest: MerkleForest) -> DataFrame:
    """Return the nodes that are missing from a replica or whose digests differ across replicas."""
    is_mismatch = (count("*") < len(forest.replicas)) | (
        F.min("digest") != F.max("digest")
    )
    compared = nodes.groupBy("file", "node").agg(is_mismatch.alias("differs"))
    return materialize(compared.filter("differs").drop("differs"))


def _vote_on_digests(digests: DataFrame, replicas: list[str]) -> DataFrame:
    """Assign verdicts by majority vote per (file, scope, offset). Absence counts as a null vote."""
    key_cols = ["file", "scope", "offset"]
    version = struct("digest", "length", "record_id", "target_uri")
    versions = map_from_entries(collect_list(struct("replica", version)))
    votes = (
        digests.groupBy(key_cols)
        .agg(versions.alias("versions"))
        .withColumn("replica", explode(lit(replicas).cast("array<string>")))
        .withColumn("own", try_element_at("versions", "replica"))
        .withColumn("votes", count("*").over(Window.partitionBy(*key_cols, "own")))
    )
    has_majority = 2 * col("votes") > len(replicas)
    key_window = Window.partitionBy(key_cols)
    vote_results = votes.withColumns(
        {
            "settled": bool_or(has_majority).over(key_window),
            "expected": F.max(when(has_majority, col("own"))).over(key_window),
        }
    )
    verdict = (
        when(has_majority, "intact")
        .when(~col("settled"), "disputed")
        .when(isnull("own"), "missing")
        .when(isnull("expected"), "extra")
        .otherwise("altered")
    )
    metadata = coalesce("expected", "own")
    return vote_results.select(
        "replica",
        *key_cols,
        *[
            metadata[field].alias(field)
            for field in ("length", "record_id", "target_uri")
        ],
        lower(F.hex("own.digest")).alias("digest"),
        lower(F.hex("expected.digest")).alias("expected_digest"),
        verdict.alias("verdict"),
    )
