"""Connected components and shortest paths, implemented as iterative joins.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs at
most one iteration. High-degree nodes are handled by partial aggregation and `lookup_join`.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cohortmart.operators.joins import HotKeySample, lookup_join
from cohortmart.operators.sets import union_all
from cohortmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_if_needed,
    temporary,
)

# Number of completed breadth-first search levels to compact into one table.
LEVELS_PER_TABLE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by a representative node.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each node merges into the node
    with the lowest hash among itself and its neighbours, shrinking the graph by a constant factor.
    A path of n nodes takes O(log n) iterations, and fully contracted components drop out.

    Args:
        edges: Two node columns. Direction, duplicates, self-loops and nulls are ignored.
    """

    def materialize_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        distinct_edges = (
            pairs.filter(col("a") != col("b")).select(*endpoints).distinct()
        )
        return materialize_with_metrics(distinct_edges, F.count("*"))

    edges, edge_count = materialize_edges(edges.toDF("a", "b"))
    mappings = []
    while edge_count:
        seed = lit(len(mappings))
        hashed = [
            struct(xxhash64(end, seed), col(end).alias("id")) for end in ("a", "b")
        ]
        incident_edges = edges.withColumn("node", explode(array("a", "b"))).groupBy(
            "node"
        )
        mapping = materialize(
            incident_edges.agg(F.min(least(*hashed))["id"].alias("component"))
        )
        mappings.append(mapping)
        relabelled = lookup_join(edges, mapping.toDF("a", "new_a"), "a", "inner")
        relabelled = lookup_join(
            relabelled, mapping.toDF("b", "new_b"), "b", "inner", sample_from=edges
        )
        contracted, edge_count = materialize_edges(
            relabelled.select("new_a", "new_b").toDF("a", "b")
        )
        release(edges)
        edges = contracted

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), "component"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating nodes that share a group as neighbours.

    The search alternates between nodes and groups, so large groups are never expanded into pairs.
    Memberships are materialized once and each step writes only newly reached nodes, so unreachable
    nodes are never rewritten. A level's neighbours can only be in the previous, same or next
    level, so earlier levels are not read.

    Args:
        memberships: Two non-null columns: node and group.
        sources: One column of distinct nodes.

    Returns:
        Each reachable `node` with its minimum `hops` and the smallest `source` at that distance.
    """
    min_source = F.min("source").alias("source")
    initial_frontier = sources.toDF("node").withColumns(
        {"source": col("node"), "hops": lit(0)}
    )
    levels = [materialize(initial_frontier)]
    compacted = []

    def compact_levels(completed_levels: list[DataFrame]) -> None:
        compacted.append(materialize(union_all(completed_levels).hint("rebalance")))
        release(*completed_levels)

    with temporary(memberships.toDF("node", "group").distinct()) as edges:
        node_sample = HotKeySample(edges, "node")
        group_sample = HotKeySample(edges, "group")
        for hops in count(1):
            frontier_edges = lookup_join(
                edges, levels[-1], "node", "inner", node_sample
            )
            groups = materialize_if_needed(
                frontier_edges.groupBy("group").agg(min_source)
            )
            neighbours = lookup_join(edges, groups, "group", "inner", group_sample)
            unvisited = (
                neighbours.groupBy("node")
                .agg(min_source)
                .join(union_all(levels[-2:]), "node", "anti")
            )
            frontier, frontier_size = materialize_with_metrics(
                unvisited.withColumn("hops", lit(hops)), F.count("*")
            )
            release(groups)
            levels.append(frontier)
            if not frontier_size:
                compact_levels(levels)
                return union_all(compacted)
            if len(levels) == LEVELS_PER_TABLE + 2:
                compact_levels(levels[:-2])
                del levels[:-2]
