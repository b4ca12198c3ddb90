"""PageRank on an undirected, weighted bipartite graph.

Only the right side's scores are iterated, two steps at a time. The two-step walk has eigenvalues
in [0, 1], which allows Chebyshev acceleration (Golub and Varga, 1961) and reduces the iteration
count to about a third. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from cohortmart.operators.joins import HotKeySample, lookup_join
from cohortmart.operators.sets import union_all
from cohortmart.sources.scratch import materialize, materialize_with_metrics, release

# Fraction of a node's score that is propagated to its neighbours.
DAMPING = 0.85


def bipartite_pagerank(edges: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Compute the PageRank of every node that has an edge.

    Args:
        edges: Three columns: left node, right node and a positive weight, one row per pair. Put
            the side with fewer nodes on the right.
        tolerance: The maximum relative error of any score.

    Returns:
        `side` ('left' or 'right'), `node`, `weight` (the sum of its edge weights) and `score`. The
        scores sum to 1.
    """
    edges = materialize(edges.toDF("left", "right", "edge"))
    graph_stats = count_distinct("left"), count_distinct("right"), F.sum("edge")
    left_count, right_count, total_weight = edges.agg(*graph_stats).first()
    base_score = (1 - DAMPING) / max(left_count + right_count, 1)
    # Each side's share of the total score is known in advance, and every iteration preserves it.
    right_share = base_score * (right_count + DAMPING * left_count) / (1 - DAMPING**2)
    initial_score = right_share * F.sum("edge") / (total_weight or 1)
    right = edges.groupBy("right").agg(
        F.sum("edge").alias("weight"),
        initial_score.alias("score"),
        initial_score.alias("previous"),
    )

    score = col("score")
    residual = col("stepped") - col("score")
    relaxed_score = score + residual * 2 / (2 - DAMPING**2)
    # The maximum ratio of residual to `floor` bounds the relative error of every score.
    error_bound = zeroifnull(F.max(F.abs(residual) / col("floor")))
    left_sample = HotKeySample(edges, "left")
    right_sample = HotKeySample(edges, "right")
    previous_right = right
    for momentum in _chebyshev_weights():
        propagated = _propagate_to_right(
            left_sample, _propagate_to_left(right_sample, right, base_score), base_score
        )
        right, error = materialize_with_metrics(
            right.join(propagated, "right"), error_bound
        )
        release(previous_right)
        previous_right = right
        if error <= tolerance:
            break
        next_score = momentum * relaxed_score + (1 - momentum) * col("previous")
        right = right.select(
            "right", "weight", next_score.alias("score"), score.alias("previous")
        )

    sides = {
        "left": _propagate_to_left(right_sample, right, base_score),
        "right": right,
    }
    return union_all(
        nodes.select(
            lit(side).alias("side"), col(side).alias("node"), "weight", "score"
        )
        for side, nodes in sides.items()
    )


def _chebyshev_weights() -> Iterator[float]:
    spectral_radius = DAMPING**2 / (2 - DAMPING**2)
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _aggregate_score(base_score: float, neighbour_score: Column | float) -> Column:
    """Build an aggregate expression that computes a node's score from its neighbours' scores."""
    return base_score + DAMPING * F.sum(neighbour_score * col("edge") / col("weight"))


def _propagate_to_left(
    edges: HotKeySample, right: DataFrame, base_score: float
) -> DataFrame:
    return (
        lookup_join(edges.rows, right, "right", "inner", sample_from=edges)
        .groupBy("left")
        .agg(
            F.sum("edge").alias("weight"),
            _aggregate_score(base_score, col("score")).alias("score"),
        )
    )


def _propagate_to_right(
    edges: HotKeySample, left: DataFrame, base_score: float
) -> DataFrame:
    """Compute each right node's next score and `floor`, its score if all right scores were 0."""
    return (
        lookup_join(edges.rows, left, "left", "inner", sample_from=edges)
        .groupBy("right")
        .agg(
            _aggregate_score(base_score, col("score")).alias("stepped"),
            _aggregate_score(base_score, base_score).alias("floor"),
        )
    )
