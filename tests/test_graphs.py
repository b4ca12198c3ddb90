"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from cohortmart.networks.queries import expert_network_rank
from cohortmart.operators import graphs, joins
from cohortmart.operators.graphs import connected_components, nearest_sources
from cohortmart.operators.pagerank import bipartite_pagerank
from cohortmart.plain_sql import load_sql
from cohortmart.sources import files, scratch
from tests.messy_tables import generate_messy_tables
from tests.support import (
    multiset,
    make_df,
    collect_rows,
    run_sql,
    watching,
    write_tables,
)


def test_connected_components_on_chain_star_and_degenerate_edges(spark, either_plan):
    chain = random.Random(1).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2000), (2000, 2001), (3000, 3000), (4000, None)]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].append(node)
    expected = [list(range(400)), list(range(1000, 1200)), [2000, 2001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def reference_bfs(memberships, sources):
    visited, hops = {source: (0, source) for source in sources}, 0
    while True:
        frontier = defaultdict(list)
        for node, group in memberships:
            for neighbour, neighbour_group in memberships:
                if (
                    group == neighbour_group
                    and node in visited
                    and neighbour not in visited
                ):
                    frontier[neighbour].append(visited[node][1])
        if not frontier:
            return [(node, *result) for node, result in visited.items()]
        hops += 1
        visited |= {
            node: (hops, min(source_ids)) for node, source_ids in frontier.items()
        }


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark, either_plan):
    rng = random.Random(2)
    memberships = [(rng.randrange(150), rng.randrange(90)) for _ in range(220)]
    memberships += [(200 + n + offset, 200 + n) for n in range(14) for offset in (0, 1)]
    memberships += [(node, 999) for node in range(207, 330) if not 207 < node < 215]
    sources = [3, 50, 77, 120, 200, 214, 5000]
    result = nearest_sources(
        make_df(spark, "member int, team int", memberships),
        make_df(spark, "member int", zip(sources)),
    )
    assert collect_rows(result, "node", "hops", "source") == multiset(
        reference_bfs(memberships, sources)
    )


def test_nearest_sources_does_not_rewrite_unreachable_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LEVELS_PER_TABLE", 5)
    chain = [(n + offset, n) for n in range(12) for offset in (0, 1)]
    unreachable = [(n + offset, n) for n in range(1000, 6000) for offset in (0, 1)]
    memberships_df = make_df(spark, "member int, team int", chain + unreachable)
    written_counts = []
    initial_dir_count = len(files.list_names(spark, scratch.get_checkpoint_dir(spark)))
    with watching(lambda df: written_counts.append(df.count())):
        result = nearest_sources(memberships_df, make_df(spark, "member int", [(0,)]))
    assert collect_rows(result, "node", "hops") == multiset((n, n) for n in range(13))
    assert sum(written_counts) - len(chain + unreachable) < 100
    assert (
        len(files.list_names(spark, scratch.get_checkpoint_dir(spark)))
        - initial_dir_count
        == 3
    )


def assert_solves_pagerank(result, edges, side_labels):
    weights = Counter()
    for left, right, weight in edges:
        weights.update(
            {(side_labels[0], left): weight, (side_labels[1], right): weight}
        )
    index = {node: position for position, node in enumerate(weights)}
    size = len(index)
    transition_matrix = np.zeros((size, size))
    for left, right, weight in edges:
        a = (side_labels[0], left)
        b = (side_labels[1], right)
        transition_matrix[index[a], index[b]] = weight / weights[b]
        transition_matrix[index[b], index[a]] = weight / weights[a]
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )

    rows = result.collect()
    assert multiset(row[:3] for row in rows) == multiset(
        (*node, weight) for node, weight in weights.items()
    )
    assert {row[:2]: row[3] for row in rows} == pytest.approx(
        dict(zip(index, expected)), rel=1e-3
    )
    assert sum(row[3] for row in rows) == pytest.approx(1, abs=1e-9)


def test_pagerank_on_slowly_mixing_disconnected_graph(spark, either_plan):
    chain = [(n + offset, n, 1 + n % 3) for n in range(40) for offset in (0, 1)]
    edges = (
        chain
        + [(n, 100, 1) for n in range(100, 200)]
        + [(300, 300, 5000), (400, 400, 1)]
    )
    with patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        result = bipartite_pagerank(
            make_df(spark, "a int, b int, weight bigint", edges)
        )
    assert hot_keys_spy.call_count <= 2
    assert_solves_pagerank(result, edges, ("left", "right"))


def test_pagerank_on_empty_graph(spark):
    assert bipartite_pagerank(
        make_df(spark, "a int, b int, weight bigint", [])
    ).isEmpty()


@pytest.mark.parametrize("messy", [False, True])
def test_expert_network_rank(spark, data_root, tmp_path, messy):
    data_dir = (
        write_tables(tmp_path, generate_messy_tables(seed=2))
        if messy
        else str(data_root / "sf0.01")
    )
    _, edges = run_sql(data_dir, load_sql("expert_network_edges"))
    assert_solves_pagerank(
        expert_network_rank(spark, data_dir), edges, ("member", "expert")
    )
