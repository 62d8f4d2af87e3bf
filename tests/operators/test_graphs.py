"""Tests that compare the graph operators with a pure-Python breadth-first search."""

import random
from collections import defaultdict
from functools import cache

import pytest

from flowline.operators import graphs
from tests.support import assert_rows_equal, create_df


def generate_cyclic_graph():
    """Generate a directed graph with a long path, a long cycle, linked cycles, a hub and a random subgraph."""
    rng = random.Random(11)
    edges = {(n, n + 1) for n in range(25)}
    edges |= {(30 + n, 30 + (n + 1) % 14) for n in range(14)}
    edges |= {(50, 51), (51, 50), (51, 52), (52, 53), (53, 54), (54, 53), (54, 55)}
    edges |= {(60, n) for n in range(0, 20, 3)}
    edges |= {tuple(rng.sample(range(70, 95), 2)) for _ in range(34)}
    return [str(n) for n in range(100)], [(str(a), str(b)) for a, b in sorted(edges)]


NODES, EDGES = generate_cyclic_graph()


def compute_shortest_distances(edges):
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
    distances = {}
    for start in NODES:
        distances[start], queue = {start: 0}, [start]
        for node in queue:
            for target in neighbours[node]:
                if target not in distances[start]:
                    distances[start][target] = distances[start][node] + 1
                    queue.append(target)
    return distances


SHORTEST_DISTANCES = compute_shortest_distances(EDGES)
STRONGLY_CONNECTED_COMPONENTS = {
    a: [b for b in SHORTEST_DISTANCES[a] if a in SHORTEST_DISTANCES[b]] for a in NODES
}


@pytest.fixture(scope="module")
def nodes(spark):
    return create_df(spark, "node string", zip(NODES))


@pytest.fixture(scope="module")
def edges(spark):
    return create_df(spark, "source string, target string", EDGES)


def test_shortest_paths(edges):
    expected = [
        (a, b, hops) for a in NODES for b, hops in SHORTEST_DISTANCES[a].items() if hops
    ]
    assert_rows_equal(graphs.shortest_paths(edges), expected)


def test_connected_components(nodes, edges):
    reachable = compute_shortest_distances(EDGES + [edge[::-1] for edge in EDGES])
    expected = [(node, min(reachable[node]), len(reachable[node])) for node in NODES]
    assert_rows_equal(graphs.connected_components(nodes, edges), expected)


def test_strongly_connected_components(edges):
    expected = [
        (node, min(scc), len(scc))
        for node, scc in STRONGLY_CONNECTED_COMPONENTS.items()
        if len(scc) > 1
    ]
    assert_rows_equal(graphs.strong_components(edges), expected)


def test_topological_levels(nodes, edges):
    reachable_from_cycle = {
        target
        for node in NODES
        if len(STRONGLY_CONNECTED_COMPONENTS[node]) > 1
        for target in SHORTEST_DISTANCES[node]
    }

    @cache
    def compute_level(node):
        return max(
            (compute_level(source) + 1 for source, target in EDGES if target == node),
            default=0,
        )

    expected = [
        (node, None if node in reachable_from_cycle else compute_level(node))
        for node in NODES
    ]
    assert_rows_equal(graphs.topological_levels(nodes, edges), expected)


def test_deep_graphs_converge_in_few_iterations(spark, monkeypatch):
    spread_calls = []
    original_spread = graphs._spread
    monkeypatch.setattr(
        graphs,
        "_spread",
        lambda *args: spread_calls.append(1) or original_spread(*args),
    )
    path_edges = [(n, n + 1) for n in range(300)]
    cycle_edges = [(1000 + n, 1000 + (n + 1) % 150) for n in range(150)]
    nodes = create_df(spark, "node int", zip([*range(301), *range(1000, 1150)]))

    edges = create_df(
        spark, "source int, target int", [*path_edges, (300, 1000), *cycle_edges]
    )
    expected_levels = [(n, n) for n in range(301)] + [(n, None) for n, _ in cycle_edges]
    assert_rows_equal(graphs.topological_levels(nodes, edges), expected_levels)
    components = graphs.strong_components(
        create_df(spark, "source int, target int", cycle_edges)
    )
    assert_rows_equal(components, [(n, 1000, 150) for n, _ in cycle_edges])
    assert len(spread_calls) < 25


def test_topological_levels_converge_when_squaring_budget_is_exceeded(
    nodes, edges, monkeypatch
):
    monkeypatch.setattr(graphs, "_SHALLOW_STEPS", 0)
    monkeypatch.setattr(graphs, "_SQUARING_BUDGET", -1)
    test_topological_levels(nodes, edges)
