import random

import pytest

from indexloom.operators.graph import (
    DirectedGraph,
    connected_components,
    find_ancestors,
)
from tests.helpers import sort_rows, collect_sorted, table

pytestmark = pytest.mark.usefixtures("either_plan")


def compute_bfs_distances(edges: list[tuple], start: int) -> dict[int, int]:
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_ancestor_chains_stop_at_null_unknown_and_visited_parents(spark):
    parents = {node: node + 1 for node in range(70)} | {
        70: None,
        80: 80,
        81: 82,
        82: 83,
        83: 82,
        90: 999,
    }
    expected = []
    for node in parents:
        ancestors = [node]
        while (
            parents[ancestors[-1]] in parents
            and parents[ancestors[-1]] not in ancestors
        ):
            ancestors.append(parents[ancestors[-1]])
        expected += [
            (node, ancestor, depth) for depth, ancestor in enumerate(ancestors)
        ]
    nodes = table(spark, "node bigint, parent bigint", parents.items())
    assert collect_sorted(
        find_ancestors(nodes), "node", "ancestor", "depth"
    ) == sort_rows(expected)
    subset_ancestors = find_ancestors(nodes, table(spark, "node bigint", zip([50, 81])))
    assert collect_sorted(subset_ancestors, "node", "ancestor", "depth") == sort_rows(
        row for row in expected if row[0] in (50, 81)
    )


def assert_paths_match_bfs(spark, edges: list[tuple]) -> None:
    graph = DirectedGraph(table(spark, "source bigint, target bigint", edges))
    expected = [
        (source, *reached)
        for source in dict(edges)
        for reached in compute_bfs_distances(edges, source).items()
    ]
    assert collect_sorted(graph.paths_from(graph.edges.select("source"))) == sort_rows(
        expected
    )


def test_detects_cycles_from_any_entry_node(spark):
    rng = random.Random(7)
    edges = [(-1, 0), (-1, 20), (3, 3)] + [
        (node, node + rng.randint(-2, 6)) for node in [*range(30)] * 2
    ]
    distances = compute_bfs_distances(edges, -1) | {-1: 0}
    graph = DirectedGraph(table(spark, "source bigint, target bigint", edges))
    cycle_nodes = [
        (node,) for node in distances if node in compute_bfs_distances(edges, node)
    ]
    reachable = table(
        spark,
        "start bigint, node bigint, distance int",
        [(-1, *path) for path in distances.items()],
    )
    assert collect_sorted(graph.loops_among(reachable)) == sort_rows(cycle_nodes)
    assert 3 < len(cycle_nodes) < len(distances) - 3


def test_long_cycle_computes_two_paths_per_node_instead_of_all_pairs(
    spark, monkeypatch
):
    original_paths_from = DirectedGraph.paths_from
    path_counts = []

    def spy_paths_from(graph, starts):
        paths = original_paths_from(graph, starts)
        path_counts.append(paths.count())
        return paths

    monkeypatch.setattr(DirectedGraph, "paths_from", spy_paths_from)
    cycle = range(12)
    graph = DirectedGraph(
        table(
            spark,
            "source bigint, target bigint",
            [(cycle[node - 1], node) for node in cycle],
        )
    )
    reachable = table(
        spark,
        "start bigint, node bigint, distance int",
        [(0, node, node) for node in cycle],
    )
    assert collect_sorted(graph.loops_among(reachable)) == sort_rows(zip(cycle))
    assert sum(path_counts) == 2 * len(cycle)


def test_shortest_paths_along_chains_and_cycles(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(100, 140)] + [(140, 107), (5, 5)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(45)]
    assert_paths_match_bfs(spark, edges)


def test_shortest_paths_through_high_degree_hub(spark):
    hub_edges = [(spoke, 0) for spoke in range(1, 41)] + [
        (0, spoke) for spoke in range(41, 81)
    ]
    assert_paths_match_bfs(
        spark, hub_edges + [(node, node + 1) for node in range(80, 90)]
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(399, spoke) for spoke in range(300, 400)],
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)]
    undirected_edges, roots = edges + [(b, a) for a, b in edges], {}
    for node in sorted(dict(undirected_edges)):
        if node not in roots:
            roots |= dict.fromkeys(compute_bfs_distances(undirected_edges, node), node)
    actual = connected_components(table(spark, "a bigint, b bigint", edges))
    assert collect_sorted(actual) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )
