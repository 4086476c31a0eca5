"""Test iterative graph algorithms against reference implementations on cycles, hubs and long chains."""

import random
from collections import Counter

import numpy as np
import pytest

from graphdocs.graph import paths
from graphdocs.graph.components import connected_components
from graphdocs.graph.rank import page_rank
from graphdocs.jobs.reasoning import entity_rank
from tests.brute_force import shortest_distances, build_adjacency
from tests.support import edge_list, rows, select


def chain_edges(prefix: str, length: int) -> list[tuple]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (f"t{rng.randrange(n_nodes)}", f"t{rng.randrange(n_nodes)}")
        for _ in range(n_edges)
    ]


CYCLE_EDGES = [*chain_edges("ring", 5), ("ring5", "ring0")]


def test_connected_components(spark):
    edges = [
        *chain_edges("c", 150),
        *CYCLE_EDGES,
        *random_edges(1, 80, 60),
        *((f"leaf{n}", "hub") for n in range(50)),
        ("me", "me"),
    ]
    adjacency = build_adjacency(edges + [(dst, src) for src, dst in edges])
    labels = rows(connected_components(edge_list(spark, edges)), "component", "node")
    assert len(labels) == len(adjacency)
    assert all(
        members == set(shortest_distances(adjacency, component))
        for component, members in build_adjacency(labels).items()
    )


def test_transitive_closure(spark):
    edges = [
        *chain_edges("c", 33),
        *CYCLE_EDGES,
        *random_edges(2, 30, 45),
        ("c3", "c9"),
    ]
    adjacency = build_adjacency(edges)
    assert rows(paths.transitive_closure(edge_list(spark, edges))) == sorted(
        (src, dst, distance)
        for src in adjacency
        for dst, distance in shortest_distances(adjacency, src).items()
        if distance
    )


def test_find_chain_roots(spark):
    edges = [
        *chain_edges("c", 33),
        ("twig", "c2"),
        ("short", "root"),
        *CYCLE_EDGES,
        *chain_edges("tail", 40),
        ("tail40", "ring2"),
    ]
    adjacency = build_adjacency(edges)
    farthest = {
        src: max(shortest_distances(adjacency, src).items(), key=lambda item: item[1])
        for src, _ in edges
    }
    group_sizes = Counter(root for root, _ in farthest.values())
    assert rows(
        paths.find_chain_roots(edge_list(spark, edges)),
        "src",
        "root",
        "depth",
        "group_size",
    ) == sorted(
        (
            (src, None, None, None)
            if root in adjacency
            else (src, root, depth, group_sizes[root])
        )
        for src, (root, depth) in farthest.items()
    )


@pytest.mark.parametrize("affordable_rows", [1_000_000, 0])
def test_deep_traversal_is_exact_with_and_without_multi_hop_steps(
    spark, monkeypatch, affordable_rows
):
    monkeypatch.setattr(paths, "_AFFORDABLE_ROWS", affordable_rows)
    length = 300 if affordable_rows else 10
    cross_edges = [(f"a{n}", f"b{n + 1}") for n in range(100, length, 37)]
    edges = [
        *chain_edges("a", length),
        *chain_edges("b", length),
        *cross_edges,
        (f"b{length}", "t0"),
        *random_edges(3, 12, 60),
        ("t1", "a4"),
    ]
    nearest_origins = {}
    for origin in ("a0", "b0"):
        for node, hops in shortest_distances(build_adjacency(edges), origin).items():
            nearest_origins[node] = min(
                nearest_origins.get(node, (hops, origin)), (hops, origin)
            )

    edges_df = edge_list(spark, edges)
    reachable_df = paths.reachable_from_any(
        edges_df, edges_df.filter("src IN ('a0', 'b0')").select("src")
    )
    assert rows(reachable_df, "node", "hops", "origin") == sorted(
        (node, *nearest) for node, nearest in nearest_origins.items()
    )


def test_reachable_from_each_origin(spark):
    edges = [*chain_edges("c", 20), ("c20", "ring0"), *CYCLE_EDGES, ("ring3", "c15")]
    origins = ("c0", "c7", "ring4")
    edges_df = edge_list(spark, edges)
    reachable_df = paths.reachable_from_each(
        edges_df, edges_df.filter(f"src IN {origins}").select("src")
    )
    assert rows(reachable_df, "origin", "node", "hops") == sorted(
        (origin, *item)
        for origin in origins
        for item in shortest_distances(build_adjacency(edges), origin).items()
    )


def assert_matches_exact_page_rank(ranks_df, edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges for node in edge})
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    transition_matrix = np.tile(
        [0 if out_degree[node] else 1 / len(nodes) for node in nodes], (len(nodes), 1)
    )
    for src, dst in edges:
        transition_matrix[nodes.index(dst), nodes.index(src)] = 1 / out_degree[src]
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    )
    assert rows(ranks_df) == [
        (node, pytest.approx(score, rel=0.01), in_degree[node], out_degree[node])
        for node, score in zip(nodes, exact_scores)
    ]


def test_page_rank_converges_on_cycle_with_hub(spark):
    edges = [
        *CYCLE_EDGES,
        *((f"leaf{n}", "ring0") for n in range(60)),
        *chain_edges("c", 30),
    ]
    assert_matches_exact_page_rank(page_rank(edge_list(spark, edges)), edges)
