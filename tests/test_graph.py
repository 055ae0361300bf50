"""Check the graph algorithms against brute force on difficult topologies: chains, hubs and many small components."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paysieve.operators import convergence
from paysieve.operators.graph import communities
from paysieve.operators.graph.communities import find_communities
from paysieve.operators.graph.components import connected_components
from paysieve.operators.graph.pagerank import pagerank
from paysieve.operators.graph.paths import find_nearest_sources, find_tree_roots
from paysieve.plans.network.structure import find_user_communities
from paysieve.schemas import TRANSACTIONS
from tests.builders import create_df, payment
from tests.comparing import assert_same_rows, rows

EDGE_SCHEMA = "src string, dst string"


def chain(length):
    return [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(length)]


def make_random_edges(seed, num_nodes, max_edges):
    rng = random.Random(seed)
    return sorted(
        {
            tuple(f"n{i}" for i in rng.sample(range(num_nodes), 2))
            for _ in range(max_edges)
        }
    )


def test_connected_components_on_long_chain_star_and_sparse_graph(spark):
    edges = (
        chain(1500)
        + [(f"leaf{i}", "hub") for i in range(800)]
        + make_random_edges(1, 900, 400)
    )
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert_same_rows(
        rows(connected_components(create_df(spark, edges, EDGE_SCHEMA))), expected
    )


def test_pagerank_matches_power_iteration(spark):
    edges = [
        (*edge, weight) for weight, edge in enumerate(make_random_edges(2, 60, 90), 1)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(13):
        scores = 0.3 / len(nodes) + 0.7 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = pagerank(
        create_df(spark, edges, f"{EDGE_SCHEMA}, weight int"),
        iterations=13,
        damping=0.7,
    )
    assert_same_rows(rows(ranks_df), list(zip(nodes, scores.tolist())))


def test_nearest_sources_match_breadth_first_search(spark):
    edges = chain(18) + [("c0018", "c0003")] + make_random_edges(3, 200, 400)
    sources = ["c0000", "n1", "n2", "n3", "n3", "alone"]
    expected = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates = [
            (dst, (frontier[src][0] + 1, frontier[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = {
            node: candidate
            for node, candidate in sorted(candidates, reverse=True)
            if node not in expected
        }
        expected = expected | frontier
    result_df = find_nearest_sources(
        create_df(spark, edges, EDGE_SCHEMA),
        create_df(spark, [(node,) for node in sources], "node string"),
    )
    assert_same_rows(
        rows(result_df), [(node, *nearest) for node, nearest in expected.items()]
    )


def test_finds_root_of_deep_tree(spark):
    parents = [("c0000", None), *((child, parent) for parent, child in chain(600))]
    expected = [(node, parent, "c0000", int(node[1:])) for node, parent in parents]
    assert_same_rows(
        rows(find_tree_roots(create_df(spark, parents, "node string, parent string"))),
        expected,
    )


def test_recovers_planted_communities_despite_hub_and_noise(spark):
    rng = random.Random(4)
    planted = [
        [f"g{group_id}-{member}" for member in range(rng.randint(4, 12))]
        for group_id in range(80)
    ]
    user_ids = [user_id for group in planted for user_id in group]
    pairs = [rng.sample(group, 2) for group in planted for _ in range(5 * len(group))]
    pairs += [rng.sample(user_ids, 2) for _ in range(300)] + [
        [user_id, "hub"] for user_id in user_ids
    ]
    payments = [
        payment(f"t{i}", sender=src, receiver=dst) for i, (src, dst) in enumerate(pairs)
    ]

    actual = rows(
        find_user_communities(create_df(spark, payments, TRANSACTIONS.schema), seed=42)
    )

    members = defaultdict(set)
    for user_id, community, _, _ in actual:
        members[community].add(user_id)
    assert sorted(row[0] for row in actual) == sorted(
        {user_id for pair in pairs for user_id in pair}
    )
    recovered = [group - {"hub"} for group in members.values()]
    assert sum(set(group) in recovered for group in planted) >= 0.9 * len(planted)
    for _, community, size, internal_share in actual[::50]:
        group = members[community]
        neighbours = [
            neighbour
            for src, dst in pairs
            for node, neighbour in ((src, dst), (dst, src))
            if node in group
        ]
        assert (community, size) == (min(group), len(group))
        assert internal_share == pytest.approx(
            np.mean([neighbour in group for neighbour in neighbours])
        )


def test_merging_well_connected_ring_communities_does_not_improve_modularity(spark):
    num_nodes = 40
    ring = [
        (f"n{i}", f"n{(i + step) % num_nodes}", 1)
        for i in range(num_nodes)
        for step in (1, 2, 3)
    ]
    community_by_node = dict(
        rows(
            find_communities(
                create_df(spark, ring, f"{EDGE_SCHEMA}, weight int"), seed=1
            )
        )
    )
    community_edges = [
        (community_by_node[a], community_by_node[b])
        for src, dst, _ in ring
        for a, b in ((src, dst), (dst, src))
    ]
    strength = Counter(community for community, _ in community_edges)
    for (community, neighbour), weight in Counter(community_edges).items():
        improves_modularity = weight > strength[community] * strength[neighbour] / len(
            community_edges
        )
        assert (
            community == neighbour
            or not improves_modularity
            or weight < 0.15 * strength[community]
        )


def test_each_iteration_shuffles_each_directed_edge_at_most_once(
    spark, rows_shuffled, monkeypatch
):
    edges = [(*edge, 1) for edge in make_random_edges(5, 400, 8000)]

    def count_shuffled_rows(max_iterations):
        def run_community_detection():
            with pytest.raises(convergence.ConvergenceError):
                find_communities(
                    create_df(spark, edges, f"{EDGE_SCHEMA}, weight int"), seed=1
                )

        monkeypatch.setattr(convergence, "SAFETY_LIMIT", max_iterations)
        return rows_shuffled(run_community_detection)

    assert (
        0 < count_shuffled_rows(2) - count_shuffled_rows(1) < 2 * len(edges) + 10 * 400
    )


def test_hub_skew_handling_does_not_change_communities(spark, monkeypatch):
    pairs = (
        make_random_edges(6, 60, 120)
        + [(f"n{i}", "hub") for i in range(40)]
        + [("n1", "n1")]
    )
    edges_df = create_df(
        spark,
        [(*pair, 1 + i % 3) for i, pair in enumerate(pairs)],
        f"{EDGE_SCHEMA}, weight int",
    )
    results = []
    for hub_share in (0.05, float("inf")):
        monkeypatch.setattr(communities, "_HUB_SHARE", hub_share)
        results.append(rows(find_communities(edges_df, seed=1)))
    assert_same_rows(*results)


def test_community_detection_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(convergence, "SAFETY_LIMIT", 1)
    with pytest.raises(convergence.ConvergenceError):
        find_communities(
            create_df(
                spark, [(*edge, 1) for edge in chain(30)], f"{EDGE_SCHEMA}, weight int"
            ),
            seed=1,
        )
