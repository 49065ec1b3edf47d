"""Compare the graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random

import pytest

from railtally.operators import graphs
from tests import brute_force
from tests.support import row_multiset, create_df

WEIGHTED_EDGE_SCHEMA = "src string, dst string, weight long"


def random_weights(nodes: int, edges: int, lightest: int) -> dict[tuple, int]:
    rng = random.Random(7)
    node_names = [f"n{n}" for n in range(nodes)]
    return {
        tuple(rng.sample(node_names, 2)): rng.randint(lightest, 4) for _ in range(edges)
    }


def create_edges_df(spark, weights):
    return create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        WEIGHTED_EDGE_SCHEMA,
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample([f"c{n:03d}" for n in range(500)], 500)
    edges = list(zip(chain, chain[1:])) + [("zz hub", f"leaf{n}") for n in range(300)]
    edges += [
        ("\U0001f682", "\uffee"),
        ("\uffee", "\U0001f682"),
        ("", "a"),
        ("a", "b"),
        ("b", ""),
    ]
    edges += [("alone", "alone")]

    result_df = graphs.connected_components(
        create_df(spark, edges, "src string, dst string")
    )

    assert row_multiset(result_df) == {
        (n, min(component)): 1
        for n, component in brute_force.connected_components(edges).items()
    }


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    weights = random_weights(nodes=25, edges=55, lightest=0) | {("unreached", "n0"): 1}
    source_df = create_df(spark, [("n1",)], "node string")

    result_df = graphs.shortest_paths(create_edges_df(spark, weights), source_df)

    expected = brute_force.shortest_routes(weights, "n1")
    assert len(expected) > 15
    assert row_multiset(result_df) == {
        (node, *path): 1 for node, path in expected.items()
    }


def test_shortest_paths_prefer_low_cost_chain_over_direct_edges(spark):
    chain = {(f"n{n}", f"n{n + 1}"): 1 for n in range(3 * graphs.STEPS_PER_PASS)}
    weights = {("n0", dst): 20 for _, dst in chain} | chain

    result_df = graphs.shortest_paths(
        create_edges_df(spark, weights), create_df(spark, [("n0",)], "node string")
    )

    assert row_multiset(result_df) == {
        (n, *path): 1 for n, path in brute_force.shortest_routes(weights, "n0").items()
    }


def test_page_rank_with_hub_and_dangling_nodes(spark):
    weights = random_weights(nodes=20, edges=40, lightest=1) | {("n1", "dead end"): 3}
    weights |= {
        edge: 2 for n in range(20) for edge in (("hub", f"n{n}"), (f"n{n}", "hub"))
    }

    result_df = graphs.page_rank(create_edges_df(spark, weights))

    assert dict(row_multiset(result_df).keys()) == pytest.approx(
        brute_force.page_rank(weights, 0.85), rel=1e-7
    )
