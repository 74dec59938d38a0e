"""Tests for connected components against a union-find reference implementation."""

from random import Random

from comeback.llm.components import connected_components
from comeback.sources.literals import create_small_df
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows


def test_matches_union_find_on_path_star_and_random_graphs(spark, nothing_broadcast):
    rng = Random(1)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(-50, 50), range(-49, 51)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((500, leaf) for leaf in range(200, 800)),
        *(rng.choices(range(1000, 1300), k=2) for _ in range(200)),
    ]
    degenerate_edges = [(7, None), (None, None), (2000, 2000), *edges[:5]]
    actual = connected_components(
        create_small_df(spark, edges + degenerate_edges, "x long, y long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_empty_graph_returns_no_rows(spark):
    assert (
        connected_components(create_small_df(spark, [], "x string, y string")).collect()
        == []
    )
