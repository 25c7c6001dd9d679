"""Compare graph algorithms with brute force on graphs with hubs, self-loops, duplicate edges and long chains."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tests import brute_force
from tests.helpers import assert_rows, rows, make_df
from threadloom.graph import components, placement
from threadloom.graph import pagerank as ranking
from threadloom.graph.components import connected_components
from threadloom.graph.iteration import ConvergenceError
from threadloom.graph.pregel import pregel, shortest_paths
from threadloom.graph.property_graph import Graph
from threadloom.graph.strong_components import strongly_connected_components
from threadloom.graph.triangles import triangle_count

EDGE_SCHEMA = "src bigint, dst bigint"
SMALL_GRAPH_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5)]
ISOLATED_VERTEX_ID = 10**6
COMPONENT_ALGORITHMS = [
    (connected_components, brute_force.weak_components),
    (strongly_connected_components, brute_force.strong_components),
]


def generate_random_edges(seed=0):
    """Generate random edges among 40 vertices, including a hub, a self-loop and duplicates."""
    rng = random.Random(seed)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    return edges + [(0, dst) for dst in range(0, 40, 2)] + edges[:5]


def make_isolated_vertex_df(spark):
    return make_df(spark, "id bigint", [(ISOLATED_VERTEX_ID,)])


def test_raw_and_normalized_pagerank_match_known_values(spark):
    edges_df = make_df(spark, EDGE_SCHEMA, SMALL_GRAPH_EDGES)
    raw_ranks = [rank for _, rank in rows(ranking.pagerank(edges_df))]
    assert raw_ranks == pytest.approx(
        [0.471972, 0.415834, 0.762217, 0.15, 0.471972], abs=1e-6
    )
    normalized_ranks = [
        rank
        for _, rank in rows(ranking.pagerank(edges_df, initial_rank=1, normalize=True))
    ]
    assert normalized_ranks == pytest.approx(
        [1.042282, 0.911525, 1.683624, 0.320286, 1.042282], abs=1e-6
    )


def test_salted_pagerank_matches_brute_force_per_graph(spark, monkeypatch):
    monkeypatch.setattr(placement, "EDGES_PER_SLICE", 4)
    graphs = {
        name: [(s, d, 1 + (s + d) % 3) for s, d in generate_random_edges(seed)]
        for seed, name in enumerate("xy")
    }
    edges_df = make_df(
        spark,
        f"g string, {EDGE_SCHEMA}, w int",
        [(name, *edge) for name in graphs for edge in graphs[name]],
    )
    expected = [
        (name, vertex, rank)
        for name in graphs
        for vertex, rank in brute_force.pagerank(
            graphs[name], iterations=12, reset=0.3, start=0.3
        ).items()
    ]
    assert_rows(
        ranking.pagerank(
            edges_df, by=["g"], weight="w", iterations=12, reset_probability=0.3
        ),
        expected,
    )


def test_converged_pagerank_does_not_stop_early_on_long_chain(spark):
    # Many vertices link to the head of a chain, whose tail appears converged long before their rank propagates to it.
    edges = (
        [(src, 0) for src in range(100, 1100)] + list(pairwise(range(25))) + [(30, 30)]
    )
    ranks_df = ranking.converged_pagerank(
        make_df(spark, EDGE_SCHEMA, edges),
        vertices=make_isolated_vertex_df(spark),
        tolerance=0.01,
        reset_probability=0.3,
    )
    expected = brute_force.pagerank(
        [(*edge, 1) for edge in edges], [ISOLATED_VERTEX_ID], iterations=100, reset=0.3
    )
    assert dict(rows(ranks_df)) == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(("label", "solve"), COMPONENT_ALGORITHMS)
def test_components_converge_quickly_on_long_cycles_and_paths(spark, label, solve):
    cycle_edges = [*pairwise(range(1000, 1300)), (1299, 1000)]
    extreme_id_edges = [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63))]
    edges = [
        *generate_random_edges(),
        *cycle_edges,
        (5, 1100),
        *pairwise(range(2000, 2030)),
        *extreme_id_edges,
        (77, 77),
    ]
    expected = solve(edges, [ISOLATED_VERTEX_ID])
    sizes = Counter(expected.values())
    labels_df = label(
        make_df(spark, EDGE_SCHEMA, edges),
        vertices=make_isolated_vertex_df(spark),
        max_iterations=25,
    )
    assert_rows(
        labels_df,
        [
            (vertex, component_id, sizes[component_id])
            for vertex, component_id in expected.items()
        ],
    )


def test_components_converge_quickly_with_one_edge_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 1)
    edges = [*generate_random_edges(), *pairwise(range(1000, 1300)), (77, 77)]
    labels_df = connected_components(
        make_df(spark, EDGE_SCHEMA, edges), max_iterations=10
    )
    assert dict(rows(labels_df, "id", "component")) == brute_force.weak_components(
        edges
    )


def test_components_are_computed_per_graph(spark):
    edges = [("x", "b", "a"), ("x", "Z", "Z"), ("y", "b", "é"), ("y", "é", "Z")]
    labels_df = connected_components(
        make_df(spark, "g string, src string, dst string", edges), by=["g"]
    )
    expected = [("x", "a", "a", 2), ("x", "b", "a", 2), ("x", "Z", "Z", 1)] + [
        ("y", name, "Z", 3) for name in "béZ"
    ]
    assert_rows(labels_df, expected)


@pytest.mark.parametrize("label", [connected_components, strongly_connected_components])
def test_components_raise_if_not_converged(spark, label):
    with pytest.raises(ConvergenceError):
        label(make_df(spark, EDGE_SCHEMA, pairwise(range(200))), max_iterations=1)


def test_triangle_count_matches_brute_force(spark):
    edges = generate_random_edges() + generate_random_edges(1)
    counts_df = triangle_count(
        Graph(make_isolated_vertex_df(spark), make_df(spark, EDGE_SCHEMA, edges))
    )
    assert_rows(
        counts_df, brute_force.triangle_counts(edges, [ISOLATED_VERTEX_ID]).items()
    )


def test_shortest_paths_prefer_fewer_hops_and_skip_invalid_weights(spark):
    max_int = 2**31 - 1
    edges = [
        (1, 2, 0),
        (2, 1, 0),
        (2, 3, 4),
        (1, 3, 4),
        (1, 4, 9),
        (3, 4, 1),
        (3, 4, 7),
        (4, 5, max_int),
        (5, 5, 0),
    ]
    edges += [(1, 6, None), (1, 7, -1), (8, 1, 1)]
    expected_paths = brute_force.shortest_paths(edges, 1)
    paths_df = shortest_paths(
        Graph(
            make_isolated_vertex_df(spark),
            make_df(spark, f"{EDGE_SCHEMA}, weight int", edges),
        ),
        1,
    )
    assert_rows(
        paths_df,
        [
            (vertex, *expected_paths.get(vertex, (None, None)))
            for vertex in [*range(1, 9), ISOLATED_VERTEX_ID]
        ],
    )


def test_salting_hubs_preserves_shortest_paths_and_strong_components(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "EDGES_PER_SLICE", 3)
    edges = (
        [(0, spoke, spoke) for spoke in range(1, 12)]
        + [(spoke, 0, 1) for spoke in range(5, 15)]
        + [(1, 9, 2)]
    )
    graph = Graph.from_edges(make_df(spark, f"{EDGE_SCHEMA}, weight int", edges))
    expected_paths = brute_force.shortest_paths(edges, 12)
    assert_rows(
        shortest_paths(graph, 12),
        [(vertex, *expected_paths.get(vertex, (None, None))) for vertex in range(15)],
    )
    labels = rows(strongly_connected_components(graph.edges), "id", "component")
    assert dict(labels) == brute_force.strong_components([edge[:2] for edge in edges])


def test_pregel_sends_bidirectional_messages_and_raises_if_not_converged(spark):
    src_max = col("src.top")
    dst_max = col("dst.top")
    max_propagation_kwargs = {
        "graph": Graph.from_edges(
            make_df(spark, EDGE_SCHEMA, [(3, 1), (2, 1), (7, 8)])
        ).map_vertices(top=col("id")),
        "initial_message": lit(0),
        "vertex_program": {"top": greatest("top", "message")},
        "to_src": when(dst_max > src_max, dst_max),
        "to_dst": when(src_max > dst_max, src_max),
        "combine": F.max,
    }
    assert rows(pregel(**max_propagation_kwargs).vertices) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (7, 8),
        (8, 8),
    ]
    with pytest.raises(ConvergenceError):
        pregel(**max_propagation_kwargs, max_supersteps=1)
