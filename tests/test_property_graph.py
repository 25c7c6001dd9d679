"""Tests for the property graph's DataFrame operators."""

import pytest
from pyspark.sql.functions import coalesce, col, count, lit

from tests.helpers import rows, make_df
from threadloom.graph.element_sets import (
    diff_vertex_sets,
    join_edge_sets,
    join_vertex_sets,
)
from threadloom.graph.neighbors import collect_neighbors, paginate_neighbors
from threadloom.graph.property_graph import Graph

VERTEX_SCHEMA = "id bigint, name string"
VERTEX_DEFAULTS = {"name": "Unknown"}


@pytest.fixture
def graph(spark):
    vertices_df = make_df(spark, VERTEX_SCHEMA, [(1, "ann"), (2, None), (3, "alone")])
    edges_df = make_df(
        spark,
        "src bigint, dst bigint, w int",
        [(1, 2, 5), (1, 2, 5), (1, 1, None), (9, 1, 1)],
    )
    return Graph(vertices_df, edges_df)


def test_size_and_degrees_count_self_loops_parallel_edges_and_undeclared_vertices(
    graph,
):
    assert rows(graph.size()) == [(4, 4, 1, 1, 1)]
    assert rows(graph.degrees()) == [(1, 2, 3, 5), (2, 2, 0, 2), (9, 0, 1, 1)]


def test_defaults_fill_missing_vertices_but_not_null_attributes(graph):
    expected_vertices = [
        (1, "ann", True),
        (2, None, True),
        (3, "alone", True),
        (9, "Unknown", False),
    ]
    assert rows(graph.completed(VERTEX_DEFAULTS).vertices) == expected_vertices
    endpoint_names = rows(
        graph.triplets(VERTEX_DEFAULTS), "src.name", col("dst.name").alias("far")
    )
    assert endpoint_names == [
        ("Unknown", "ann"),
        ("ann", "ann"),
        ("ann", None),
        ("ann", None),
    ]


def test_subgraph_conditions_are_optional_and_can_reference_endpoint_attributes(graph):
    assert rows(graph.subgraph(vertex_condition=col("name") != "x").edges) == [
        (1, 1, None)
    ]
    assert rows(graph.subgraph(edge_condition=col("dst.name") == "ann").edges) == [
        (1, 1, None),
        (9, 1, 1),
    ]


def test_vertex_set_join_and_diff_match_on_id(spark, graph):
    other_df = make_df(
        spark, VERTEX_SCHEMA, [(1, "Ann"), (2, None), (3, None), (7, "new")]
    )
    assert rows(diff_vertex_sets(graph.vertices, other_df)) == [(1, "Ann"), (3, None)]
    assert rows(join_vertex_sets(graph.vertices, other_df.where("id = 7"))) == []
    updated_graph = graph.join_vertices(
        other_df.where("id > 1"), name=coalesce("other.name", lit("?"))
    )
    assert rows(updated_graph.vertices) == [(1, "ann"), (2, "?"), (3, "?")]


def test_edge_set_supports_self_join(graph):
    grouped_graph = graph.group_edges(n=count("*"))
    joined_df = join_edge_sets(
        grouped_graph.edges, grouped_graph.reverse().edges, "left"
    )
    assert rows(joined_df, "src", "dst", "n", "matched") == [
        (1, 1, 1, True),
        (1, 2, 2, False),
        (9, 1, 1, False),
    ]


def test_collect_and_paginate_neighbors(graph):
    neighbors_df = collect_neighbors(graph, ["either"], VERTEX_DEFAULTS)
    assert rows(neighbors_df, "id", "neighbors.name") == [
        (1, ["ann", "ann", None, None, "Unknown"]),
        (2, ["ann", "ann"]),
        (3, []),
        (9, ["ann"]),
    ]
    pages_df = paginate_neighbors(graph, 2, ["either"]).where("id = 1")
    assert rows(pages_df, "page", "entries.neighbor.id", "entries.n_edges") == [
        (1, [1, 2], [2, 2]),
        (2, [9], [1]),
    ]


def test_map_operators_reject_changes_to_structural_columns(graph):
    with pytest.raises(ValueError, match="structure"):
        graph.map_vertices(id=lit(0))
    with pytest.raises(ValueError, match="structure"):
        graph.map_edges(dst=lit(0))
