"""A directed multigraph whose vertex and edge attributes are ordinary DataFrame columns.

Callers supply logic as Column expressions. Expressions over triplets can reference three structs:
``src`` and ``dst`` with the columns of the two vertices, and ``edge`` with those of the edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from threadloom.graph.element_sets import MATCHED_COLUMN, OTHER_COLUMN, join_vertex_sets
from threadloom.operators.partitioning import join_skewed

MESSAGE_COLUMN = "message"

# Default attribute values for an edge endpoint that has no vertex row. Unlisted attributes are null.
VertexDefaults = Mapping[str, Any] | None
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Graph:
    """A property graph of ``vertices`` with a unique ``id`` and ``edges`` with ``src`` and ``dst``.

    Parallel edges and self-loops are allowed. An edge endpoint with no vertex row still counts as a vertex.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph whose vertices are the distinct endpoints of ``edges``."""
        return cls(edge_endpoints(edges).distinct(), edges)

    def vertex_ids(self) -> DataFrame:
        """Return the ``id`` of every vertex, including edge endpoints with no vertex row."""
        return self.vertices.select("id").union(edge_endpoints(self.edges)).distinct()

    def completed(self, defaults: VertexDefaults = None) -> Graph:
        """Add a vertex row for each edge endpoint that has none. The ``declared`` attribute is false for added rows."""
        declared_vertices = self.vertices.withColumn("declared", lit(True))
        all_vertices = declared_vertices.join(
            edge_endpoints(self.edges).distinct(), "id", "full"
        )
        is_declared = col("declared").isNotNull()
        attributes = self._attributes(col, is_declared, defaults)
        return replace(
            self,
            vertices=all_vertices.select(
                "id", *attributes, is_declared.alias("declared")
            ),
        )

    def size(self) -> DataFrame:
        """Return one row with counts of vertices, edges, self-loops, isolated vertices and undeclared endpoints."""
        flags = self.vertices.select("id", lit(1).alias("declared")).unionByName(
            self._end_marks(), allowMissingColumns=True
        )
        per_vertex = flags.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in ("declared", "outgoing", "loop"))
        )
        return per_vertex.agg(
            count("*").alias("n_vertices"),
            coalesce(F.sum("outgoing"), lit(0)).alias("n_edges"),
            coalesce(F.sum("loop"), lit(0)).alias("n_loops"),
            count_if(col("outgoing").isNull()).alias("n_isolated"),
            count_if(col("declared").isNull()).alias("n_undeclared"),
        )

    def degrees(self) -> DataFrame:
        """Return ``in_degree``, ``out_degree`` and their sum ``degree`` for each vertex that has an edge."""
        return (
            self._end_marks()
            .groupBy("id")
            .agg(
                count_if(col("outgoing") == 0).alias("in_degree"),
                count_if(col("outgoing") == 1).alias("out_degree"),
                count("*").alias("degree"),
            )
        )

    def triplets(self, defaults: VertexDefaults = None) -> DataFrame:
        """Return one ``(src, edge, dst)`` row per edge."""
        df = self.edges.select(struct("*").alias("edge"))
        for endpoint in ("src", "dst"):
            df = self.with_vertex(df, col(f"edge.{endpoint}"), endpoint, defaults)
        return df.select("src", "edge", "dst")

    def with_vertex(
        self,
        df: DataFrame,
        vertex_id: Column,
        alias: str,
        defaults: VertexDefaults = None,
    ) -> DataFrame:
        """Look up the vertex referenced by ``vertex_id`` and add its columns to ``df`` as a struct named ``alias``."""
        vertices = self.vertices.select(
            col("id").alias("_id"), struct("*").alias(alias)
        )
        joined = join_skewed(df.withColumn("_id", vertex_id), vertices, ["_id"], "left")
        vertex = col(alias)
        attributes = self._attributes(
            vertex.getField, vertex["id"].isNotNull(), defaults
        )
        return joined.withColumn(
            alias, struct(col("_id").alias("id"), *attributes)
        ).drop("_id")

    def map_vertices(self, **attributes: Column) -> Graph:
        """Replace the attributes of every vertex, preserving ``id``."""
        return replace(
            self,
            vertices=self.vertices.select(
                "id", *_alias_columns(attributes, reserved=["id"])
            ),
        )

    def map_edges(self, **attributes: Column) -> Graph:
        """Replace the attributes of every edge, preserving ``src`` and ``dst``."""
        return replace(
            self, edges=self.edges.select("src", "dst", *_alias_columns(attributes))
        )

    def map_triplets(self, **attributes: Column) -> Graph:
        """Replace the attributes of every edge using expressions over its triplet."""
        return replace(
            self,
            edges=self.triplets().select(
                "edge.src", "edge.dst", *_alias_columns(attributes)
            ),
        )

    def map_vertex_batches(
        self, func: BatchTransform, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each partition's Arrow batches of vertices. It may yield arbitrary rows."""
        return self.vertices.mapInArrow(func, schema)

    def map_edge_batches(
        self, func: BatchTransform, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each partition's Arrow batches of edges. It may yield arbitrary rows."""
        return self.edges.mapInArrow(func, schema)

    def filter_vertices(self, condition: Column) -> DataFrame:
        """Return the vertex rows that match ``condition``. Use ``subgraph`` to filter the edges too."""
        return self.vertices.where(condition)

    def subgraph(
        self,
        vertex_condition: Column | None = None,
        edge_condition: Column | None = None,
    ) -> Graph:
        """Return the subgraph induced by ``vertex_condition``, keeping edges whose triplets match ``edge_condition``."""
        if vertex_condition is None:
            vertices = self.vertices
            triplets = self.triplets()
        else:
            vertices = self.filter_vertices(vertex_condition)
            triplets = _get_induced_triplets(vertices, self.edges)
        if edge_condition is not None:
            triplets = triplets.where(edge_condition)
        return Graph(vertices, triplets.select("edge.*"))

    def reverse(self) -> Graph:
        """Reverse the direction of every edge."""
        return replace(
            self, edges=self.edges.withColumns({"src": col("dst"), "dst": col("src")})
        )

    def group_edges(self, **aggregates: Column) -> Graph:
        """Merge parallel edges into one, with the given aggregates as its attributes."""
        return replace(
            self,
            edges=self.edges.groupBy("src", "dst").agg(*_alias_columns(aggregates)),
        )

    def outer_join_vertices(self, table: DataFrame, **attributes: Column) -> Graph:
        """Left join the vertices to ``table``, which must have a unique ``id``, and replace all their attributes.

        Expressions can reference the joined row as the struct ``other`` (null if unmatched) and the flag ``matched``.
        """
        joined = join_vertex_sets(self.vertices, table, "left")
        return replace(self, vertices=joined).map_vertices(**attributes)

    def join_vertices(self, table: DataFrame, **updates: Column) -> Graph:
        """Update attributes of the vertices that have a match in ``table``. Unmatched vertices are unchanged."""
        update_exprs = {
            name: when(col(MATCHED_COLUMN), expr).otherwise(col(name))
            for name, expr in updates.items()
        }
        joined = join_vertex_sets(self.vertices, table, "left")
        return replace(
            self,
            vertices=joined.withColumns(update_exprs).drop(
                OTHER_COLUMN, MATCHED_COLUMN
            ),
        )

    def aggregate_messages(
        self,
        *,
        to_src: Column | None = None,
        to_dst: Column | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Send messages along the edges and aggregate them for each receiving vertex.

        ``to_src`` and ``to_dst`` are expressions over a triplet; null sends no message. ``aggregates`` are
        aggregate expressions over the ``message`` column.
        """
        messages = send_messages(self.triplets(), to_src, to_dst)
        return messages.groupBy("id").agg(*_alias_columns(aggregates, reserved=["id"]))

    def _end_marks(self) -> DataFrame:
        is_self_loop = (col("src") == col("dst")).cast("int")
        source = struct(
            col("src").alias("id"), lit(1).alias("outgoing"), is_self_loop.alias("loop")
        )
        target = struct(
            col("dst").alias("id"), lit(0).alias("outgoing"), lit(0).alias("loop")
        )
        return self.edges.select(inline(array(source, target)))

    def _attributes(
        self,
        get_column: Callable[[str], Column],
        is_declared: Column,
        defaults: VertexDefaults,
    ) -> list[Column]:
        attributes = {
            name: get_column(name) for name in self.vertices.columns if name != "id"
        }
        for name, default in (defaults or {}).items():
            attributes[name] = when(is_declared, attributes[name]).otherwise(default)
        return [attribute.alias(name) for name, attribute in attributes.items()]


def edge_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, id)`` for both endpoints of every edge, including duplicates."""
    return edges.select(*by, explode(array("src", "dst")).alias("id"))


def send_messages(
    triplets: DataFrame, to_src: Column | None, to_dst: Column | None
) -> DataFrame:
    """Evaluate ``to_src`` and ``to_dst`` on each triplet and return the non-null messages as ``(id, message)`` rows."""
    message_structs = [
        struct(col(f"{endpoint}.id").alias("id"), expr.alias(MESSAGE_COLUMN))
        for endpoint, expr in (("src", to_src), ("dst", to_dst))
        if expr is not None
    ]
    if not message_structs:
        raise ValueError("give a message for the source, the target or both")
    return triplets.select(inline(array(*message_structs))).where(
        col(MESSAGE_COLUMN).isNotNull()
    )


def _get_induced_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the triplets of the edges that have both endpoints in ``vertices``."""
    df = edges.select(struct("*").alias("edge"))
    for endpoint in ("src", "dst"):
        vertex_structs = vertices.select(
            col("id").alias("_id"), struct("*").alias(endpoint)
        )
        df = join_skewed(
            df.withColumn("_id", col(f"edge.{endpoint}")), vertex_structs, ["_id"]
        )
    return df.select("src", "edge", "dst")


def _alias_columns(
    columns: Mapping[str, Column], reserved: Sequence[str] = ("src", "dst")
) -> list[Column]:
    if conflicts := sorted(set(columns) & set(reserved)):
        raise ValueError(
            f"{conflicts} hold the graph's structure and cannot be attributes"
        )
    return [column.alias(name) for name, column in columns.items()]
