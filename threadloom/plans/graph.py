"""Operators and algorithms on the property graph of accounts and their contacts."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log1p,
    sort_array,
    when,
)

from threadloom.functions.names import UNKNOWN
from threadloom.functions.numbers import zero_if_null
from threadloom.graph import (
    components,
    element_sets,
    neighbors,
    pagerank,
    pregel,
    strong_components,
    triangles,
)
from threadloom.graph.property_graph import Graph
from threadloom.plans import dataset
from threadloom.plans.dataset import read_contact_graph, with_dataset_column_names

_UNDECLARED = {"name": UNKNOWN}
_ATTRIBUTES = ("name", "role", "points")

_GRAPH_SQL = """
accounts AS (SELECT vertex_id, attr.name AS name, attr.role AS role, attr.points AS points FROM graph_vertices),
exported AS (
    SELECT vertex_id, attr.name AS name, attr.role AS role, attr.points AS points FROM vertex_feed
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY record_id) = 1
),
ends AS (SELECT DISTINCT unnest([src_id, tgt_id]) AS vertex_id FROM graph_edges),
everyone AS (
    SELECT * FROM accounts
    UNION ALL SELECT vertex_id, 'Unknown', NULL, NULL FROM ends ANTI JOIN accounts USING (vertex_id)
),
triplets AS (
    SELECT e.*, s.name AS src_name, s.role AS src_role, s.points AS src_points,
           t.name AS tgt_name, t.role AS tgt_role, t.points AS tgt_points
    FROM graph_edges e JOIN everyone s ON s.vertex_id = src_id JOIN everyone t ON t.vertex_id = tgt_id
)"""


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex set from a raw export, deduplicating vertices and adding missing edge endpoints.

    Duplicate vertices keep their first record. An endpoint without a record is added with the name
    ``Unknown`` and ``declared`` set to false, so that no edges are dropped.
    """
    graph = Graph(
        dataset.read_exported_accounts(spark, data_dir),
        dataset.read_contacts(spark, data_dir),
    )
    return with_dataset_column_names(graph.completed(_UNDECLARED).vertices)


GRAPH_BUILD_SQL = f"""
WITH {_GRAPH_SQL}
SELECT *, true AS declared FROM exported
UNION ALL SELECT vertex_id, 'Unknown', NULL, NULL, false FROM ends ANTI JOIN exported USING (vertex_id)"""


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices, edges, self-loops, isolated vertices and undeclared edge endpoints.

    Returns a single row, useful as a sanity check after an import. Parallel edges are counted separately.
    """
    return read_contact_graph(spark, data_dir).size()


GRAPH_SIZE_SQL = f"""
WITH {_GRAPH_SQL}
SELECT (SELECT count(*) FROM everyone) AS n_vertices, count(*) AS n_edges,
       count(*) FILTER (src_id = tgt_id) AS n_loops,
       (SELECT count(*) FROM accounts ANTI JOIN ends USING (vertex_id)) AS n_isolated,
       (SELECT count(*) FROM ends ANTI JOIN accounts USING (vertex_id)) AS n_undeclared
FROM graph_edges"""


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of every vertex with at least one edge.

    Useful for finding hubs. Parallel edges are counted separately, and a self-loop counts in both directions.
    """
    return with_dataset_column_names(_graph_from_edges(spark, data_dir).degrees())


GRAPH_DEGREES_SQL = """
SELECT vertex_id, coalesce(n_in, 0) AS in_degree, coalesce(n_out, 0) AS out_degree, in_degree + out_degree AS degree
FROM (SELECT tgt_id AS vertex_id, count(*) AS n_in FROM graph_edges GROUP BY 1)
FULL JOIN (SELECT src_id AS vertex_id, count(*) AS n_out FROM graph_edges GROUP BY 1) USING (vertex_id)"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every edge with the attributes of its source and target vertices.

    Returns one row per edge. An endpoint without a vertex row is named ``Unknown``.
    """
    endpoint_cols = [
        col(f"{endpoint}.{name}").alias(f"{prefix}_{name}")
        for endpoint, prefix in (("src", "src"), ("dst", "tgt"))
        for name in _ATTRIBUTES
    ]
    return with_dataset_column_names(
        read_contact_graph(spark, data_dir)
        .triplets(_UNDECLARED)
        .select("edge.*", *endpoint_cols)
    )


GRAPH_TRIPLETS_SQL = f"WITH {_GRAPH_SQL} SELECT * FROM triplets"


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every vertex to a ``name:name`` label and its doubled points.

    Uses ``Graph.map_vertices``, which accepts arbitrary column expressions and preserves vertex ids.
    """
    mapped = read_contact_graph(spark, data_dir).map_vertices(
        label=concat("name", lit(":"), "name"),
        doubled_points=col("points").cast("bigint") * 2,
    )
    return with_dataset_column_names(mapped.vertices)


MAP_VERTICES_SQL = f"""
WITH {_GRAPH_SQL} SELECT vertex_id, name || ':' || name AS label, points::BIGINT * 2 AS doubled_points FROM accounts"""


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every edge weight to a log-scaled strength.

    Uses ``Graph.map_edges``, which preserves both endpoints. A null or non-positive weight gives strength 0.
    """
    strength = when(col("weight") > 0, log1p("weight")).otherwise(0.0)
    mapped = _graph_from_edges(spark, data_dir).map_edges(
        relation=col("relation"), strength=strength
    )
    return with_dataset_column_names(mapped.edges)


MAP_EDGES_SQL = """
SELECT src_id, tgt_id, relation, ln(1 + greatest(coalesce(weight, 0), 0)::DOUBLE) AS strength FROM graph_edges"""


def map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every edge with whether its endpoints share a role and their difference in points.

    Uses ``Graph.map_triplets``. A value is null if either endpoint lacks the attribute.
    """
    mapped = read_contact_graph(spark, data_dir).map_triplets(
        relation=col("edge.relation"),
        same_role=col("src.role") == col("dst.role"),
        points_gap=col("dst.points").cast("bigint") - col("src.points"),
    )
    return with_dataset_column_names(mapped.edges)


MAP_TRIPLETS_SQL = f"""
WITH {_GRAPH_SQL}
SELECT src_id, tgt_id, relation, src_role = tgt_role AS same_role, tgt_points::BIGINT - src_points AS points_gap
FROM triplets"""


def filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that are moderators or have at least 100 points.

    Uses ``Graph.filter_vertices``, which accepts any predicate and does not filter edges.
    """
    is_trusted = (col("role") == "moderator") | (col("points") >= 100)
    return with_dataset_column_names(
        read_contact_graph(spark, data_dir).filter_vertices(is_trusted)
    )


FILTER_VERTICES_SQL = f"WITH {_GRAPH_SQL} SELECT * FROM accounts WHERE role = 'moderator' OR points >= 100"


def graph_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph of known non-bot accounts and the positive-weight replies between them.

    ``element`` distinguishes vertex rows, whose id is in ``src_id``, from edge rows. An edge is dropped
    if either endpoint is filtered out, so there are no dangling edges.
    """
    subgraph = read_contact_graph(spark, data_dir).subgraph(
        vertex_condition=col("role") != "bot",
        edge_condition=(col("edge.relation") == "reply") & (col("edge.weight") > 0),
    )
    vertices = subgraph.vertices.select(
        lit("vertex").alias("element"), col("id").alias("src")
    )
    edges = subgraph.edges.select(lit("edge").alias("element"), "src", "dst", "weight")
    return with_dataset_column_names(
        edges.unionByName(vertices, allowMissingColumns=True)
    )


GRAPH_SUBGRAPH_SQL = f"""
WITH {_GRAPH_SQL}
SELECT 'edge' AS element, src_id, tgt_id, weight FROM triplets
WHERE relation = 'reply' AND weight > 0 AND src_role <> 'bot' AND tgt_role <> 'bot'
UNION ALL SELECT 'vertex', vertex_id, NULL, NULL FROM accounts WHERE role <> 'bot'"""


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the direction of every edge.

    Traversing the reversed graph finds the vertices that can reach a given vertex, rather than those
    reachable from it.
    """
    return with_dataset_column_names(_graph_from_edges(spark, data_dir).reverse().edges)


REVERSE_EDGES_SQL = (
    "SELECT e.tgt_id AS src_id, e.src_id AS tgt_id, relation, weight FROM graph_edges e"
)


def group_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parallel edges, aggregating their count, total weight and distinct relations.

    Merging first reduces the size of downstream joins. Edges in opposite directions are not merged.
    """
    merged = _graph_from_edges(spark, data_dir).group_edges(
        n_edges=count("*"),
        total_weight=F.sum("weight"),
        relations=sort_array(collect_set("relation")),
    )
    return with_dataset_column_names(merged.edges)


GROUP_EDGES_SQL = """
SELECT src_id, tgt_id, count(*) AS n_edges, sum(weight)::BIGINT AS total_weight,
       list_sort(list_distinct(list(relation))) AS relations
FROM graph_edges GROUP BY 1, 2"""


def vertex_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored accounts with exported accounts, returning both inner and left join results.

    ``join_kind`` identifies each row's join type. ``matched`` distinguishes an account missing from the
    export from one whose exported attributes are null.
    """
    stored = dataset.read_accounts(spark, data_dir)
    exported = dataset.read_exported_accounts(spark, data_dir)
    exported_cols = [
        col(f"other.{name}").alias(f"other_{name}") for name in _ATTRIBUTES
    ]
    joined = _union_left_and_inner(
        element_sets.join_vertex_sets(stored, exported, "left")
    )
    return with_dataset_column_names(
        joined.select("join_kind", "id", *_ATTRIBUTES, *exported_cols, "matched")
    )


VERTEX_JOIN_SQL = f"""
WITH {_GRAPH_SQL},
joined AS (
    SELECT a.*, x.name AS other_name, x.role AS other_role, x.points AS other_points,
           x.vertex_id IS NOT NULL AS matched
    FROM accounts a LEFT JOIN exported x ON a.vertex_id = x.vertex_id
)
SELECT 'inner' AS join_kind, * FROM joined WHERE matched UNION ALL SELECT 'left', * FROM joined"""


def vertex_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported accounts whose attributes differ from the stored values.

    These are the updates that the export would apply. Accounts present in only one set are excluded.
    """
    stored = dataset.read_accounts(spark, data_dir)
    exported = dataset.read_exported_accounts(spark, data_dir)
    return with_dataset_column_names(element_sets.diff_vertex_sets(stored, exported))


VERTEX_DIFF_SQL = f"""
WITH {_GRAPH_SQL} SELECT * FROM exported SEMI JOIN accounts USING (vertex_id) EXCEPT SELECT * FROM accounts"""


def edge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join merged reply edges with merged mention edges, returning both inner and left join results.

    ``join_kind`` identifies each row's join type. A null ``mention_weight`` means that the source never
    mentioned the target.
    """
    contacts = dataset.read_contacts(spark, data_dir)
    replies, mentions = (
        Graph.from_edges(contacts.where(col("relation") == relation)).group_edges(
            weight=F.sum(zero_if_null("weight"))
        )
        for relation in ("reply", "mention")
    )
    weight_cols = [
        col("weight").alias("reply_weight"),
        col("other.weight").alias("mention_weight"),
    ]
    joined = _union_left_and_inner(
        element_sets.join_edge_sets(replies.edges, mentions.edges, "left")
    )
    return with_dataset_column_names(
        joined.select("join_kind", "src", "dst", *weight_cols)
    )


EDGE_JOIN_SQL = """
WITH joined AS (
    SELECT src_id, tgt_id, (sum(coalesce(weight, 0)) FILTER (relation = 'reply'))::BIGINT AS reply_weight,
           (sum(coalesce(weight, 0)) FILTER (relation = 'mention'))::BIGINT AS mention_weight
    FROM graph_edges GROUP BY 1, 2 HAVING reply_weight IS NOT NULL
)
SELECT 'inner' AS join_kind, * FROM joined WHERE mention_weight IS NOT NULL UNION ALL SELECT 'left', * FROM joined"""


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exported points to stored points, once for matched accounts only and once for all accounts.

    For an unmatched account, ``joined_points`` keeps the stored value, while ``outer_points`` still
    evaluates the sum and is therefore null.
    """
    exported = dataset.read_exported_accounts(spark, data_dir)
    stored_points = col("points").cast("bigint")
    total_points = stored_points + col("other.points")
    updated = (
        read_contact_graph(spark, data_dir)
        .map_vertices(points=stored_points, joined_points=stored_points)
        .join_vertices(exported, joined_points=total_points)
        .outer_join_vertices(
            exported,
            matched=col("matched"),
            joined_points=col("joined_points"),
            outer_points=total_points,
        )
    )
    return with_dataset_column_names(updated.vertices)


JOIN_VERTICES_SQL = f"""
WITH {_GRAPH_SQL}
SELECT a.vertex_id, x.vertex_id IS NOT NULL AS matched,
       a.points::BIGINT + CASE WHEN x.vertex_id IS NULL THEN 0 ELSE x.points END AS joined_points,
       a.points::BIGINT + x.points AS outer_points
FROM accounts a LEFT JOIN exported x ON a.vertex_id = x.vertex_id"""


def collect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every account's neighbour ids and names for each edge direction.

    Each account has ``out``, ``in`` and ``either`` rows, with one entry per edge, sorted by id. Lists are
    not truncated, so row size grows with vertex degree; use ``neighbor_pages`` for bounded rows.
    """
    adjacency_lists = neighbors.collect_neighbors(
        _graph_with_names(spark, data_dir), defaults=_UNDECLARED
    )
    return with_dataset_column_names(
        adjacency_lists.select(
            "id",
            "direction",
            col("neighbors.id").alias("neighbor_ids"),
            col("neighbors.name").alias("neighbor_names"),
        )
    )


_ADJACENT_SQL = """
adjacent AS (
    SELECT src_id AS vertex_id, unnest(['out', 'either']) AS direction, tgt_id AS id, tgt_name AS name FROM triplets
    UNION ALL SELECT tgt_id, unnest(['in', 'either']), src_id, src_name FROM triplets
)"""
COLLECT_NEIGHBORS_SQL = f"""
WITH {_GRAPH_SQL}, {_ADJACENT_SQL},
lists AS (
    SELECT vertex_id, direction, list(id ORDER BY id) AS ids, list(name ORDER BY id) AS names
    FROM adjacent GROUP BY 1, 2
)
SELECT vertex_id, direction, coalesce(ids, []) AS neighbor_ids, coalesce(names, []) AS neighbor_names
FROM (SELECT vertex_id, unnest(['out', 'in', 'either']) AS direction FROM everyone)
LEFT JOIN lists USING (vertex_id, direction)"""


def neighbor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's neighbours in pages of 100 to bound row size for high-degree vertices.

    Each neighbour appears once per direction, sorted by id. ``edge_counts`` holds the number of edges to
    each neighbour.
    """
    pages = neighbors.paginate_neighbors(
        _graph_with_names(spark, data_dir), page_size=100, defaults=_UNDECLARED
    )
    return with_dataset_column_names(
        pages.select(
            "id",
            "direction",
            "page",
            col("entries.neighbor.id").alias("neighbor_ids"),
            col("entries.neighbor.name").alias("neighbor_names"),
            col("entries.n_edges").alias("edge_counts"),
        )
    )


NEIGHBOR_PAGES_SQL = f"""
WITH {_GRAPH_SQL}, {_ADJACENT_SQL},
entries AS (
    SELECT vertex_id, direction, id, name, count(*) AS n,
           (row_number() OVER (PARTITION BY vertex_id, direction ORDER BY id) + 99) // 100 AS page
    FROM adjacent GROUP BY 1, 2, 3, 4
)
SELECT vertex_id, direction, page, list(id ORDER BY id) AS neighbor_ids, list(name ORDER BY id) AS neighbor_names,
       list(n ORDER BY id) AS edge_counts
FROM entries GROUP BY 1, 2, 3"""


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's edges to accounts with more points, with the sum and maximum of those points.

    Uses ``Graph.aggregate_messages``: every edge sends the higher endpoint's points to the endpoint with
    fewer points. Accounts that receive no messages are omitted.
    """
    src_points = col("src.points")
    dst_points = col("dst.points")
    aggregated = read_contact_graph(spark, data_dir).aggregate_messages(
        to_src=when(dst_points > src_points, dst_points),
        to_dst=when(src_points > dst_points, src_points),
        n_messages=count("*"),
        total_points=F.sum("message"),
        max_points=F.max("message"),
    )
    return with_dataset_column_names(aggregated)


AGGREGATE_MESSAGES_SQL = f"""
WITH {_GRAPH_SQL}
SELECT CASE WHEN src_points < tgt_points THEN src_id ELSE tgt_id END AS vertex_id, count(*) AS n_messages,
       sum(greatest(src_points, tgt_points))::BIGINT AS total_points,
       max(greatest(src_points, tgt_points)) AS max_points
FROM triplets WHERE src_points <> tgt_points GROUP BY 1"""


def map_graph_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Python functions over Arrow batches to emit vertex name lengths and a debit and credit per weight.

    This is the fallback for logic that cannot be written as a column expression. A function may yield any
    number of rows, and ``element`` identifies which function produced each row.
    """
    graph = read_contact_graph(spark, data_dir)
    schema = "vertex_id bigint, amount bigint"
    name_lengths = graph.map_vertices(name=col("name")).map_vertex_batches(
        _emit_name_lengths, schema
    )
    signed_weights = graph.map_edges(weight=col("weight")).map_edge_batches(
        _emit_edge_weights, schema
    )
    return name_lengths.select(lit("vertex").alias("element"), "*").union(
        signed_weights.select(lit("edge"), "*")
    )


MAP_GRAPH_PARTITIONS_SQL = f"""
WITH {_GRAPH_SQL}
SELECT 'vertex' AS element, vertex_id, length(name) AS amount FROM accounts WHERE name IS NOT NULL
UNION ALL SELECT 'edge', unnest([src_id, tgt_id]), unnest([-(weight::BIGINT), weight])
FROM graph_edges WHERE weight IS NOT NULL"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every vertex with the lowest id in its connected component, ignoring edge direction.

    Vertices with the same ``component`` are connected by a path. An isolated vertex is its own component.
    """
    graph = read_contact_graph(spark, data_dir)
    labels = components.connected_components(graph.edges, vertices=graph.vertices)
    return with_dataset_column_names(labels.select("id", "component"))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every vertex with the lowest id in its strongly connected component.

    Vertices with the same ``component`` are mutually reachable, directly or indirectly. A vertex that is
    not on a cycle is its own component.
    """
    graph = read_contact_graph(spark, data_dir)
    labels = strong_components.strongly_connected_components(
        graph.edges, vertices=graph.vertices
    )
    return with_dataset_column_names(labels.select("id", "component"))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each vertex belongs to.

    This measures how many pairs of an account's neighbours are adjacent. Edge direction, self-loops and
    parallel edges are ignored.
    """
    return with_dataset_column_names(
        triangles.triangle_count(read_contact_graph(spark, data_dir))
    )


TRIANGLE_COUNT_SQL = f"""
WITH {_GRAPH_SQL},
links AS MATERIALIZED (
    SELECT DISTINCT least(src_id, tgt_id) AS a, greatest(src_id, tgt_id) AS b FROM graph_edges WHERE a <> b
),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS corner
    FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b
)
SELECT vertex_id, count(corner) AS n_triangles FROM everyone LEFT JOIN corners ON corner = vertex_id GROUP BY 1"""


def pregel_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted shortest paths with Pregel from the lowest account id that has an outgoing edge.

    Weights are costs, and edges with a null or negative weight are ignored. ``hops`` is the fewest edges
    on any minimum-cost path. Unreachable vertices have null results.
    """
    graph = read_contact_graph(spark, data_dir)
    source_id = graph.edges.agg(F.min("src")).first()[0]
    return with_dataset_column_names(pregel.shortest_paths(graph, source_id))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every vertex to within 1% of its true value.

    Ten iterations are enough to order the top-ranked vertices, but not for the values to converge. This
    iterates until the error bound is within tolerance for every vertex.
    """
    graph = read_contact_graph(spark, data_dir)
    return with_dataset_column_names(
        pagerank.converged_pagerank(
            graph.edges, vertices=graph.vertices, tolerance=0.01
        )
    )


def _graph_from_edges(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_edges(dataset.read_contacts(spark, data_dir))


def _graph_with_names(spark: SparkSession, data_dir: str) -> Graph:
    return read_contact_graph(spark, data_dir).map_vertices(name=col("name"))


def _emit_name_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        named = batch.filter(batch["name"].is_valid())
        yield pa.record_batch(
            {
                "vertex_id": named["id"],
                "amount": pc.utf8_length(named["name"]).cast("int64"),
            }
        )


def _emit_edge_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weighted = batch.filter(batch["weight"].is_valid())
        weight = weighted["weight"].cast("int64")
        yield pa.record_batch(
            {"vertex_id": weighted["src"], "amount": pc.negate(weight)}
        )
        yield pa.record_batch({"vertex_id": weighted["dst"], "amount": weight})


def _union_left_and_inner(left_joined: DataFrame) -> DataFrame:
    """Return all left join rows, plus a copy of the matched rows tagged as the inner join result."""
    join_kinds = when(col("matched"), lit(["inner", "left"])).otherwise(lit(["left"]))
    return left_joined.withColumn("join_kind", explode(join_kinds))
