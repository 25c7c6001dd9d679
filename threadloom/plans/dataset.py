"""Read the tables of a dataset directory with the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.graph.property_graph import Graph
from threadloom.operators.partitioning import repartition_if_small
from threadloom.operators.ranking import first_per_key
from threadloom.operators.terms import build_search_vocabulary
from threadloom.sources.tables import read_table


def comments_path(data_dir: str) -> str:
    """Return the path to the comment table."""
    return f"{data_dir}/forum_comments.parquet"


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comment table, which has one row per fetch of a comment."""
    return read_table(spark, data_dir, "forum_comments")


def read_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comment table, repartitioning small inputs for jobs that begin by tokenising every body."""
    return repartition_if_small(comments(spark, data_dir))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the monthly comment archives."""
    return repartition_if_small(read_table(spark, data_dir, "archive_lines"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary from the distinct tokens in the saved searches."""
    return build_search_vocabulary(read_table(spark, data_dir, "saved_searches"))


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored vertices as ``(id, name, role, points)``."""
    return _flatten_vertices(read_table(spark, data_dir, "graph_vertices"))


def read_exported_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the raw vertex export, keeping the first record for each vertex."""
    return _flatten_vertices(
        first_per_key(
            read_table(spark, data_dir, "vertex_feed"), ["vertex_id"], ["record_id"]
        )
    )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges between accounts as ``(src, dst, relation, weight)``."""
    return read_table(spark, data_dir, "graph_edges").withColumnsRenamed(
        {"src_id": "src", "tgt_id": "dst"}
    )


def read_contact_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the stored accounts and their contacts as a graph."""
    return Graph(read_accounts(spark, data_dir), read_contacts(spark, data_dir))


def with_dataset_column_names(df: DataFrame) -> DataFrame:
    """Rename graph columns to match the dataset schema."""
    return df.withColumnsRenamed({"id": "vertex_id", "src": "src_id", "dst": "tgt_id"})


def _flatten_vertices(vertices: DataFrame) -> DataFrame:
    return vertices.select(vertices["vertex_id"].alias("id"), "attr.*")
