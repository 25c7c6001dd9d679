"""Load raw archives into Parquet tables. Rejected lines go to a quarantine table with the rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.times import created_period_start
from threadloom.graph.property_graph import Graph
from threadloom.jobs.quarantine import write_with_quarantine
from threadloom.operators import records
from threadloom.operators.submissions import POST_SUMMARY_SCHEMA, filter_json_objects
from threadloom.schema import COMMENT_SCHEMA
from threadloom.sources.archives import read_archives, read_lines, write_lines
from threadloom.sources.edge_list import parse_edge_list
from threadloom.sources.inferred import read_with_inferred_schema
from threadloom.sources.scratch import allocate_scratch_path
from threadloom.sources.tables import prepare_output_paths, write_table


def convert_archives(
    spark: SparkSession,
    archive_dir: str,
    table_path: str,
    quarantine_path: str,
    replace: bool = False,
) -> DataFrame:
    """Convert all archives in a directory into one typed comment table, partitioned by UTC month."""
    lines = read_archives(spark, archive_dir)
    prepare_output_paths(spark, table_path, quarantine_path, replace=replace)
    parsed = records.parse_records(lines, COMMENT_SCHEMA).withColumn(
        "month_start", created_period_start("month")
    )
    write_with_quarantine(
        parsed,
        table_path,
        quarantine_path,
        columns=COMMENT_SCHEMA.names,
        partition_by="month_start",
        # Rebalance so that a small partition becomes one file and a large one is split across tasks as needed.
        arrange=lambda df: df.hint("rebalance", "month_start"),
    )
    return spark.read.schema(
        parsed.select(*COMMENT_SCHEMA.names, "month_start").schema
    ).parquet(table_path)


def convert_submissions(
    spark: SparkSession, source_path: str, table_path: str, replace: bool = False
) -> DataFrame:
    """Convert the JSON objects in a file or directory to Parquet, inferring the schema from all of them."""
    lines = read_lines(spark, source_path)
    prepare_output_paths(spark, table_path, replace=replace)
    # Infer from valid lines only, so that truncated or concatenated lines cannot add fields to the schema.
    valid_lines_path = allocate_scratch_path(spark, "objects")
    write_lines(filter_json_objects(lines), valid_lines_path)
    return write_table(
        read_with_inferred_schema(spark, valid_lines_path, POST_SUMMARY_SCHEMA),
        table_path,
    )


def quarantine_rejected_lines(
    lines: DataFrame, quarantine_path: str, replace: bool = False
) -> DataFrame:
    """Quarantine the lines that a keyed load would reject, without loading any records."""
    return write_table(
        records.get_rejected_lines(records.parse_keyed_comments(lines)),
        quarantine_path,
        replace=replace,
    )


def load_edge_list(
    spark: SparkSession, source_path: str, quarantine_path: str, replace: bool = False
) -> Graph:
    """Load a graph from a file or directory of ``src dst`` lines. Vertices are derived from the edge endpoints."""
    edges, rejected_lines = parse_edge_list(read_lines(spark, source_path))
    write_table(rejected_lines, quarantine_path, replace=replace)
    return Graph.from_edges(edges)
