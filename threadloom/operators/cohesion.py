"""Connectivity and cohesion metrics for each community's reply graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, try_divide

from threadloom.functions.numbers import zero_if_null
from threadloom.graph.components import connected_components
from threadloom.graph.triangles import link_degrees, list_triangles, undirected_links
from threadloom.sources.scratch import materialize

_GROUP_COLUMNS = ["subreddit"]


def find_author_components(edges: DataFrame) -> DataFrame:
    """Return each author's connected ``component`` and its size, per community."""
    components = connected_components(
        materialize(edges.select(*_GROUP_COLUMNS, "src", "dst")), by=_GROUP_COLUMNS
    )
    return components.withColumnRenamed("id", "author")


def community_cohesion(edges: DataFrame) -> DataFrame:
    """Count authors, links, mutual links and triangles per community.

    ``transitivity`` is the fraction of length-two paths that form a triangle, or null if there are no such paths.
    """
    links = materialize(undirected_links(edges, _GROUP_COLUMNS))
    degrees = materialize(link_degrees(links, _GROUP_COLUMNS))
    degree = col("degree").cast("double")
    author_stats = degrees.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("n_authors"), F.sum(degree * (degree - 1) / 2).alias("n_paths")
    )
    link_counts = links.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("n_links"), count_if("mutual").alias("n_mutual")
    )
    triangle_counts = (
        list_triangles(links, degrees, _GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum(size("apexes")).alias("found"))
    )
    return (
        author_stats.join(link_counts, _GROUP_COLUMNS)
        .join(triangle_counts, _GROUP_COLUMNS, "left")
        .withColumn("n_triangles", zero_if_null("found"))
        .withColumn("transitivity", try_divide(3 * col("n_triangles"), "n_paths"))
        .drop("found", "n_paths")
    )
