"""Schemas for comments, recommendation requests and the tables in a dataset directory."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# All known comment fields. ``created_utc`` and ``edited`` are strings because archives mix quoted numbers,
# unquoted numbers and booleans in them; ``functions.times`` parses them into timestamps.
COMMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("parent_id", StringType()),
        StructField("link_id", StringType()),
        StructField("subreddit", StringType()),
        StructField("subreddit_id", StringType()),
        StructField("author", StringType()),
        StructField("author_flair_css_class", StringType()),
        StructField("author_flair_text", StringType()),
        StructField("body", StringType()),
        StructField("created_utc", StringType()),
        StructField("retrieved_on", LongType()),
        StructField("score", IntegerType()),
        StructField("ups", IntegerType()),
        StructField("downs", IntegerType()),
        StructField("gilded", IntegerType()),
        StructField("controversiality", IntegerType()),
        StructField("score_hidden", BooleanType()),
        StructField("archived", BooleanType()),
        StructField("edited", StringType()),
        StructField("distinguished", StringType()),
        StructField("likes", BooleanType()),
        StructField("num_reports", IntegerType()),
    ]
)

# Primary key and 18-column schema of the keyed table.
COMMENT_KEY = ("subreddit_id", "id")
_KEYED_EXCLUDED_FIELDS = {
    "author_flair_css_class",
    "author_flair_text",
    "edited",
    "likes",
    "num_reports",
}
KEYED_COMMENT_SCHEMA = StructType(
    [
        COMMENT_SCHEMA[name]
        for name in [
            "id",
            *sorted(set(COMMENT_SCHEMA.names) - _KEYED_EXCLUDED_FIELDS - {"id"}),
        ]
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("favourites", ArrayType(StringType())),
    ]
)

_ACCOUNT_SCHEMA = (
    "vertex_id bigint, attr struct<name: string, role: string, points: int>"
)

# The columns that queries read from each table. Stored tables may have additional columns.
TABLE_SCHEMAS: dict[str, StructType | str] = {
    "forum_comments": COMMENT_SCHEMA,
    "archive_lines": "line_id bigint, file_name string, line_text string",
    "archive_list": "entry_no bigint, file_name string",
    "submission_lines": "line_id bigint, line_text string",
    "edge_lines": "line_id bigint, line_text string",
    "saved_searches": "search_id bigint, query_text string, match_all boolean, min_ups int, min_gilded int",
    "recommend_requests": REQUEST_SCHEMA,
    "sentiment_replies": "call_id bigint, comment_id string, reply_text string",
    "sentiment_words": "word string, valence int",
    "graph_vertices": _ACCOUNT_SCHEMA,
    "vertex_feed": f"record_id bigint, {_ACCOUNT_SCHEMA}",
    "graph_edges": "src_id bigint, tgt_id bigint, relation string, weight int",
}


def string_schema(*names: str) -> StructType:
    """Build a new schema of string fields. When parsing JSON, a string field accepts any value."""
    return StructType([StructField(name, StringType()) for name in names])
