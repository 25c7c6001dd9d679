"""DuckDB CTEs and SQL expression builders shared across queries."""

from pyspark.sql.types import StructType

LATEST_COMMENTS_CTE = """
latest AS (
    SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)"""

REPLY_PAIRS_CTE = """
pairs AS MATERIALIZED (
    SELECT p.subreddit, r.author AS src, p.author AS dst, r.score, p.body AS parent_body
    FROM forum_comments p JOIN forum_comments r ON p.name = r.parent_id
),
live_pairs AS (SELECT * FROM pairs WHERE src <> '[deleted]' AND dst <> '[deleted]')"""


def tokens(column: str) -> str:
    """Return SQL that splits a text column into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower(coalesce({column}, '')), '[\p{{L}}\p{{N}}]+(?:''[\p{{L}}\p{{N}}]+)*')"


def epoch_seconds(column: str) -> str:
    """Return SQL that parses a string column as epoch seconds, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,10}}') THEN ({column})::BIGINT END"


def utc_date(column: str) -> str:
    """Return SQL that converts an epoch-seconds string to a UTC date, yielding null if invalid."""
    return f"(DATE '1970-01-01' + ({epoch_seconds(column)} // 86400)::INT)"


def sort_score(column: str) -> str:
    """Return SQL that rounds a score to a whole number of millionths, for use as a sort key."""
    return f"floor({column} * 1e6 + 0.5001)"


def json_object(column: str) -> str:
    """Return SQL that yields the column value if it is a single valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]') THEN {column} END"


SEARCH_TERMS_CTE = f"terms AS (SELECT DISTINCT unnest({tokens('query_text')}) AS term FROM saved_searches)"

LISTED_ARCHIVES_CTE = "listed AS (SELECT file_name, max(entry_no) AS placement FROM archive_list WHERE file_name <> '' GROUP BY 1)"

RECORDS_CTE = f"""
objects AS MATERIALIZED (SELECT *, {json_object('line_text')} AS doc FROM archive_lines),
records AS (SELECT * FROM objects WHERE (doc ->> 'id') IS NOT NULL)"""


def typed_fields(schema: StructType) -> str:
    """Return a select list that extracts each field from the JSON column ``doc`` and casts it to its schema type."""
    return ", ".join(
        f"TRY_CAST(doc ->> '{f.name}' AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    )


def fields_match_schema(schema: StructType) -> str:
    """Return a SQL predicate that each integer and boolean field of ``doc`` is null, or well typed and in range."""
    json_types = {
        "int": "'BIGINT', 'UBIGINT'",
        "bigint": "'BIGINT', 'UBIGINT'",
        "boolean": "'BOOLEAN'",
    }
    return " AND ".join(
        f"((doc ->> '{field.name}') IS NULL OR json_type(doc, '{field.name}') IN ({json_types[sql_type]})"
        f" AND TRY_CAST(doc ->> '{field.name}' AS {sql_type}) IS NOT NULL)"
        for field in schema
        if (sql_type := field.dataType.simpleString()) in json_types
    )


def pagerank(edges: str, iterations: int = 10, initial_rank: float = 0.15) -> str:
    """Return CTEs that compute ``ranks(graph, author, pagerank)`` from a ``(graph, src, dst, weight)`` edge query."""
    iteration_ctes = "".join(f"""
rank_{i + 1} AS MATERIALIZED (
    SELECT graph, author, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(inflow, 0) AS pagerank
    FROM rank_0 LEFT JOIN (
        SELECT s.graph, dst AS author, sum(pagerank * share) AS inflow
        FROM shares s JOIN rank_{i} r ON r.graph = s.graph AND r.author = src GROUP BY 1, 2
    ) USING (graph, author)
),""" for i in range(iterations))
    return f"""
edges(graph, src, dst, weight) AS MATERIALIZED ({edges}),
shares AS MATERIALIZED (SELECT *, weight / sum(weight) OVER (PARTITION BY graph, src) AS share FROM edges),
rank_0 AS MATERIALIZED (
    SELECT DISTINCT graph, unnest([src, dst]) AS author, {initial_rank}::DOUBLE AS pagerank FROM edges
),{iteration_ctes}
ranks AS (SELECT * FROM rank_{iterations})"""
