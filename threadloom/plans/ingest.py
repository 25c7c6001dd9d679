"""Query plans that ingest raw lines into tables, bulk batches and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct

from threadloom.functions.names import safe_partition_value, is_valid_name
from threadloom.jobs import documents, ingest, keyed_comments
from threadloom.jobs.field_index import FieldIndex
from threadloom.operators import line_profile
from threadloom.operators.comments import most_common_value
from threadloom.operators.partitioning import repartition_if_small
from threadloom.operators.submissions import post_summary
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.schema import COMMENT_SCHEMA, COMMENT_KEY, KEYED_COMMENT_SCHEMA
from threadloom.sources.archives import listed_archives, write_archives, write_lines
from threadloom.sources.bulk import read_bulk_batches
from threadloom.sources.scratch import allocate_scratch_path
from threadloom.sources.tables import read_table


def archive_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bzip2 archives into a typed comment table partitioned by month.

    JSON parsing is the slowest part of any analysis, so it is done once at ingestion. The result has one row
    per valid line, including duplicates, with the fields of ``schema.COMMENT_SCHEMA`` and ``month_start``
    (the UTC month of creation, or null if the timestamp cannot be parsed). Invalid lines are written to a
    quarantine table with a rejection reason.
    """
    work_dir = allocate_scratch_path(spark, "conversion")
    write_archives(read_table(spark, data_dir, "archive_lines"), f"{work_dir}/archives")
    return ingest.convert_archives(
        spark, f"{work_dir}/archives", f"{work_dir}/comments", f"{work_dir}/quarantine"
    )


ARCHIVE_TO_PARQUET_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT *, date_trunc('month', {sql.utc_date('created_utc')})::DATE AS month_start
FROM (SELECT {sql.typed_fields(COMMENT_SCHEMA)} FROM records WHERE {sql.fields_match_schema(COMMENT_SCHEMA)})"""


def submissions_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write submissions to Parquet with an inferred schema and return their common fields.

    The submission schema drifts over time, so the stored table has a column for every key in the input. The
    result has one row per line that is a JSON object. Fields that are missing or have the wrong type are null.
    """
    work_dir = allocate_scratch_path(spark, "submissions")
    write_lines(
        repartition_if_small(read_table(spark, data_dir, "submission_lines")),
        f"{work_dir}/lines",
    )
    return post_summary(
        ingest.convert_submissions(spark, f"{work_dir}/lines", f"{work_dir}/posts")
    )


SUBMISSIONS_TO_PARQUET_SQL = f"""
WITH objects AS MATERIALIZED (SELECT {sql.json_object('line_text')} AS doc FROM submission_lines)
SELECT doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'subreddit' AS subreddit,
       doc ->> 'author' AS author, doc ->> 'title' AS title,
       TRY_CAST(doc ->> 'score' AS BIGINT) AS score, TRY_CAST(doc ->> 'is_self' AS BOOLEAN) AS is_self,
       TRY_CAST(doc ->> 'upvote_ratio' AS DOUBLE) AS upvote_ratio,
       {sql.epoch_seconds("doc ->> 'created_utc'")} AS created_utc,
       TRY_CAST(doc ->> '$.media.embed.width' AS BIGINT) AS media_width,
       CASE WHEN json_type(doc, 'report_reasons') = 'ARRAY'
            THEN json_array_length(doc, 'report_reasons')::INT END AS n_report_reasons
FROM objects WHERE doc IS NOT NULL"""


def keyed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manifest's bzip2 archives into a table keyed by community id and comment id.

    The table serves lookups, so it holds one row per key, with the fields of ``schema.KEYED_COMMENT_SCHEMA``.
    Archives later in the manifest take precedence. Within an archive, the most recently fetched record is kept.
    Unlisted archives are not read, and rejected lines are quarantined.
    """
    work_dir = allocate_scratch_path(spark, "keyed-load")
    manifest = _stage_archives(spark, data_dir, f"{work_dir}/archives")
    return keyed_comments.load_archives(
        manifest,
        f"{work_dir}/archives",
        f"{work_dir}/comments",
        f"{work_dir}/quarantine",
    ).read()


KEYED_TABLE_LOAD_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.LISTED_ARCHIVES_CTE}
SELECT {sql.typed_fields(KEYED_COMMENT_SCHEMA)} FROM records JOIN listed USING (file_name)
WHERE subreddit_id IS NOT NULL AND {sql.fields_match_schema(KEYED_COMMENT_SCHEMA)}
QUALIFY row_number() OVER (
    PARTITION BY subreddit_id, id ORDER BY placement DESC, retrieved_on DESC NULLS LAST, line_text DESC
) = 1"""


def keyed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest's archives into the keyed table in two incremental runs, then compact it.

    The result matches ``keyed_table_load``. After compaction, the table is read with a plain scan instead of
    merging the two runs on read.
    """
    work_dir = allocate_scratch_path(spark, "keyed-compaction")
    manifest = _stage_archives(spark, data_dir, f"{work_dir}/archives")
    in_second_run = col("entry_no") > lit(manifest.agg(avg("entry_no")).first()[0])
    for entries in (manifest.where(~in_second_run), manifest.where(in_second_run)):
        table = keyed_comments.load_archives(
            entries,
            f"{work_dir}/archives",
            f"{work_dir}/comments",
            f"{work_dir}/quarantine",
        )
    table.compact()
    return table.read()


KEYED_TABLE_COMPACTION_SQL = KEYED_TABLE_LOAD_SQL


def bulk_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the manifest's archives as bulk-upload batches for a search index, and read them back.

    Bulk indexing is much faster than indexing documents individually. Each batch file holds up to 5,000
    records from one archive, each preceded by its index action line. The result has one row per exported
    record, with its batch, action target and original line.
    """
    work_dir = allocate_scratch_path(spark, "bulk-export")
    manifest = read_table(spark, data_dir, "archive_list")
    archive_reader = documents.make_table_archive_reader(
        repartition_if_small(read_table(spark, data_dir, "archive_lines"), "file_name")
    )
    documents.export_bulk(
        manifest,
        archive_reader,
        f"{work_dir}/batches",
        f"{work_dir}/quarantine",
        index_name="comments",
    )
    return read_bulk_batches(spark, f"{work_dir}/batches", listed_archives(manifest))


def resumable_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest's archives into a document store in two runs, the second resuming the first.

    A load can take days, so each archive is marked complete once its documents are stored. Archives are loaded
    in reverse manifest order so that recent comments are searchable first, and later writes overwrite earlier
    ones. The result has the last-written ``source_line`` and its archive for each ``doc_id``.
    """
    store_path = allocate_scratch_path(spark, "documents")
    manifest = read_table(spark, data_dir, "archive_list")
    archive_reader = documents.make_table_archive_reader(
        dataset.archive_lines(spark, data_dir)
    )
    documents.load_documents(
        manifest, archive_reader, store_path, archives_per_step=1, max_steps=1
    )
    documents.load_documents(manifest, archive_reader, store_path)
    return documents.read_stored_documents(spark, store_path)


RESUMABLE_INDEX_LOAD_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.LISTED_ARCHIVES_CTE}
SELECT doc ->> 'id' AS doc_id, file_name, line_text AS source_line FROM records JOIN listed USING (file_name)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY placement, line_id DESC) = 1"""


def archive_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every field of the records in the manifest's archives and return the postings.

    This makes comments searchable by author, flair, score or any key added later, as well as by body. The indexed
    records match ``resumable_index_load``, and invalid lines are quarantined. The result has one row per
    ``field``, ``term`` and ``doc_id``, with the term frequency as ``tf``. Strings are tokenised, numbers and
    booleans are indexed verbatim as single terms, and other values are skipped.
    """
    index = FieldIndex(spark, allocate_scratch_path(spark, "field-index"))
    archive_reader = documents.make_table_archive_reader(
        dataset.archive_lines(spark, data_dir)
    )
    index.index_archives(read_table(spark, data_dir, "archive_list"), archive_reader)
    return index.postings()


ARCHIVE_TO_SEARCH_INDEX_SQL = f"""
WITH winners AS MATERIALIZED ({RESUMABLE_INDEX_LOAD_SQL}),
fields AS (
    SELECT doc_id, entry.key AS field, entry.type AS kind, entry.value ->> '$' AS content
    FROM winners, json_each(source_line) entry
    QUALIFY row_number() OVER (PARTITION BY doc_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT field, term, doc_id, count(*)::INT AS tf
FROM (
    SELECT *, unnest(CASE WHEN kind = 'VARCHAR' THEN {sql.tokens('content')} ELSE [content] END) AS term
    FROM fields WHERE kind NOT IN ('NULL', 'ARRAY', 'OBJECT')
) GROUP BY 1, 2, 3"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archive line that the keyed load would reject, with the rejection reason.

    Use this as a dry run before loading. ``reason`` is ``blank``, ``malformed``, ``no_id``, ``no_community``
    or ``bad_field``. The original line is preserved so that it can be repaired.
    """
    return ingest.quarantine_rejected_lines(
        dataset.archive_lines(spark, data_dir),
        allocate_scratch_path(spark, "quarantine"),
    )


REJECTED_LINES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT line_id, file_name, line_text,
       CASE WHEN regexp_full_match(line_text, '[ \\t]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'id') IS NULL THEN 'no_id'
            WHEN (doc ->> 'subreddit_id') IS NULL THEN 'no_community'
            WHEN NOT ({sql.fields_match_schema(KEYED_COMMENT_SCHEMA)}) THEN 'bad_field' END AS reason
FROM objects WHERE reason IS NOT NULL"""


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the archives, counting lines, records and upload batches per file.

    The result has one row per archive that has lines or is in the manifest, exposing both unlisted and missing
    archives. ``load_order`` is the archive's position in an index load. Unlisted archives have a null
    ``load_order`` and zero batches.
    """
    manifest_archives = listed_archives(read_table(spark, data_dir, "archive_list"))
    return line_profile.reconcile_manifest(
        dataset.archive_lines(spark, data_dir), manifest_archives
    )


INGEST_REPORT_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.LISTED_ARCHIVES_CTE},
ordered AS (SELECT file_name, row_number() OVER (ORDER BY placement DESC)::INT AS load_order FROM listed),
counts AS (SELECT file_name, count(*) AS lines, count(doc ->> 'id') AS ids FROM objects GROUP BY 1)
SELECT file_name, load_order IS NOT NULL AS listed, load_order,
       coalesce(lines, 0) AS n_lines, coalesce(ids, 0) AS n_records,
       CASE WHEN load_order IS NULL THEN 0 ELSE (n_records + 4999) // 5000 END AS n_batches
FROM counts FULL JOIN ordered USING (file_name)"""


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in raw comments and submissions to detect schema drift.

    The result has one row per dataset, top-level key and JSON type, with the count and ``share`` of matching
    lines. Keys with multiple types or a share below 1 need special handling in a typed table.
    """
    comments, submissions = (
        repartition_if_small(read_table(spark, data_dir, table_name)).select(
            lit(label).alias("dataset"), "line_text"
        )
        for label, table_name in (
            ("comments", "archive_lines"),
            ("submissions", "submission_lines"),
        )
    )
    return line_profile.json_key_profile(comments.union(submissions))


JSON_SCHEMA_PROFILE_SQL = f"""
WITH lines AS MATERIALIZED (
    SELECT 'comments' AS dataset, {sql.json_object('line_text')} AS doc FROM archive_lines
    UNION ALL SELECT 'submissions', {sql.json_object('line_text')} FROM submission_lines
),
objects AS (SELECT *, count(*) OVER (PARTITION BY dataset) AS n_objects FROM lines WHERE doc IS NOT NULL),
keys AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM objects)
SELECT dataset, json_key,
       CASE json_type(doc, '/' || json_key)
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(doc, '/' || json_key)) END AS json_kind,
       count(*) AS n_lines, count(*) / any_value(n_objects) AS share
FROM keys GROUP BY 1, 2, 3"""


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed comment table, then look up the largest community and the comment with the maximum key.

    ``lookup`` identifies which lookup returned each row. Each lookup reads only the hash bucket for its
    community id and skips row groups that cannot contain the key.
    """
    table = keyed_comments.load_comments(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "keyed")
    )
    top_community_id = most_common_value(table.read(), "subreddit_id")
    max_key = table.read().agg(F.max(struct(*COMMENT_KEY))).first()[0] or (None, None)
    return _union_labelled_lookups(
        community=keyed_comments.lookup_by_key(table, top_community_id),
        comment=keyed_comments.lookup_by_key(table, *max_key),
    )


_STORED_SQL = f"""
stored AS (
    SELECT {', '.join(KEYED_COMMENT_SCHEMA.names)} FROM forum_comments WHERE subreddit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subreddit_id, id ORDER BY retrieved_on DESC) = 1
)"""

LOOKUP_BY_KEY_SQL = f"""
WITH {_STORED_SQL}
SELECT 'community' AS lookup, * FROM stored
WHERE subreddit_id = (SELECT subreddit_id FROM stored GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL (SELECT 'comment', * FROM stored ORDER BY subreddit_id DESC, id DESC LIMIT 1)"""


def lookup_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed comment table, then look up the comments of the most active author and the largest thread.

    ``lookup`` identifies which lookup returned each row. Neither column is part of the key, so both lookups
    scan the table and use Bloom filters to skip row groups. Deleted accounts are never selected as the author.
    """
    table = keyed_comments.load_comments(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "keyed")
    )
    top_author = most_common_value(
        table.read().where(is_valid_name("author")), "author"
    )
    top_thread_id = most_common_value(table.read(), "link_id")
    return _union_labelled_lookups(
        author=keyed_comments.lookup_by_attribute(table, author=top_author),
        thread=keyed_comments.lookup_by_attribute(table, link_id=top_thread_id),
    )


LOOKUP_BY_ATTRIBUTE_SQL = f"""
WITH {_STORED_SQL}
SELECT 'author' AS lookup, * FROM stored WHERE author = (
    SELECT author FROM stored WHERE author <> '[deleted]' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
UNION ALL SELECT 'thread', * FROM stored WHERE link_id = (
    SELECT link_id FROM stored WHERE link_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)"""


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a graph from text files of ``src dst`` lines, and return its edges.

    Each line that starts with two integers becomes an edge of weight 1, including duplicates and self-loops.
    Blank lines and ``#`` comments are skipped, and all other lines are quarantined.
    """
    work_dir = allocate_scratch_path(spark, "edge-list")
    write_lines(read_table(spark, data_dir, "edge_lines"), f"{work_dir}/lines")
    return dataset.with_dataset_column_names(
        ingest.load_edge_list(
            spark, f"{work_dir}/lines", f"{work_dir}/quarantine"
        ).edges
    )


EDGE_LIST_LOAD_SQL = r"""
WITH lines AS (SELECT regexp_extract_all(line_text, '[^ \t]+') AS fields FROM edge_lines)
SELECT TRY_CAST(fields[1] AS BIGINT) AS src_id, TRY_CAST(fields[2] AS BIGINT) AS tgt_id, 1 AS weight FROM lines
WHERE regexp_full_match(fields[1], '-?[0-9]+') AND regexp_full_match(fields[2], '-?[0-9]+')
  AND src_id IS NOT NULL AND tgt_id IS NOT NULL"""


def _stage_archives(spark: SparkSession, data_dir: str, archive_dir: str) -> DataFrame:
    """Write the dataset's archive lines as bzip2 archives and return the manifest with the staged file names."""
    write_archives(read_table(spark, data_dir, "archive_lines"), archive_dir)
    return read_table(spark, data_dir, "archive_list").withColumn(
        "file_name", safe_partition_value("file_name")
    )


def _union_labelled_lookups(**lookups: DataFrame) -> DataFrame:
    first_df, second_df = (
        df.select(lit(label).alias("lookup"), "*") for label, df in lookups.items()
    )
    return first_df.union(second_df)
