"""Tests for archives, tables, scratch storage and text exports."""

import ast
import bz2
import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, when
from pyspark.sql.types import StructType

from tests.helpers import archive_lines, assert_rows, get_final_plan, rows, make_df
from threadloom.session import configured
from threadloom.sources import archives, files, tuple_text
from threadloom.sources.batches import BatchTable
from threadloom.sources.edge_list import parse_edge_list
from threadloom.sources.keyed import KeyedTable, keep_latest_by
from threadloom.sources.scratch import (
    Snapshot,
    get_checkpoint_dir,
    scratch_scope,
    write_snapshot,
)
from threadloom.sources.tables import get_or_create_table, run_sql, write_table

ENTRY_SCHEMA = "part string, id string, version int, value string"


def keyed(spark, tmp_path, **options):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(ENTRY_SCHEMA),
        ["part", "id"],
        **options,
    )


def test_archives_round_trip_special_characters_in_names_and_lines(spark, tmp_path):
    lines_by_file = {"rc 1+%41[x]*.bz2": ["b", "", "a\r", " é "], "a/b": ["z"]}
    archives.write_archives(
        archive_lines(spark, **lines_by_file), str(tmp_path / "all")
    )
    (tmp_path / "all" / "plain +%41.bz2").write_bytes(bz2.compress(b"one\ntwo\n"))
    lines_by_file["plain +%41.bz2"] = ["one", "two"]

    lines = (
        archives.read_archives(spark, str(tmp_path / "all"))
        .orderBy("line_id")
        .collect()
    )
    assert {
        name: [row.line_text for row in lines if row.file_name == name]
        for name in lines_by_file
    } == lines_by_file


def test_large_archive_is_split_across_tasks_and_preserves_line_order(spark, tmp_path):
    lines = [f"{n} {n * 2654435761 % 2**32:x}" if n % 7 else "" for n in range(60_000)]
    (tmp_path / "large.bz2").write_bytes(
        bz2.compress("".join(f"{line}\n" for line in lines).encode(), 1)
    )
    with archives.read_once(archives.read_archives(spark, str(tmp_path))) as lines_df:
        assert lines_df.select("line_id.offset").distinct().count() > 1
        assert lines_df.orderBy("line_id").toArrow()["line_text"].to_pylist() == lines


def test_reads_only_requested_archives(spark, tmp_path):
    (tmp_path / "good").write_text("text\n")
    (tmp_path / "broken.gz").write_text("made up for the test: not gzip")
    assert rows(
        archives.read_archives(spark, str(tmp_path), ["good", "absent"]), "line_text"
    ) == [("text",)]
    assert archives.read_archives(spark, str(tmp_path), []).count() == 0
    with pytest.raises(FileNotFoundError):
        archives.read_archives(spark, str(tmp_path / "mistyped"))


def test_manifest_deduplication_keeps_last_entry(spark, tmp_path):
    (tmp_path / "list").write_bytes(b"a\r\nb\n\na\nc")
    manifest_df = archives.listed_archives(
        archives.read_manifest(spark, str(tmp_path / "list"))
    )
    assert archives.collect_archive_names(manifest_df) == ["b", "a", "c"]


def test_table_overwrite_requires_replace_and_creates_backup(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(1), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), path)
    assert get_or_create_table(spark, path, lambda: spark.range(3)).count() == 1
    assert write_table(spark.range(2), path, replace=True).count() == 2
    assert len(list(tmp_path.glob("_backup-table-*/_SUCCESS"))) == 1


def test_sql_parameter_binding_prevents_injection(spark):
    names_df = make_df(spark, "name string", [("x' OR '1'='1",), ("other",)])
    actual_df = run_sql(
        spark,
        "SELECT * FROM people WHERE name = :name",
        {"people": names_df},
        {"name": "x' OR '1'='1"},
    )
    assert actual_df.count() == 1


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    with scratch_scope(spark):
        snapshot = write_snapshot(spark.range(5).where("id < 0"), n=count("*"))
        assert snapshot.totals == {"n": 0}
        assert snapshot.path.startswith(get_checkpoint_dir(spark)) and files.exists(
            spark, snapshot.path
        )
        Snapshot(snapshot.rows, {}, str(tmp_path)).discard()
    assert tmp_path.exists() and not files.exists(spark, snapshot.path)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        table.write_once(batch_id, spark.range(2))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(0, 0), (1, 0)]
    table.write_once(1, spark.range(1))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(str(tmp_path)))
        == [(0, 0), (0, 1), (1, 0)]
    )


@pytest.mark.usefixtures("either_table_size")
def test_upserts_keep_latest_version_before_and_after_compaction(spark, tmp_path):
    table = keyed(spark, tmp_path, merge=keep_latest_by("version"), buckets=2)
    assert rows(table.read()) == []
    table.upsert(make_df(spark, ENTRY_SCHEMA, [("p", key, 2, "old") for key in "abcd"]))
    changes = [
        ("p", "a", 3, "new"),
        ("p", "b", None, "stale"),
        ("p", "c", 3, None),
        ("q", "a", 1, "other"),
    ]
    table.upsert(make_df(spark, ENTRY_SCHEMA, changes))
    table.upsert(
        make_df(spark, ENTRY_SCHEMA, [("p", "a", 9, "repeated batch")]), batch=1
    )

    unchanged = [("p", "b", 2, "old"), ("p", "d", 2, "old")]
    expected = sorted(
        [*unchanged, ("p", "a", 3, "new"), ("p", "c", 3, None), ("q", "a", 1, "other")]
    )
    assert rows(table.read()) == expected
    assert rows(table.where(col("value") == "old")) == unchanged
    assert rows(table.lookup("p", "a")) == expected[:1]
    table.compact()
    assert rows(table.read()) == expected and "Exchange" not in get_final_plan(
        table.read()
    )
    table.upsert(make_df(spark, ENTRY_SCHEMA, [("q", "a", 1, "later")]))
    assert rows(table.lookup("q")) == [("q", "a", 1, "later")]


def test_merging_runs_counts_each_upsert_once_without_rewriting_older_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("threadloom.sources.keyed.MERGE_EVERY", 2)
    schema = StructType.fromDDL("id string, n bigint")
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        lambda df, key_cols: df.groupBy(*key_cols).agg(F.sum("n").alias("n")),
    )
    for batch_id in range(7):
        table.upsert(make_df(spark, schema, [("a", 2**batch_id)]))
        if batch_id == 2:
            table.compact()
        assert rows(table.read()) == [("a", 2 ** (batch_id + 1) - 1)]
    input_dirs = {
        "/".join(Path(file).parts[-4:-2]) for file in table.read().inputFiles()
    }
    assert input_dirs == {"compacted/batch=3", "runs/batch=5", "changes/batch=6"}
    assert rows(spark.read.parquet(str(tmp_path / "runs" / "batch=5")), "n") == [
        (16 + 32,)
    ]


def test_lookup_reads_only_matching_bucket(spark, tmp_path):
    keyed(spark, tmp_path, buckets=5).upsert(
        make_df(spark, ENTRY_SCHEMA, [(f"p{n}", "a", n, "") for n in range(40)])
    )
    target_bucket = (
        spark.read.parquet(str(tmp_path / "changes"))
        .where("part = 'p7'")
        .first()
        .bucket
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != f"bucket={target_bucket}":
            file.write_text("made up for the test: unreadable")
    assert rows(keyed(spark, tmp_path, buckets=99).lookup("p7")) == [("p7", "a", 7, "")]


def test_bucket_count_scales_with_write_size_and_file_key_ranges_are_disjoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("threadloom.sources.buckets.BYTES_PER_BUCKET", 50_000)
    table = keyed(spark, tmp_path)
    partition_key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    entries_df = (
        spark.range(20_000)
        .select(partition_key, md5(F.hex("id")), "id", lit("old"))
        .toDF(*table.schema.names)
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(write_snapshot(entries_df).rows)
    table.upsert(
        write_snapshot(
            entries_df.where("version = 7").withColumn("value", lit("new"))
        ).rows
    )
    large_write_buckets, small_write_buckets = (
        len(list(tmp_path.glob(f"changes/batch={batch_id}/bucket=*")))
        for batch_id in (0, 1)
    )
    assert (
        large_write_buckets >= 16
        and small_write_buckets == 1
        and rows(table.lookup("7"), "value") == [("new",)]
    )

    hot_key_df = spark.read.parquet(str(tmp_path / "changes")).where("part = 'hot'")
    key_ranges = rows(
        hot_key_df.groupBy("_metadata.file_name")
        .agg(F.min("id"), F.max("id"))
        .drop("file_name")
    )
    assert len(key_ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in zip(key_ranges, key_ranges[1:])
    )


def test_only_searchable_columns_get_bloom_filters(spark, tmp_path):
    table = keyed(spark, tmp_path, buckets=1, searchable=["value"])
    table.upsert(
        make_df(
            spark, ENTRY_SCHEMA, [("p", f"id{n}", n, f"value {n}") for n in range(500)]
        )
    )
    column_chunks = duckdb.execute(
        "SELECT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL",
        [f"{tmp_path}/**/*.parquet"],
    )
    assert column_chunks.fetchall() == [("value",)]
    assert rows(table.where(col("value") == "value 7"), "id") == [("id7",)]


def test_interaction_lines_round_trip_special_characters(spark, tmp_path):
    names = [
        "plain",
        "d'Art, \\o",
        'say "hi")',
        "two\nlines\r",
        "é峰🙂",
        "",
        " [x] ",
        " ",
    ]
    counts = [(name, name[::-1], 2**40 + n) for n, name in enumerate(names)]
    output_dir = tmp_path / "counts"
    tuple_text.write_interactions(
        make_df(spark, "author string, subreddit string, n_comments long", counts),
        str(output_dir),
    )
    assert_rows(tuple_text.read_interactions(spark, str(output_dir)), counts)
    text = "".join(part_file.read_text() for part_file in output_dir.glob("part-*"))
    assert sorted(map(ast.literal_eval, text.split("\n")[:-1])) == sorted(counts)


def test_interaction_lines_are_parsed_and_never_evaluated(spark, tmp_path):
    (tmp_path / "older").write_text("(u'ann', u'cats', 41.0)\n('bob', \"it's\", 2)\n")
    legacy_df = tuple_text.read_interactions(spark, str(tmp_path / "older"))
    assert rows(legacy_df) == [("ann", "cats", 41), ("bob", "it's", 2)]
    (tmp_path / "code").write_text("('ann', 'cats', 1 + 1)\n")
    with pytest.raises(PySparkException, match="not an interaction line"):
        tuple_text.read_interactions(spark, str(tmp_path / "code")).collect()


def test_large_community_ranks_are_sorted_across_part_files(spark, tmp_path):
    ranks = [("big", f"a,{n}", n * 37 % 500 / 8) for n in range(500)] + [
        ("../it's", "b\nc", 1.0)
    ]
    tuple_text.write_ranks(
        make_df(spark, "subreddit string, author string, pagerank double", ranks),
        f"{tmp_path}/r",
    )

    def read_lines(directory: Path) -> list[str]:
        return (
            b"".join(
                bz2.decompress(part_file.read_bytes())
                for part_file in sorted(directory.glob("*.bz2"))
            )
            .decode()
            .split()
        )

    escaped_dir, large_dir = sorted((tmp_path / "r").glob("subreddit=*"))
    assert len(list(large_dir.glob("*.bz2"))) > 1
    assert read_lines(large_dir) == [
        f"({rank},{name})"
        for _, name, rank in sorted(ranks[:-1], key=lambda row: row[2])
    ]
    assert read_lines(escaped_dir) == ["(1.0,b\\nc)"]


def test_invalid_partition_directory_names_are_hashed(spark, tmp_path):
    invalid_names = ["é" * 121, "%" * 81, "a\0b"]
    ranks = [(name, "ann", 1.0) for name in [*invalid_names, "%" * 80]]
    tuple_text.write_ranks(
        make_df(spark, "subreddit string, author string, pagerank double", ranks),
        f"{tmp_path}/r",
    )
    partition_values = {
        name for (name,) in rows(spark.read.text(f"{tmp_path}/r"), "subreddit")
    }
    assert partition_values == {
        "%" * 80,
        *(hashlib.sha256(name.encode()).hexdigest() for name in invalid_names),
    }


def test_parse_edge_list_handles_valid_skipped_and_invalid_lines(spark):
    valid_lines = ["1 2", "1 2", " \t-3\t \t004 extra ", f"{2**63 - 1} {-(2**63)}"]
    skipped_lines = ["", " \t", "# 1 2", "  #note"]
    invalid_lines = ["1", "1 x", "1 2x", "+1 2", "1.0 2", "1,2", f"{2**63} 1", "١ ٢"]
    edges_df, rejected_df = parse_edge_list(
        make_df(
            spark,
            "line_text string",
            [(line,) for line in valid_lines + skipped_lines + invalid_lines],
        )
    )
    assert_rows(edges_df, [(1, 2, 1), (1, 2, 1), (-3, 4, 1), (2**63 - 1, -(2**63), 1)])
    assert_rows(rejected_df, [(line,) for line in invalid_lines])
