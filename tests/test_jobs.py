"""End-to-end batch job tests, including restart behaviour. All malformed lines are synthetic."""

import bz2
import json
from collections import Counter
from datetime import date
from functools import partial

import pytest

from tests.helpers import (
    archive_lines,
    assert_rows,
    make_comment,
    comments,
    inject_write_failure,
    make_archive_line,
    rows,
    make_df,
)
from threadloom.jobs import documents, influence, ingest, keyed_comments
from threadloom.operators.submissions import post_summary
from threadloom.sources.archives import read_archives
from threadloom.sources.bulk import read_bulk_batches


def write_archives(archive_dir, **archives) -> str:
    archive_dir.mkdir(exist_ok=True)
    for name, lines in archives.items():
        (archive_dir / f"{name}.bz2").write_bytes(
            bz2.compress("".join(f"{line}\n" for line in lines).encode())
        )
    return str(archive_dir)


def manifest(spark, *file_names):
    return make_df(spark, "entry_no bigint, file_name string", enumerate(file_names))


def test_conversion_partitions_by_utc_month_and_quarantines_invalid_lines(
    spark, tmp_path
):
    new_year_line = make_archive_line("a", created_utc=1420070400)
    lines = [
        new_year_line,
        new_year_line,
        make_archive_line("b", created_utc="1420070399"),
        make_archive_line("c", created_utc="-1"),
    ]
    lines += [make_archive_line("d", likes=1), ""]
    paths = (
        write_archives(tmp_path / "in", any=lines),
        str(tmp_path / "table"),
        str(tmp_path / "quarantine"),
    )
    assert_rows(
        ingest.convert_archives(spark, *paths).select("id", "month_start"),
        [
            ("a", date(2015, 1, 1)),
            ("a", date(2015, 1, 1)),
            ("b", date(2014, 12, 1)),
            ("c", None),
        ],
    )
    assert (tmp_path / "table" / "month_start=2015-01-01").is_dir()
    assert rows(spark.read.parquet(paths[2]), "reason") == [("bad_field",), ("blank",)]
    assert rows(spark.read.parquet(paths[2]), "file_name", "line_text") == [
        ("any.bz2", ""),
        ("any.bz2", lines[-2]),
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "in",
        "quarantine",
        "table",
    ]
    with pytest.raises(FileExistsError):
        ingest.convert_archives(spark, *paths)


def test_submissions_keep_every_key_and_tolerate_mixed_types(spark, tmp_path):
    posts = [
        {
            "id": "a",
            "title": "x",
            "score": 5,
            "created_utc": 12,
            "media": {"embed": {"width": 640}},
            "is_self": True,
        },
        {
            "Title": "y",
            "score": "hidden",
            "created_utc": "34",
            "media": "none",
            "report_reasons": ["a", "b"],
        },
        {
            "id": 7,
            "score": 1.5,
            "created_utc": 56.0,
            "upvote_ratio": 1,
            "rare key.1": {"x": 1},
            "is_self": 0,
        },
        {
            "score": "37",
            "is_self": "true",
            "upvote_ratio": "0.5",
            "report_reasons": "[1]",
            "author": 1.50,
        },
    ]
    archive_dir = write_archives(
        tmp_path / "in",
        posts=[*map(json.dumps, posts), '{"cut": 1', '{"glued": 1}{}', "[]"],
    )
    submissions_df = ingest.convert_submissions(
        spark, archive_dir, str(tmp_path / "table")
    )
    assert set(submissions_df.columns) == {key for post in posts for key in post} - {
        "Title"
    } | {"Title_"}
    assert_rows(
        post_summary(submissions_df).drop("name", "subreddit"),
        [
            ("a", None, "x", 5, True, None, 12, 640, None),
            (None, None, None, None, None, None, 34, None, 2),
            ("7", None, None, None, None, 1.0, None, None, None),
            (None, "1.5", None, None, None, None, None, None, None),
        ],
    )


def test_submissions_with_duplicate_keys_empty_objects_and_empty_strings(
    spark, tmp_path
):
    lines = [
        '{"id":"a","score":1,"media_embed":{},"secure":{"x":{ }},"report_reasons":[1,2],"title":"{} \\"\\"","":""}',
        '{"id":"b","score":2,"score":3,"media":{"embed":{"width":"x","width":5}},"report_reasons":["",3]}',
        '{"id":"c","id":"d","is_self":1,"is_self":true,"media":{}}',
    ]
    submissions_df = ingest.convert_submissions(
        spark, write_archives(tmp_path / "in", posts=lines), str(tmp_path / "table")
    )
    assert rows(
        post_summary(submissions_df),
        "id",
        "title",
        "score",
        "is_self",
        "media_width",
        "n_report_reasons",
    ) == [
        ("a", '{} ""', 1, None, None, 2),
        ("b", None, 3, None, 5, 2),
        ("d", None, None, True, None, None),
    ]
    assert rows(
        submissions_df.where("id = 'a'").selectExpr(
            "to_json(media_embed)", "to_json(secure.x)"
        )
    ) == [("{}", "{}")]


@pytest.mark.usefixtures("either_table_size")
def test_keyed_load_follows_manifest_order_and_is_idempotent(spark, tmp_path):
    archive_dir = write_archives(
        tmp_path / "in",
        jan=[
            make_archive_line("a", body="placed later", retrieved_on=1, score=None),
            make_archive_line("b", body="jan"),
            "cut {",
        ],
        feb=[
            make_archive_line("a", body="feb", retrieved_on=9, score=5),
            make_archive_line("c", body="z", retrieved_on=None),
        ]
        + [make_archive_line("c", body="y"), make_archive_line("c", body="x")],
        mar=[
            make_archive_line("b", body="mar", retrieved_on=0, author="bob"),
            make_archive_line("b", subreddit_id="t5_dogs", body="moved"),
        ],
    )
    load = partial(
        keyed_comments.load_archives,
        archive_dir=archive_dir,
        table_path=str(tmp_path / "table"),
        quarantine_path=str(tmp_path / "quarantine"),
    )
    expected = [("a", "placed later", None), ("b", "jan", None), ("c", "y", None)]
    for _ in range(2):
        assert (
            rows(
                load(manifest(spark, "jan.bz2", "feb.bz2", "jan.bz2", None)).read(),
                "id",
                "body",
                "score",
            )
            == expected
        )

    table = load(manifest(spark, "mar.bz2"))
    assert rows(keyed_comments.lookup_by_key(table, "t5_cats"), "body") == [
        ("mar",),
        ("placed later",),
        ("y",),
    ]
    assert rows(
        keyed_comments.lookup_by_attribute(table, author="ann", id="b"), "body"
    ) == [("moved",)]
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "batch", "line_text"
    ) == [(0, "cut {"), (1, "cut {")]


def test_bulk_batches_contain_complete_action_document_pairs_from_one_archive(
    spark, tmp_path
):
    january_lines = [make_archive_line(f"a{n}") for n in range(4)] + [
        ' {"id": 7, "score": "unchecked"}\r',
        make_archive_line('quote"d'),
    ]
    lines_df = archive_lines(
        spark,
        jan=[*january_lines, "cut {"],
        feb=[make_archive_line("b")],
        unlisted=[make_archive_line("c")],
    ).coalesce(1)
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "quarantine")
    documents.export_bulk(
        manifest(spark, "jan", "feb"),
        documents.make_table_archive_reader(lines_df),
        output_path,
        quarantine_path,
        "idx",
        4,
    )

    exported = rows(read_bulk_batches(spark, output_path))
    assert sorted(Counter(row[1] for row in exported).values()) == [1, 2, 4]
    expected = [
        ("idx", "posts", str(json.loads(line)["id"]), line)
        for line in [*january_lines, make_archive_line("b")]
    ]
    assert sorted(row[2:] for row in exported) == sorted(expected)
    assert rows(spark.read.parquet(quarantine_path), "line_text") == [("cut {",)]


def test_document_load_resumes_after_crash_between_data_and_progress_writes(
    spark, tmp_path
):
    archive_dir = write_archives(
        tmp_path / "in",
        jan=[
            make_archive_line("a", body="z"),
            make_archive_line("a", body="last of earliest"),
        ],
        feb=[make_archive_line("a"), make_archive_line("b", body="feb"), "{}"],
        mar=[make_archive_line("b"), make_archive_line("c")],
    )
    opened_files = []

    def open_archives(file_names):
        opened_files.extend(file_names)
        return read_archives(spark, archive_dir, file_names)

    manifest_df = manifest(spark, "jan.bz2", "feb.bz2", "mar.bz2", "due.bz2")
    store_path = str(tmp_path / "store")
    assert (
        documents.load_documents(
            manifest_df, open_archives, store_path, archives_per_step=1, max_steps=1
        )
        == 2
    )
    with inject_write_failure("progress"), pytest.raises(OSError):
        documents.load_documents(
            manifest_df, open_archives, store_path, archives_per_step=2
        )
    opened_files.clear()
    assert documents.load_documents(manifest_df, open_archives, store_path) == 4

    assert opened_files == ["due.bz2", "feb.bz2", "jan.bz2"]
    assert rows(documents.read_load_progress(spark, store_path)) == [
        ("feb.bz2", 3, 2),
        ("jan.bz2", 2, 2),
        ("mar.bz2", 2, 2),
    ]
    assert rows(documents.read_stored_documents(spark, store_path)) == [
        ("a", "jan.bz2", make_archive_line("a", body="last of earliest")),
        ("b", "feb.bz2", make_archive_line("b", body="feb")),
        ("c", "mar.bz2", make_archive_line("c")),
    ]


def test_late_arriving_archive_produces_same_documents_as_single_run(spark, tmp_path):
    lines_df = archive_lines(
        spark,
        jan=[make_archive_line("a", body="jan")],
        feb=[make_archive_line("a", body="feb"), make_archive_line("b")],
    )
    manifest_df = manifest(spark, "jan", "feb")
    late_arrival_path = str(tmp_path / "late")
    interrupted_path = str(tmp_path / "stopped")
    documents.load_documents(
        manifest_df,
        documents.make_table_archive_reader(lines_df.where("file_name = 'jan'")),
        late_arrival_path,
    )
    documents.load_documents(
        manifest_df,
        documents.make_table_archive_reader(lines_df),
        interrupted_path,
        archives_per_step=1,
        max_steps=1,
    )
    assert rows(documents.read_load_progress(spark, interrupted_path), "file_name") == [
        ("feb",)
    ]
    for store_path in (late_arrival_path, interrupted_path):
        documents.load_documents(
            manifest_df, documents.make_table_archive_reader(lines_df), store_path
        )
        assert rows(
            documents.read_stored_documents(spark, store_path), "doc_id", "file_name"
        ) == [("a", "jan"), ("b", "feb")]


def test_community_ranking_reuses_saved_reply_pairs(spark, tmp_path):
    comments(
        spark, make_comment("a"), make_comment("b", "a", author="bob")
    ).write.parquet(str(tmp_path / "comments"))
    for source, output in (("comments", "first"), ("no longer needed", "second")):
        paths = (str(tmp_path / name) for name in (source, "pairs", output))
        ranks_df = influence.rank_communities(
            spark, *paths, threshold=0, iterations=1, reset_probability=0.5
        )
        assert_rows(ranks_df, [("cats", "ann", 0.75), ("cats", "bob", 0.5)])
    assert rows(spark.read.text(str(tmp_path / "second"))) == [
        ("(0.5,bob)", "cats"),
        ("(0.75,ann)", "cats"),
    ]


def test_staged_job_reruns_only_incomplete_stages(spark, tmp_path):
    lines_df = archive_lines(
        spark,
        jan=[
            make_archive_line("a", score="unchecked"),
            make_archive_line("b", parent="a", author="bob"),
            "cut {",
        ],
    )
    expected = [("cats", 1, "ann", 0.2775), ("cats", 2, "bob", 0.15)]
    assert_rows(
        influence.rank_influencers_from_archives(lines_df, str(tmp_path)), expected
    )
    for stage in ("pairs", "rankings"):
        (tmp_path / stage / "_SUCCESS").unlink()
    assert_rows(
        influence.rank_influencers_from_archives(lines_df.limit(0), str(tmp_path)),
        expected,
    )
    assert (tmp_path / "pairs" / "_SUCCESS").exists()
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "line_text") == [
        ("cut {",)
    ]
