"""Tests for indexing all fields of raw records. All input lines, including malformed ones, are synthetic."""

import pytest

from tests.helpers import (
    archive_lines,
    assert_rows,
    inject_write_failure,
    rows,
    corrupt_files_without_values,
    make_df,
)
from threadloom.jobs.documents import make_table_archive_reader
from threadloom.jobs.field_index import FieldIndex
from threadloom.schema import TABLE_SCHEMAS


@pytest.fixture
def index(spark, tmp_path):
    return FieldIndex(spark, str(tmp_path / "index"))


def load(index, manifest_entries, buckets=None, **archives):
    manifest_df = make_df(
        index.spark, TABLE_SCHEMAS["archive_list"], list(enumerate(manifest_entries))
    )
    index.index_archives(
        manifest_df,
        make_table_archive_reader(archive_lines(index.spark, **archives)),
        buckets,
    )


def test_strings_are_tokenized_and_other_scalars_are_indexed_verbatim(index):
    record = (
        r'{"id": 1.50, "body": "Fox\nfox Été \"-2\" \\", "Body": "true", "a b": -0, "": 1E400, "n": "null",'
        r' "edited": 1420070400.0, "ok": false, "none": null, "list": [1, "x"], "media": {"id": "y", "n": 2},'
        r' "twice": "old", "twice": "new", "gone": 3, "gone": null, "empty": "", "text": "[{z"}'
    )
    load(index, ["jan"], jan=[record])
    expected = [
        *[
            ("id", "1.50", 1),
            ("body", "fox", 2),
            ("body", "été", 1),
            ("body", "2", 1),
            ("Body", "true", 1),
        ],
        *[
            ("a b", "-0", 1),
            ("", "1E400", 1),
            ("n", "null", 1),
            ("edited", "1420070400.0", 1),
        ],
        *[("ok", "false", 1), ("twice", "new", 1), ("text", "z", 1)],
    ]
    assert_rows(
        index.postings(), [(field, term, "1.50", tf) for field, term, tf in expected]
    )


def test_deduplication_keeps_last_record_using_first_manifest_position(
    index, either_table_size
):
    load(
        index,
        ["jan", "feb", "", None, "jan", "absent"],
        jan=['{"id":"a","v":1}', '{"id":"b","v":2}', '{"id":"cut', '{"v":9}'],
        feb=['{"id":"a","v":3}', '{"id":"a","v":4}'],
        unlisted=['{"id":"c","v":5}', "junk"],
    )
    assert rows(index.postings().where("field = 'v'"), "doc_id", "term") == [
        ("a", "4"),
        ("b", "2"),
    ]
    assert rows(index.quarantined(), "line_text", "reason") == [
        ('{"id":"cut', "malformed"),
        ('{"v":9}', "no_id"),
    ]


def test_indexing_is_crash_safe_and_idempotent(index):
    with pytest.raises(FileNotFoundError):
        index.postings()
    load(index, ["jan"], jan=['{"id":"a"}', ""])
    with inject_write_failure("postings"), pytest.raises(OSError):
        load(index, ["jan"], jan=['{"id":"b"}'])
    assert (
        rows(index.postings()) == [("id", "a", "a", 1)]
        and index.quarantined().count() == 1
    )
    load(index, ["jan"], jan=['{"id":"a"}', ""])
    assert (
        rows(index.postings()) == [("id", "a", "a", 1)]
        and index.quarantined().count() == 1
    )


def test_search_requires_each_term_to_match_its_field(index):
    load(
        index,
        ["jan"],
        jan=[
            '{"id":"a","body":"red fox","score":-5}',
            '{"id":"b","body":"fox 5","author":"red"}',
        ],
    )
    assert rows(index.find([("body", "FOX")])) == [("a",), ("b",)]
    assert (
        rows(index.find([("body", "fox red fox")]))
        == rows(index.find([("score", "-5")]))
        == [("a",)]
    )
    assert rows(index.find([("body", "5"), ("author", "red")])) == [("b",)]
    assert rows(index.find([("score", "5")])) == rows(index.find([("body", "?")])) == []


def test_search_prunes_buckets_by_term(index, tmp_path, monkeypatch):
    load(
        index,
        ["jan"],
        buckets=8,
        jan=[f'{{"id":"c{i}","body":"word{i}"}}' for i in range(50)],
    )
    monkeypatch.setattr("threadloom.sources.buckets.BYTES_PER_BUCKET", 1)
    assert (
        corrupt_files_without_values(tmp_path / "index" / "postings", "term", "word7")
        >= 7
    )
    assert rows(index.find([("body", "word7")])) == [("c7",)]
