"""Tests for strict parsing of raw JSON lines. All invalid lines are synthetic test data."""

import json
import random

from pyspark.sql.functions import lit

from tests.helpers import archive_lines, assert_rows, make_archive_line, rows, make_df
from threadloom.operators import line_profile, records
from threadloom.schema import COMMENT_SCHEMA
from threadloom.sources.archives import listed_archives

EXPECTED_REJECTION_REASONS = {
    make_archive_line("a"): None,
    f" \t{make_archive_line('a')} \r": None,
    make_archive_line("a", score=None, unknown={"deep": [1, {"id": None}]}): None,
    make_archive_line("a", score=-(2**31), retrieved_on=2**63 - 1): None,
    make_archive_line("a", likes="not a keyed field"): None,
    '{"id": 7, "subreddit_id": false}': None,
    '{"id": null, "id": "a", "subreddit_id": ""}': None,
    "": "blank",
    " \t ": "blank",
    "\r": "malformed",
    "null": "malformed",
    "17": "malformed",
    '"text"': "malformed",
    f"[{make_archive_line('a')}]": "malformed",
    make_archive_line("a")[:-1]: "malformed",
    make_archive_line("a") + make_archive_line("b"): "malformed",
    f"{make_archive_line('a')},{make_archive_line('b')}": "malformed",
    make_archive_line("a") + "]}": "malformed",
    make_archive_line("a") + ',{}],"x":[1': "malformed",
    '{"id":"a","subreddit_id":"s"},{"__envelope_end__":""}]} junk': "malformed",
    "{'id': 'a'}": "malformed",
    '{"id": "a", "x": NaN}': "malformed",
    '{"id": "a", "x": 01}': "malformed",
    '{"id": "a",}': "malformed",
    '{"id": "a", "x": "\\q"}': "malformed",
    '{"id": "a", "x": "raw\ttab"}': "malformed",
    '{"score": "text", "id": "a"': "malformed",
    "{}": "no_id",
    '{"ID": "a", "moved": {"id": "a"}}': "no_id",
    '{"id": "a", "id": null}': "no_id",
    '{"id": null, "score": "text"}': "no_id",
    make_archive_line("a", subreddit_id=None, score="text"): "no_community",
    make_archive_line("a", score="5"): "bad_field",
    make_archive_line("a", score=5.0): "bad_field",
    make_archive_line("a", score=""): "bad_field",
    make_archive_line("a", ups=2**31): "bad_field",
    make_archive_line("a", gilded={"n": 1}): "bad_field",
    make_archive_line("a", retrieved_on=2**63): "bad_field",
    make_archive_line("a", archived="true"): "bad_field",
    make_archive_line("a", score_hidden=0): "bad_field",
}


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_rejected_lines_get_first_matching_reason(spark):
    parsed_df = records.parse_keyed_comments(
        archive_lines(spark, a=list(EXPECTED_REJECTION_REASONS))
    )
    assert dict(rows(parsed_df, "line_text", "reason")) == EXPECTED_REJECTION_REASONS


def test_validation_matches_strict_json_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_line = '{"id":"a\\"b","n":[1,-2.5e3,{"k":null}],"t":true,"s":"\\u00e9]}"}'
    fuzzed_lines = set()
    for _ in range(3000):
        start, end = sorted(rng.sample(range(len(valid_line) + 1), 2))
        noise = "".join(rng.choices('{}[]",:\\ 0.-e', k=rng.randrange(3)))
        fuzzed_lines |= {
            valid_line[:start] + noise + valid_line[end:],
            valid_line[:end] + noise + valid_line[start:],
        }
    reasons = rows(
        records.parse_ids(archive_lines(spark, a=fuzzed_lines)), "line_text", "reason"
    )
    assert {line for line, reason in reasons if reason in (None, "no_id")} == set(
        filter(is_json_object, fuzzed_lines)
    )


def test_string_fields_read_non_string_values_as_json_text(spark):
    line = (
        '{"id": 12, "edited": true, "created_utc": 1420070400.0, "author": ["x", 1],'
        ' "name": "1.0E9", "body": "line\\nbreak \\u00e9 \\ud83d\\ude42"}'
    )
    parsed_df = records.get_valid_records(
        records.parse_records(archive_lines(spark, a=[line]), COMMENT_SCHEMA)
    )
    assert rows(
        parsed_df, "id", "edited", "created_utc", "author", "name", "body", "score"
    ) == [("12", "true", "1420070400.0", '["x",1]', "1.0E9", "line\nbreak é 🙂", None)]


def test_string_fields_preserve_number_formatting(spark):
    raw_values = [
        "1420070400.0",
        '{"t":1420070400.0,"s":"\\" 1.0"}',
        "1e400",
        "-1E+400",
        "-0",
        "0",
    ]
    raw_values += ["[0.10,-0,true]", "1e2"]
    lines = [
        f'{{"id":"{n}","x":{{"edited":2.5}},"edited":7.5,"edited": {value}}}'
        for n, value in enumerate(raw_values)
    ]
    parsed_df = records.parse_records(
        archive_lines(
            spark, a=[*lines, make_archive_line("9", edited="[link](1.50)]")]
        ),
        COMMENT_SCHEMA,
    )
    assert [edited for _, edited in rows(parsed_df, "id", "edited")] == [
        *raw_values,
        "[link](1.50)]",
    ]


def test_key_profile_distinguishes_all_json_types(spark):
    lines = [
        '{"a": 1, "A": "1", "b": 1.0, "c": 1e2, "d": 123456789012345678901234567890, "": null}',
        '{"a": "{", "a": [], "b": {"x": 1, "x": 2}, "c": false, "d": "true", "q\\"": "\\":\\""}',
        "{}",
        "{}",
        '{"cut": ',
    ]
    profile_df = line_profile.json_key_profile(
        archive_lines(spark, a=lines).withColumn("dataset", lit("x"))
    )
    expected_types = [
        *[
            ("a", "integer"),
            ("A", "string"),
            ("b", "decimal"),
            ("c", "decimal"),
            ("d", "integer"),
            ("", "null"),
        ],
        *[
            ("a", "array"),
            ("b", "object"),
            ("c", "boolean"),
            ("d", "string"),
            ('q"', "string"),
        ],
    ]
    assert_rows(
        profile_df,
        [("x", key, json_type, 1, 0.25) for key, json_type in expected_types],
    )


def test_report_reconciles_manifest_and_archives(spark):
    lines_df = archive_lines(
        spark,
        jan=[
            make_archive_line("a"),
            make_archive_line("a"),
            make_archive_line("b"),
            "",
        ],
        unlisted=[make_archive_line("c")],
    )
    entries = [(1, "jan"), (2, "absent"), (3, ""), (4, None), (5, "jan")]
    manifest_df = listed_archives(
        make_df(spark, "entry_no bigint, file_name string", entries)
    )
    assert_rows(
        line_profile.reconcile_manifest(lines_df, manifest_df, batch_size=2),
        [
            ("jan", True, 1, 4, 3, 2),
            ("absent", True, 2, 0, 0, 0),
            ("unlisted", False, None, 1, 1, 0),
        ],
    )
