"""A small dataset folder full of extreme and ill-formed values. Every row is made up for the test."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadloom.schema import TABLE_SCHEMAS

# Names that are unsafe as paths or in quotes, or that sort differently in UTF-16 than by code point.
EDGE_CASE_NAMES = [
    None,
    "[deleted]",
    "",
    " ",
    "ann",
    "Ann",
    "a/b=%41",
    "..",
    "null",
    "ｚ",
    "🙂",
    "x\ny",
    "q\"'\\",
    "é" * 200,
]
ARCHIVE_NAMES = [
    "rc-2015-01.bz2",
    "rc-2015-02.bz2",
    "RC-2015-02.bz2",
    " padded ",
    "a/b [x]*",
    "007",
    "",
    "é" * 200,
]
INTEGERS = [None, 0, 1, 1, 2, 10, 100, -5, 2**31 - 1, -(2**31)]
EPOCH_STRINGS = [
    "1420070400",
    "1420070399",
    "1425168000",
    "1330473600",
    "0",
    "9999999999",
    "0012",
] * 2
EPOCH_STRINGS += [None, "", "-1", " 1", "1.0", "12345678901", "１２", "12\n", "true"]
WORDS = [
    "fox",
    "Fox",
    "red",
    "it's",
    "good",
    "bad",
    "Éclair",
    "ぬも",
    "42",
    "?!",
    "!",
    "a''b",
    "\n",
    "[deleted]",
]
VERTEX_IDS = [*range(-3, 25), 2**63 - 1, -(2**63)]


def write(folder: Path, empty: bool = False) -> str:
    """Store all tables in ``folder``, or only their schemas, and return its path."""
    for name, records in _generate_tables(random.Random(0)).items():
        declared = TABLE_SCHEMAS[name]
        schema = to_arrow_schema(
            StructType.fromDDL(declared) if isinstance(declared, str) else declared
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in records
        ]
        pq.write_table(
            pa.Table.from_pylist([] if empty else records, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    fetches = list(
        {
            (row["id"], row["retrieved_on"]): row
            for row in (_random_comment(rng) for _ in range(700))
        }.values()
    )
    searches = [
        (
            n,
            _random_text(rng, 3),
            pick([True, False, None]),
            pick(INTEGERS),
            pick(INTEGERS),
        )
        for n in range(15)
    ]
    relations = ["reply", "mention", "Reply", "", None]
    return {
        "forum_comments": fetches + rng.choices(fetches, k=40) + fetches[:1] * 30,
        "archive_lines": [
            (
                3 * n - 50,
                pick(ARCHIVE_NAMES),
                _serialize_with_corruption(rng, _random_comment(rng)),
            )
            for n in range(900)
        ],
        "archive_list": [
            (n - 2, name)
            for n, name in enumerate(
                [*ARCHIVE_NAMES[1:], None, "absent", ARCHIVE_NAMES[1]]
            )
        ],
        "submission_lines": [
            (n, _serialize_with_corruption(rng, _random_post(rng))) for n in range(80)
        ],
        "edge_lines": [
            (n, f"{pick(VERTEX_IDS)}{pick(' ,#')}{pick([*VERTEX_IDS, 2**63, 'x'])}")
            for n in range(60)
        ],
        "saved_searches": searches,
        "recommend_requests": [
            (n - 5, pick([None, rng.choices(EDGE_CASE_NAMES, k=n % 20)]))
            for n in range(60)
        ],
        "sentiment_replies": [
            (n - 20, f"c{rng.randrange(320)}", _reply(rng)) for n in range(300)
        ],
        "sentiment_words": [
            (pick([*WORDS, None]), pick([None, *range(-5, 6)])) for _ in range(20)
        ],
        "graph_vertices": [
            (vertex, _random_account(rng))
            for vertex in [*rng.sample(VERTEX_IDS, 22), 1000]
        ],
        "vertex_feed": [
            (n - 5, pick(VERTEX_IDS), _random_account(rng)) for n in range(40)
        ],
        "graph_edges": [
            (pick(VERTEX_IDS), pick(VERTEX_IDS), pick(relations), pick(INTEGERS))
            for _ in range(90)
        ]
        * 2,
    }


def _random_text(rng: random.Random, most_words: int) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else " ".join(rng.choices(WORDS, k=rng.randint(0, most_words)))
    )


def _random_comment(rng: random.Random) -> dict:
    """Parents are drawn freely, so some are absent and some run in circles."""
    pick, number = rng.choice, rng.randrange(300)
    thread = pick([None, "", "t3_a", "t3_b", "t3_c"])
    parents = [
        f"t1_c{parent}"
        for parent in (rng.randrange(330), rng.randrange(30), number - 1, number ^ 1)
    ]
    return {
        "id": f"c{number}" if number else "",
        "name": pick([f"t1_c{number}"] * 12 + [None, "", "t1_c7", "t9_x"]),
        "parent_id": pick([*parents, thread]),
        "link_id": thread,
        "subreddit": pick(EDGE_CASE_NAMES),
        "subreddit_id": pick([None, "", "t5_a", "t5_A", "t5_🙂", "t5_ｚ"]),
        "author": pick(EDGE_CASE_NAMES),
        "body": _random_text(rng, pick([6] * 50 + [2000])),
        "created_utc": pick(EPOCH_STRINGS),
        "edited": pick(EPOCH_STRINGS),
        "retrieved_on": pick([-1, 0, 1420070400, 2**62]),
        **{
            name: pick(INTEGERS)
            for name in (
                "score",
                "ups",
                "downs",
                "gilded",
                "controversiality",
                "num_reports",
            )
        },
        **{
            name: pick([None, True, False])
            for name in ("score_hidden", "archived", "likes")
        },
    }


def _random_post(rng: random.Random) -> dict:
    return {
        "name": rng.choice([None, "", "t3_a", "t3_b", "t3_unanswered", 7]),
        "title": _random_text(rng, 4),
        "created_utc": rng.choice([*EPOCH_STRINGS, 1420070400]),
        "score": rng.choice(INTEGERS),
        "upvote_ratio": rng.choice([None, 1, 0.25]),
        "media": rng.choice([None, {}, {"embed": None}, {"embed": {"width": 640}}]),
        "report_reasons": rng.choice([None, [], ["spam", None]]),
    }


def _reply(rng: random.Random) -> str | None:
    pick = rng.choice
    sentiment = {
        "type": pick(["positive", "negative", "neutral", "Mixed"]),
        "score": pick(["-0.5", 1, "x"]),
    }
    reply = {
        "status": pick(["OK"] * 5 + ["ERROR", None]),
        "docSentiment": pick([sentiment] * 5 + [[], None]),
    }
    return None if rng.random() < 0.1 else _serialize_with_corruption(rng, reply)


def _random_account(rng: random.Random) -> dict | None:
    role = rng.choice([None, "", "bot", "Bot", "moderator"])
    return (
        None
        if rng.random() < 0.2
        else {
            "name": rng.choice(EDGE_CASE_NAMES),
            "role": role,
            "points": rng.choice(INTEGERS),
        }
    )


def _serialize_with_corruption(rng: random.Random, record: dict) -> str:
    """A record as JSON; at times with a value of the wrong kind, without a key, cut or glued."""
    if rng.random() < 0.2:
        record[rng.choice(list(record))] = rng.choice(["text", [], {"a": [1]}])
    if rng.random() < 0.2:
        del record[rng.choice(list(record))]
    text = json.dumps(record, separators=(",", ":"), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 20
        + [f" {text}\r", text[:-9], text * 2, f"[{text}]", "", " \t", "null"]
    )
