"""Tests for tokenisation, search, trends and sentiment. All comment texts and service responses are synthetic."""

import json
import math
import threading
import time
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.ml import PipelineModel

from tests.helpers import assert_rows, make_comment, comments, rows, make_df
from threadloom.functions.text import tokenize
from threadloom.jobs import search_index
from threadloom.models import sentiment_classifier
from threadloom.operators import search, sentiment, sentiment_service, terms, trends
from threadloom.operators.service_calls import (
    HUNG_CALLS_PER_SLOT,
    call_concurrently,
    call_service,
)

SEARCH_SCHEMA = "search_id bigint, query_text string, match_all boolean, min_ups int, min_gilded int"
SENTIMENT_CALL_SCHEMA = "call_id bigint, comment_id string, reply_text string"
JANUARY, MARCH = "1420070400", "1425168000"


def make_sentiment_response(label, score=None, status="OK"):
    return json.dumps(
        {"status": status, "docSentiment": {"type": label, "score": score}}, indent=2
    )


def vocabulary(spark, *words):
    return make_df(spark, "term string", [(word,) for word in words])


def test_tokenize_handles_punctuation_unicode_and_long_tokens(spark):
    long_token = "a'" * 20_000 + "z"
    cases = {
        "NFL. conflict, it's 'quoted' a''b": [
            "nfl",
            "conflict",
            "it's",
            "quoted",
            "a",
            "b",
        ],
        "ZÉLUMO Вурмела ぬも 🙂 x_2\n[deleted]": [
            "zélumo",
            "вурмела",
            "ぬも",
            "x",
            "2",
            "deleted",
        ],
        long_token: [long_token],
        "?!": [],
        None: [],
    }
    assert (
        dict(
            rows(
                make_df(spark, "text string", [(text,) for text in cases]),
                "text",
                tokenize("text"),
            )
        )
        == cases
    )


@pytest.mark.parametrize("small_vocabulary", [0, 100])
def test_search_scores_by_bm25_with_and_without_an_index(
    spark, tmp_path, monkeypatch, small_vocabulary
):
    for module in (terms, search_index):
        monkeypatch.setattr(module, "SMALL_VOCABULARY", small_vocabulary)
    bodies = {
        "a": "red fox red",
        "b": "fox",
        "c": "fox",
        "d": "filler " * 3000 + "red",
        "e": "",
    }
    comments_df = comments(
        spark,
        *(
            make_comment(key, body=body, retrieved_on=2)
            for key, body in [*bodies.items()] * 2
        ),
        make_comment("e", body="red before the edit"),
    )
    queries = [
        (1, "Fox RED fox", True),
        (2, "fox red", None),
        (3, "fox absent", True),
        (4, "?", True),
        (5, None, False),
    ]
    searches = make_df(
        spark, SEARCH_SCHEMA, [(*query, None, None) for query in queries]
    )

    def bm25(key):
        words = bodies[key].split()
        avg_length = sum(len(body.split()) for body in bodies.values()) / 5
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / avg_length)
        return sum(
            math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
            * 2.2
            * words.count(term)
            / (words.count(term) + length_norm)
            for term, doc_freq in (("fox", 3), ("red", 2))
        )

    expected = [(1, 1, "a", bm25("a"))] + [
        (2, rank, key, bm25(key)) for rank, key in enumerate("abcd", 1)
    ]
    assert_rows(search.search_comments(comments_df, searches), expected)
    search_index.build_index(comments_df, str(tmp_path / "index"), buckets=2)
    assert_rows(
        search_index.SearchIndex(spark, str(tmp_path / "index")).search(searches),
        expected,
    )


@pytest.mark.usefixtures("either_table_size")
def test_incrementally_updated_index_matches_full_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search_index, "MAX_REPLACED_SHARE", math.inf)
    batches = [
        [
            make_comment("a", body="red fox"),
            make_comment("b", body="fox", retrieved_on=None),
            make_comment("c", body=None),
        ],
        [
            make_comment("a", body="blue", retrieved_on=2),
            make_comment("b", body="red red fox"),
            make_comment("c", body=None),
        ],
        [
            make_comment("a", body="fox at last", retrieved_on=3),
            make_comment("b", body="stale red", retrieved_on=0),
        ],
    ]
    index = search_index.SearchIndex(spark, str(tmp_path), buckets=2)
    searches = make_df(spark, SEARCH_SCHEMA, [(1, "red fox blue", False, None, None)])
    with pytest.raises(FileNotFoundError):
        index.search(searches)
    for batch in batches:
        index.add(comments(spark, *batch))

    expected = rows(
        search.search_comments(comments(spark, *sum(batches, [])), searches)
    )
    assert [row[2] for row in expected] == ["b", "a"]
    assert_rows(index.search(searches), expected)
    index.compact()
    assert_rows(index.search(searches), expected)


def test_indexed_popular_search_and_trends_match_full_scan_after_edits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search_index, "MAX_REPLACED_SHARE", math.inf)
    initial = [make_comment(key, body="red fox", ups=5) for key in "abc"]
    initial.append(make_comment("d", body="owl", created_utc="1425168000"))
    updates = [make_comment("a", body="[deleted]", retrieved_on=2)]
    updates.append(make_comment("c", body="fox", ups=9, author="cy", retrieved_on=2))
    index = search_index.build_index(comments(spark, *initial), str(tmp_path / "index"))
    index.add(comments(spark, *updates))
    comments_df = comments(spark, *initial, *updates)
    searches = make_df(spark, SEARCH_SCHEMA, [(1, "red fox", False, 5, None)])
    vocabulary = terms.build_search_vocabulary(searches)
    for _ in ("in segments", "compacted"):
        assert rows(index.search_popular(searches), "place", "id") == [
            (1, "c"),
            (2, "b"),
        ]
        assert rows(index.search_popular(searches)) == rows(
            search.search_popular(comments_df, searches)
        )
        assert rows(index.trend(vocabulary)) == rows(
            trends.term_trend(comments_df, vocabulary)
        )
        assert rows(index.search(searches, where=col("author") == "ann"), "id") == [
            ("b",)
        ]
        index.compact()


def test_reopened_index_uses_original_field(spark, tmp_path):
    path = str(tmp_path / "index")
    search_index.build_index(
        comments(spark, make_comment("a", body="vet")), path, field="author_flair_text"
    )
    index = search_index.SearchIndex(spark, path)
    index.add(comments(spark, make_comment("b", body="cats", author_flair_text="Vet")))
    assert rows(index.postings()) == [("vet", "b", 1, 1)]


def test_popular_search_applies_thresholds_and_handles_nulls(spark):
    votes = {"a": (10, 0), "b": (None, 1), "c": (9, None), "d": (None, None)}
    comments_df = comments(
        spark,
        *(
            make_comment(key, body="fox", ups=ups, gilded=gilded)
            for key, (ups, gilded) in votes.items()
        ),
    )
    searches = make_df(
        spark,
        SEARCH_SCHEMA,
        [
            (1, "fox", True, 10, 1),
            (2, "fox", True, None, 1),
            (3, "fox", True, None, None),
        ],
    )
    expected = [
        (search_id, rank, key)
        for search_id, keys in ((1, "ab"), (2, "b"), (3, "acbd"))
        for rank, key in enumerate(keys, 1)
    ]
    assert (
        rows(search.search_popular(comments_df, searches), "search_id", "place", "id")
        == expected
    )


def test_trend_fills_empty_months_and_unmentioned_terms(spark):
    comments_df = comments(
        spark,
        make_comment("a", body="NFL nfl", created_utc=JANUARY),
        make_comment("b", body="conflict", created_utc=JANUARY),
        make_comment("c", body=None, created_utc=MARCH),
        make_comment("d", body="nfl", created_utc="soon"),
    )
    months = [date(2015, month, 1) for month in (1, 2, 3)]
    expected = [
        row
        for term, n in (("nfl", 1), ("never", 0))
        for row in (
            (term, months[0], n, 2, n / 2),
            (term, months[1], 0, 0, None),
            (term, months[2], 0, 1, 0.0),
        )
    ]
    assert_rows(
        trends.term_trend(comments_df, vocabulary(spark, "nfl", "never")), expected
    )


def test_spike_detection_is_exact_when_count_products_exceed_64_bits(spark):
    total, baseline = 10**12, 10**10
    counts = [
        ("at", 1, baseline - 1),
        ("at", 2, 3 * baseline),
        ("below", 1, baseline - 1),
        ("below", 2, 3 * baseline - 1),
    ]
    schema = "term string, period_start int, n_comments bigint, n_total bigint"
    spikes = trends.detect_spikes(
        make_df(spark, schema, [(*row, total) for row in counts])
    )
    assert_rows(spikes, [("at", 2, 3 * baseline, total, baseline - 1, total, 3.0)])


def test_scores_sentiment_from_lexicon(spark):
    lexicon = [
        ("Good", 2),
        ("good", 3),
        ("bad", -3),
        ("meh", 0),
        ("padded ", 5),
        ("unrated", None),
        (None, 1),
    ]
    bodies = {
        "a": "GOOD good bad",
        "b": "good bad meh",
        "c": "padded unrated",
        "d": None,
        "e": "not bad",
    }
    comments_df = comments(
        spark, *(make_comment(key, body=body) for key, body in [*bodies.items()] * 2)
    )
    neutral_rows = [
        ("b", 3, 0.0, "neutral"),
        ("c", 0, 0.0, "neutral"),
        ("d", 0, 0.0, "neutral"),
    ]
    assert_rows(
        sentiment.comment_sentiment(
            comments_df, make_df(spark, "word string, valence int", lexicon)
        ),
        [("a", 3, 0.2, "positive"), ("e", 1, -0.6, "negative"), *neutral_rows],
    )


def test_parse_sentiment_log_handles_retries_and_invalid_responses(spark):
    calls = [
        ("retried", make_sentiment_response("positive", "0.1")),
        ("retried", make_sentiment_response("negative", 0.25)),
        ("retried", None),
        ("unscored", make_sentiment_response("neutral", "NaN")),
        ("silent", None),
        ("cut", make_sentiment_response("positive")[:-1]),
        ("refused", make_sentiment_response("positive", status="ok")),
        ("odd label", make_sentiment_response("Positive")),
        ("odd shape", '{"status": "OK", "docSentiment": "positive"}'),
    ]
    results = sentiment_service.parse_sentiment_log(
        make_df(
            spark, SENTIMENT_CALL_SCHEMA, [(n, *call) for n, call in enumerate(calls)]
        )
    )
    assert_rows(
        results,
        [
            ("retried", 1, 3, 0.25, "negative", None),
            ("unscored", 3, 1, None, "neutral", None),
            ("silent", 4, 1, None, None, "no_reply"),
            ("cut", 5, 1, None, None, "malformed"),
            ("refused", 6, 1, None, None, "refused"),
            ("odd label", 7, 1, None, None, "no_sentiment"),
            ("odd shape", 8, 1, None, None, "no_sentiment"),
        ],
    )


def test_failed_or_hung_call_affects_only_its_comment(spark):
    valid_response = make_sentiment_response("positive", "0.5")

    def scorer(text):
        if text == "hang":
            time.sleep(60)
        if error := {
            "reset": ConnectionResetError,
            "slow": TimeoutError,
            "bug": KeyError,
        }.get(text):
            raise error
        return {"fine": valid_response, "garbled": "<html>", "number": 5}.get(text)

    errors = {
        "hang": "timeout",
        "reset": "io_error",
        "slow": "timeout",
        "bug": "scorer_error",
    }
    errors |= {
        "garbled": "malformed",
        "number": "malformed",
        "nothing": "no_reply",
        "": "no_text",
        None: "no_text",
    }
    comments_df = comments(
        spark,
        make_comment("z", body="fine"),
        *(make_comment(str(body), body=body) for body in errors),
    )
    assert_rows(
        sentiment_service.score_comments(comments_df, scorer, concurrency=1, timeout=1),
        [("z", 0.5, "positive", None)]
        + [(str(body), None, None, error) for body, error in errors.items()],
    )


def test_slow_call_does_not_block_other_calls(spark):
    completed = []

    def service(text):
        while text == "waits for all others" and len(completed) < 20:
            time.sleep(0.01)
        completed.append(text)
        return text

    records = [
        ("first", "waits for all others"),
        *((str(n), "quick") for n in range(20)),
    ]
    comments_df = make_df(spark, "id string, body string", records).coalesce(1)
    assert_rows(
        call_service(comments_df, service, concurrency=2, timeout=20),
        [(*record, None) for record in records],
    )


def test_thread_count_is_bounded_when_service_is_unresponsive():
    release_event, calls = threading.Event(), []

    def hang(text):
        calls.append(text)
        release_event.wait()

    try:
        for _ in range(2):
            assert (
                call_concurrently(["text"] * 500, hang, concurrency=2, timeout=0.05)
                == [(None, "timeout")] * 500
            )
        assert len(calls) == 2 * (1 + HUNG_CALLS_PER_SLOT)
    finally:
        release_event.set()


def test_collecting_scores_twice_calls_service_once(spark, tmp_path):
    call_log = tmp_path / "calls"

    def scorer(text):
        with call_log.open("a") as file:
            file.write(text)
        return "{}"

    scores = sentiment_service.score_comments(
        comments(spark, make_comment("a", body="x")), scorer
    )
    assert rows(scores) == rows(scores) and call_log.read_text() == "x"


def test_classifier_learns_from_the_training_split_only(spark, tmp_path):
    body_by_label = {"positive": "lovely", "negative": "awful", "neutral": None}
    true_labels = {f"c{n}": list(body_by_label)[n % 3] for n in range(90)}
    comments_df = comments(
        spark,
        *(
            make_comment(key, body=body_by_label[label])
            for key, label in true_labels.items()
        ),
    )
    # Two thirds of the calls are in the holdout set, and all of those are mislabelled.
    wrong_labels = {
        "positive": "negative",
        "negative": "neutral",
        "neutral": "positive",
    }
    calls = [
        (
            (5 * n + 1, key, make_sentiment_response(label))
            if n < 30
            else (5 * n, key, make_sentiment_response(wrong_labels[label]))
        )
        for n, (key, label) in enumerate(true_labels.items())
    ]
    labels = sentiment_classifier.get_service_labels(
        make_df(spark, SENTIMENT_CALL_SCHEMA, calls)
    )
    sentiment_classifier.train(comments_df, labels).save(str(tmp_path / "model"))
    assert (
        dict(
            rows(
                sentiment_classifier.predict(
                    PipelineModel.load(str(tmp_path / "model")), comments_df
                )
            )
        )
        == true_labels
    )


@pytest.mark.parametrize(
    ("calls", "label"),
    [([], "neutral"), ([(1, "a", make_sentiment_response("negative"))], "negative")],
)
def test_classifier_handles_zero_or_one_training_label(spark, calls, label):
    comments_df = comments(
        spark, make_comment("a", body=None), make_comment("b", body="text")
    )
    model = sentiment_classifier.train(
        comments_df,
        sentiment_classifier.get_service_labels(
            make_df(spark, SENTIMENT_CALL_SCHEMA, calls)
        ),
    )
    assert rows(sentiment_classifier.predict(model, comments_df)) == [
        ("a", label),
        ("b", label),
    ]
