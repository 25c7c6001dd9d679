"""Sentiment scoring via an external service that returns ``{"status", "docSentiment": {"score", "type"}}``."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from threadloom.functions.json_text import with_json_object
from threadloom.functions.names import DELETED
from threadloom.functions.numbers import parse_decimal
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.service_calls import Service, call_service
from threadloom.sources.scratch import materialize
from threadloom.schema import string_schema

LABELS = ("neutral", "positive", "negative")

_OFFLINE_MAX_LENGTH = 5000


def parse_sentiment_log(calls: DataFrame) -> DataFrame:
    """Parse logged ``(call_id, comment_id, reply_text)`` calls into one result per ``comment_id``.

    Uses the latest successful call, falling back to the latest call with its ``error``: ``no_reply``,
    ``malformed``, ``refused`` (the status is not ``OK``) or ``no_sentiment``.
    """
    parsed_df = _parse_replies(calls, needs_status=True)
    precedence = struct(
        col("error").isNull().alias("usable"), "call_id", "score", "label", "error"
    )
    selected_calls = parsed_df.groupBy("comment_id").agg(
        F.max(precedence).alias("call"), count("*").alias("n_calls")
    )
    return selected_calls.select(
        "comment_id",
        "call.call_id",
        "n_calls",
        "call.score",
        "call.label",
        "call.error",
    )


def score_comments(
    comments: DataFrame,
    scorer: Service,
    *,
    concurrency: int = 16,
    timeout: float = 30.0
) -> DataFrame:
    """Send each comment's latest body to ``scorer`` and parse the JSON response into ``(id, score, label, error)``.

    Failures are isolated per comment. ``error`` holds a ``call_service`` code for a failed call, or a
    ``parse_sentiment_log`` code for an invalid response. Responses are materialized immediately, so actions
    on the result never call the service again.
    """
    calls = materialize(
        call_service(deduplicate_comments(comments), scorer, concurrency, timeout)
    )
    parsed_df = _parse_replies(calls, needs_status=False)
    return parsed_df.select(
        "id", "score", "label", coalesce("failure", "error").alias("error")
    )


def offline_scorer(text: str) -> str:
    """Mock the service for dry runs by comparing the counts of exclamation marks and question marks.

    Simulates service failures by raising on very long texts and returning truncated JSON for deleted ones.
    """
    if len(text) > _OFFLINE_MAX_LENGTH:
        raise OSError("text too long")
    if text == DELETED:
        return '{"status": "OK", "docSentiment": {'
    n_exclamations = text.count("!")
    n_questions = text.count("?")
    score = (n_exclamations - n_questions) / (n_exclamations + n_questions + 1)
    label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
    return json.dumps(
        {"status": "OK", "docSentiment": {"score": repr(score), "type": label}}
    )


def _parse_replies(calls: DataFrame, needs_status: bool) -> DataFrame:
    """Parse ``reply_text`` into ``score``, ``label`` and ``error`` columns."""
    text = col("reply_text")
    response = col("_reply")
    status_only = col("_bare")
    response_schema = string_schema("status").add(
        "docSentiment", string_schema("score", "type")
    )
    parsed_df = with_json_object(calls, "_reply", text, response_schema)
    # A response whose docSentiment is not an object does not match the schema, but is not malformed.
    parsed_df = with_json_object(
        parsed_df, "_bare", when(response.isNull(), text), string_schema("status")
    )

    status = coalesce(
        response["status"], status_only["status"], lit("" if needs_status else "OK")
    )
    sentiment = response["docSentiment"]
    error = (
        when(text.isNull(), "no_reply")
        .when(response.isNull() & status_only.isNull(), "malformed")
        .when(status != "OK", "refused")
        .when(
            sentiment["type"].isNull() | ~sentiment["type"].isin(*LABELS),
            "no_sentiment",
        )
    )
    is_valid = col("error").isNull()
    return (
        parsed_df.withColumn("error", error)
        .withColumn("score", when(is_valid, parse_decimal(sentiment["score"])))
        .withColumn("label", when(is_valid, sentiment["type"]))
        .drop("_reply", "_bare")
    )
