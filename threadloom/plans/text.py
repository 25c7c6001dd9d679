"""Search, trend and sentiment queries over comment bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from threadloom.jobs import search_index
from threadloom.models import sentiment_classifier
from threadloom.operators import facets, search, sentiment, sentiment_service, trends
from threadloom.operators.partitioning import repartition_if_small
from threadloom.plans import dataset
from threadloom.plans import shared_sql as sql
from threadloom.sources.scratch import allocate_scratch_path
from threadloom.sources.tables import read_table

_DOCUMENTS_SQL = f"""
{sql.LATEST_COMMENTS_CTE},
documents AS MATERIALIZED (
    SELECT *, {sql.tokens('body')} AS words, {sql.utc_date('created_utc')} AS utc_date,
           date_trunc('month', utc_date)::DATE AS month_start
    FROM latest
),
postings AS MATERIALIZED (
    SELECT term, id, count(*)::INT AS tf, doc_length
    FROM (SELECT id, unnest(words) AS term, len(words)::INT AS doc_length FROM documents) GROUP BY ALL
)"""

_SEARCHES_SQL = f"""
searches AS (
    SELECT *, unnest(words) AS term, CASE WHEN match_all THEN len(words) ELSE 1 END AS n_needed
    FROM (SELECT *, list_distinct({sql.tokens('query_text')}) AS words FROM saved_searches)
)"""

_MATCHES_SQL = f"""
{_DOCUMENTS_SQL}, {_SEARCHES_SQL},
matches AS MATERIALIZED (
    SELECT *, ups >= min_ups OR gilded >= min_gilded OR min_ups IS NULL AND min_gilded IS NULL AS popular
    FROM (
        SELECT search_id, id, min_ups, min_gilded, n_needed FROM searches JOIN postings USING (term)
        GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= n_needed
    ) JOIN (SELECT id, subreddit, author, ups, gilded, month_start FROM documents) USING (id)
)"""

_MONTHS_SQL = f"""
{_DOCUMENTS_SQL}, {sql.SEARCH_TERMS_CTE},
totals AS (SELECT month_start, count(*) AS n_total FROM documents WHERE month_start IS NOT NULL GROUP BY 1),
mentions AS (
    SELECT term, id, utc_date, month_start FROM postings JOIN terms USING (term) JOIN documents USING (id)
    WHERE month_start IS NOT NULL
),
counts AS MATERIALIZED (SELECT term, month_start, count(*) AS n FROM mentions GROUP BY 1, 2)"""

_MOODS_SQL = """
lexicon AS (SELECT lower(word) AS term, max(valence) AS best FROM sentiment_words GROUP BY 1 HAVING best IS NOT NULL),
moods AS (SELECT id, sum(tf) AS matched, sum(tf * best) AS mood FROM postings JOIN lexicon USING (term) GROUP BY 1)"""


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index of comment bodies, and return its postings.

    Returns one row per deduplicated comment and term, with the term frequency (``tf``) and the comment's
    token count. Tokens are lowercased, with no stemming or stop-word removal.
    """
    return search_index.build_index(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "index")
    ).postings()


TERM_POSTINGS_SQL = f"WITH {_DOCUMENTS_SQL} SELECT * FROM postings"


def search_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comments for each saved search, ranked by BM25.

    ``match_all`` controls whether a comment must contain all query terms or any of them. Rare terms and short
    bodies increase ``relevance``. All searches are evaluated in a single scan of the bodies.
    """
    return search.search_comments(
        dataset.read_comment_texts(spark, data_dir),
        _read_saved_searches(spark, data_dir),
    )


SEARCH_COMMENTS_SQL = f"""
WITH {_DOCUMENTS_SQL}, {_SEARCHES_SQL},
weights AS (
    SELECT term, id, count(*) OVER (PARTITION BY term)::DOUBLE AS df,
           ln(1 + ((SELECT count(*) FROM documents) - df + 0.5) / (df + 0.5)) * 2.2 * tf
           / (tf + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(words)) FROM documents))) AS weight
    FROM postings
),
matches AS (
    SELECT search_id, id, sum(weight) AS relevance FROM searches JOIN weights USING (term)
    GROUP BY search_id, id, n_needed HAVING count(*) >= n_needed
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY {sql.sort_score('relevance')} DESC, id)::INT AS place,
       id, relevance
FROM matches QUALIFY place <= 10"""


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same results as ``search_comments`` from a stored index, reading only the query terms.

    Building the index costs more than a single scan of the bodies, but the cost is amortized over repeated searches.
    """
    index = search_index.build_index(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "index")
    )
    return index.search(_read_saved_searches(spark, data_dir))


INDEXED_SEARCH_SQL = SEARCH_COMMENTS_SQL


def search_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular matches for each saved search.

    A match must meet the search's ``min_ups`` or ``min_gilded`` threshold, unless neither is set. Matches
    are ranked by upvotes, with awards breaking ties.
    """
    return search.search_popular(
        dataset.read_comment_texts(spark, data_dir),
        _read_saved_searches(spark, data_dir),
    )


SEARCH_POPULAR_SQL = f"""
WITH {_MATCHES_SQL}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY ups DESC NULLS LAST, gilded DESC NULLS LAST, id)::INT
           AS place,
       id, subreddit, author, ups, gilded
FROM matches WHERE popular QUALIFY place <= 10"""


def search_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's monthly match count, popular match count and top match, using only a stored index.

    The index is built from the earlier fetches, and the later ones are then upserted. It covers all terms, so
    new searches need no rebuild. The popularity thresholds and the ranking for ``top_id`` are the same as in
    ``search_popular``. ``share`` is the match count divided by the total comments in the UTC month. Comments
    without a valid timestamp are grouped under a null month.
    """
    comments = dataset.comments(spark, data_dir)
    is_later_fetch = col("retrieved_on") > lit(
        comments.agg(avg("retrieved_on")).first()[0]
    )
    index = search_index.build_index(
        comments.where(~is_later_fetch), allocate_scratch_path(spark, "index")
    )
    index.add(comments.where(is_later_fetch))
    return _rename_period_to_month(
        index.dashboard(_read_saved_searches(spark, data_dir))
    )


SEARCH_DASHBOARD_SQL = f"""
WITH {_MATCHES_SQL},
totals AS (SELECT month_start AS total_start, count(*) AS n_total FROM documents GROUP BY 1)
SELECT search_id, month_start, count(*) AS n_matches, count(*) FILTER (popular) AS n_popular,
       count(*) / any_value(n_total) AS share,
       first(id ORDER BY ups DESC NULLS LAST, gilded DESC NULLS LAST, id) FILTER (popular) AS top_id
FROM matches JOIN totals ON month_start IS NOT DISTINCT FROM total_start GROUP BY 1, 2"""


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for each saved search's top facet values, using only a stored index.

    For each search and ``facet`` (``community``, ``author`` or the UTC ``month``), ``facet_value`` is the value
    with the most matches, and the result has one row per match with that value. Null and deleted names are
    excluded, and ties are broken by the lowest value.
    """
    index = search_index.build_index(
        dataset.comments(spark, data_dir), allocate_scratch_path(spark, "index")
    )
    return facets.drill_down(index.matches(_read_saved_searches(spark, data_dir)))


FACETED_SEARCH_SQL = f"""
WITH {_MATCHES_SQL},
faceted AS (
    SELECT search_id, unnest(['community', 'author', 'month']) AS facet,
           unnest([subreddit, author, strftime(month_start, '%Y-%m')]) AS facet_value, id
    FROM matches
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id, facet, facet_value) AS n
    FROM faceted WHERE facet_value <> '[deleted]'
)
SELECT * EXCLUDE (n) FROM counted
QUALIFY rank() OVER (PARTITION BY search_id, facet ORDER BY n DESC, facet_value) = 1"""


def term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments that mention each tracked term per month, zero-filling missing months.

    The tracked terms are the tokens of the saved searches. Each comment is counted at most once per term.
    ``share`` is the count divided by the total comments in that UTC month, which normalizes for site
    growth.
    """
    return _rename_period_to_month(_monthly_trend(spark, data_dir)).drop("n_total")


TERM_TREND_SQL = f"""
WITH {_MONTHS_SQL},
span AS (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months FROM totals)
SELECT term, month_start, coalesce(n, 0) AS n_comments, n_comments / n_total AS share
FROM (SELECT term, unnest((SELECT months FROM span))::DATE AS month_start FROM terms)
LEFT JOIN counts USING (term, month_start) LEFT JOIN totals USING (month_start)"""


def weekly_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each tracked term per week, which is granular enough to link a spike to a news story.

    Like ``term_trend``, but for weeks starting on Monday. ``n_total`` is the week's total comment count.
    """
    return trends.term_trend(
        dataset.read_comment_texts(spark, data_dir),
        dataset.vocabulary(spark, data_dir),
        "week",
    )


WEEKLY_TERM_TREND_SQL = f"""
WITH {_MONTHS_SQL},
weeks AS (SELECT date_trunc('week', utc_date)::DATE AS period_start, count(*) AS total FROM documents GROUP BY 1),
weekly AS (SELECT term, date_trunc('week', utc_date)::DATE AS period_start, count(*) AS n FROM mentions GROUP BY 1, 2),
span AS (SELECT generate_series(min(period_start), max(period_start), INTERVAL 7 DAY) AS starts FROM weeks)
SELECT term, period_start, coalesce(n, 0) AS n_comments, coalesce(total, 0) AS n_total, n_comments / total AS share
FROM (SELECT term, unnest((SELECT starts FROM span))::DATE AS period_start FROM terms)
LEFT JOIN weekly USING (term, period_start) LEFT JOIN weeks USING (period_start)"""


def term_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly spikes in mentions of each tracked term.

    A spike has at least five mentions and at least three times the term's share over the previous six months;
    ``lift`` is that ratio. A spike usually indicates a news story.
    """
    return _rename_period_to_month(
        trends.detect_spikes(_monthly_trend(spark, data_dir))
    )


TERM_SPIKES_SQL = f"""
WITH {_MONTHS_SQL},
compared AS MATERIALIZED (
    SELECT term, month_start, n AS n_comments, n_total,
           (SELECT coalesce(sum(b.n), 0)::BIGINT FROM counts b WHERE b.term = c.term
                AND date_diff('month', b.month_start, c.month_start) BETWEEN 1 AND 6) AS base_comments,
           (SELECT coalesce(sum(b.n_total), 0)::BIGINT FROM totals b
                WHERE date_diff('month', b.month_start, c.month_start) BETWEEN 1 AND 6) AS base_total
    FROM counts c JOIN totals USING (month_start)
)
SELECT *, (n_comments / n_total) / ((base_comments + 1) / base_total) AS lift FROM compared
WHERE n_comments >= 5 AND n_comments * base_total >= 3 * (base_comments + 1) * n_total"""


def term_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seasonality of each tracked term by calendar month.

    Returns twelve rows per mentioned term, aggregated across years. A ``lift`` above 1 means an above-average
    mention rate in that month. A high ``n_peak_years`` distinguishes an annual event from a one-off spike.
    """
    return trends.seasonality(
        dataset.read_comment_texts(spark, data_dir), dataset.vocabulary(spark, data_dir)
    )


TERM_SEASONALITY_SQL = f"""
WITH {_MONTHS_SQL},
grid AS (
    SELECT term, overall, unnest(range(1, 13))::INT AS calendar_month
    FROM (SELECT term, sum(n) / (SELECT sum(n_total) FROM totals) AS overall FROM counts GROUP BY 1)
),
seasons AS (
    SELECT term, month(month_start) AS calendar_month, sum(n)::BIGINT AS n, count(*) FILTER (place = 1) AS peaks
    FROM (
        SELECT *, row_number() OVER (PARTITION BY term, year(month_start) ORDER BY n DESC, month_start) AS place
        FROM counts
    ) GROUP BY 1, 2
),
pooled AS (SELECT month(month_start) AS calendar_month, sum(n_total) AS n_total FROM totals GROUP BY 1)
SELECT term, calendar_month::INT AS calendar_month, coalesce(n, 0) AS n_comments,
       n_comments / n_total / overall AS lift, coalesce(peaks, 0)::INT AS n_peak_years
FROM grid LEFT JOIN seasons USING (term, calendar_month) LEFT JOIN pooled USING (calendar_month)"""


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score and label for each comment.

    ``score`` is the mean valence of the ``n_matched`` lexicon words in the body, scaled to [-1, 1], and its
    sign determines ``label``. A body with no lexicon words is neutral. Negation is not handled.
    """
    return sentiment.comment_sentiment(
        dataset.read_comment_texts(spark, data_dir),
        _read_sentiment_words(spark, data_dir),
    )


COMMENT_SENTIMENT_SQL = f"""
WITH {_DOCUMENTS_SQL}, {_MOODS_SQL}
SELECT id, coalesce(matched, 0)::INT AS n_matched, coalesce(mood / matched / 5, 0) AS score,
       CASE WHEN mood > 0 THEN 'positive' WHEN mood < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM documents LEFT JOIN moods USING (id)"""


def term_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sentiment of the comments that mention each tracked term.

    Comments are labelled as in ``comment_sentiment``. ``net_sentiment`` is the positive share of a month's
    mentions minus the negative share. Months with no mentions are omitted.
    """
    comments = dataset.read_comment_texts(spark, data_dir)
    vocabulary = dataset.vocabulary(spark, data_dir)
    return _rename_period_to_month(
        sentiment.sentiment_trend(
            comments, vocabulary, _read_sentiment_words(spark, data_dir)
        )
    )


TERM_SENTIMENT_TREND_SQL = f"""
WITH {_MONTHS_SQL}, {_MOODS_SQL}
SELECT term, month_start, count(*) AS n_comments, count(*) FILTER (mood > 0) AS n_positive,
       count(*) FILTER (mood < 0) AS n_negative, (n_positive - n_negative) / n_comments AS net_sentiment
FROM mentions LEFT JOIN moods USING (id) GROUP BY 1, 2"""


def service_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each comment's score and label, or an error code, from an external service's logged responses.

    Calls can time out, fail and be retried, so each comment's latest valid response is used. If there is none,
    ``error`` describes the latest call: ``no_reply``, ``malformed``, ``refused`` or ``no_sentiment``.
    """
    return sentiment_service.parse_sentiment_log(_read_sentiment_calls(spark, data_dir))


SERVICE_SENTIMENT_SQL = f"""
WITH replies AS MATERIALIZED (SELECT *, {sql.json_object('reply_text')} AS doc FROM sentiment_replies),
outcomes AS (
    SELECT *, doc ->> '$.docSentiment.type' AS polarity,
           CASE WHEN reply_text IS NULL THEN 'no_reply' WHEN doc IS NULL THEN 'malformed'
                WHEN (doc ->> 'status') IS DISTINCT FROM 'OK' THEN 'refused'
                WHEN coalesce(polarity, '') NOT IN ('positive', 'negative', 'neutral') THEN 'no_sentiment'
           END AS error
    FROM replies
)
SELECT comment_id, call_id, count(*) OVER (PARTITION BY comment_id) AS n_calls,
       CASE WHEN error IS NULL THEN TRY_CAST(doc ->> '$.docSentiment.score' AS DOUBLE) END AS score,
       CASE WHEN error IS NULL THEN polarity END AS label, error
FROM outcomes QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY error IS NULL DESC, call_id DESC) = 1"""


def sentiment_with_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment with the offline scorer, recording errors instead of failing the job.

    This simulates a run against a real service, which would be passed to ``score_comments`` in the same way.
    Each deduplicated comment gets either a ``score`` and ``label``, or an ``error``.
    """
    return sentiment_service.score_comments(
        dataset.comments(spark, data_dir), sentiment_service.offline_scorer
    )


SENTIMENT_WITH_SCORER_SQL = f"""
WITH {sql.LATEST_COMMENTS_CTE},
marks AS (
    SELECT id, len(string_split(body, '!')) - 1 AS e, len(string_split(body, '?')) - 1 AS q,
           CASE WHEN coalesce(body, '') = '' THEN 'no_text' WHEN length(body) > 5000 THEN 'io_error'
                WHEN body = '[deleted]' THEN 'malformed' END AS error
    FROM latest
)
SELECT id, CASE WHEN error IS NULL THEN (e - q) / (e + q + 1) END AS score,
       CASE WHEN error IS NULL THEN ['negative', 'neutral', 'positive'][sign(e - q) + 2] END AS label, error
FROM marks"""


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the service-labelled comments, then predict labels for the whole corpus.

    The classifier replaces the service to avoid per-call costs. 20% of the labelled comments are held out
    as the ``test`` split; compare their ``service_label`` and ``predicted_label`` to measure the model's
    accuracy.
    """
    comments = dataset.read_comment_texts(spark, data_dir)
    labels = sentiment_classifier.get_service_labels(
        _read_sentiment_calls(spark, data_dir)
    )
    model = sentiment_classifier.train(comments, labels)
    model.save(allocate_scratch_path(spark, "classifier"))
    return sentiment_classifier.join_labels(
        sentiment_classifier.predict(model, comments), labels
    )


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def _read_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_words")


def _read_sentiment_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "sentiment_replies"))


def _monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.term_trend(
        dataset.read_comment_texts(spark, data_dir), dataset.vocabulary(spark, data_dir)
    )


def _rename_period_to_month(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "month_start")
