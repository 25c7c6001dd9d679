"""Sentiment classifier trained on the external service's labels, to label other comments without API calls."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit, when

from threadloom.functions.text import tokenize
from threadloom.operators.comments import deduplicate_comments
from threadloom.operators.partitioning import join_skewed
from threadloom.operators.sentiment_service import LABELS, parse_sentiment_log
from threadloom.sources.scratch import materialize, write_snapshot

# One in this many labelled comments is held out for testing.
TEST_EVERY = 5

# Number of hash buckets. Feature hashing keeps the model size fixed without dropping any words.
N_FEATURES = 2**16


def get_service_labels(call_log: DataFrame) -> DataFrame:
    """Return the ``service_label`` and train/test ``split`` of each labelled comment ``id``."""
    split = when(col("call_id") % TEST_EVERY == 0, "test").otherwise("train")
    successful_calls = parse_sentiment_log(call_log).where(col("error").isNull())
    return materialize(
        successful_calls.select("comment_id", split, "label").toDF(
            "id", "split", "service_label"
        )
    )


def train(
    comments: DataFrame,
    labels: DataFrame,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> PipelineModel:
    """Fit a sparse logistic regression on bag-of-words features from the ``train`` split only.

    If the training set is empty, the returned model always predicts neutral.
    """
    labelled = deduplicate_comments(
        join_skewed(comments, labels.where(col("split") == "train"), ["id"])
    )
    label_index = array_position(lit(list(LABELS)), col("service_label")) - 1
    examples = labelled.select(
        tokenize("body").alias("words"), label_index.cast("double").alias("label")
    )
    snapshot = write_snapshot(examples, n=count("*"))
    n_examples = snapshot.totals["n"]
    if not n_examples:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    vectorizer = HashingTF(
        inputCol="words", outputCol="features", binary=True, numFeatures=n_features
    )
    # Few words carry sentiment, so use L1 regularization, with the usual 1/sqrt(n) scaling.
    regression = LogisticRegression(
        family="multinomial",
        elasticNetParam=1.0,
        regParam=0.5 / math.sqrt(n_examples),
        maxIter=max_iterations,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(snapshot.rows)


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Return ``(id, predicted_label)`` for the latest fetch of each comment. Bodies are scored before any shuffle."""
    predicted_label = lit(list(LABELS))[col("prediction").cast("int")]
    scored = model.transform(
        comments.select("id", "retrieved_on", tokenize("body").alias("words"))
    )
    return deduplicate_comments(
        scored.select("id", "retrieved_on", predicted_label.alias("predicted_label"))
    ).drop("retrieved_on")


def join_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join service labels onto predictions, setting ``split`` to ``unlabelled`` for unmatched rows."""
    joined = predictions.join(labels, "id", "left").fillna({"split": "unlabelled"})
    return joined.select("id", "split", "service_label", "predicted_label")
