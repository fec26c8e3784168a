"""Streaming topic classification for incoming posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.models.linear import LinearClassifiers
from quadrille.models.naive_bayes import TIE, fit_naive_bayes
from quadrille.plans.topics.inputs import (
    TRAIN_FILTER,
    count_post_terms,
    read_posts,
    count_training_posts_by_topic,
)
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import stream_table
from quadrille.streaming.runner import FILES_PER_BATCH, write_stream_to_table


def stream_topic_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 0.1,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify incoming posts outside the training split and append the results to ``predicted_topics``.

    The first run fits naive Bayes on the training posts and saves it as ``topic_model``. All runs
    score with the saved model, so a post's topic does not depend on when it arrives.
    """
    outputs = Outputs(spark, output_dir)
    model_table = outputs.table("topic_model")
    if not model_table.latest():
        train_posts = read_posts(spark, data_dir).filter(TRAIN_FILTER)
        fit_naive_bayes(
            count_post_terms(train_posts),
            count_training_posts_by_topic(train_posts),
            [alpha],
        ).save(model_table)
    model = LinearClassifiers.load(model_table)

    def predict(posts: DataFrame, batch_id: int) -> DataFrame:
        predictions = model.predict(
            count_post_terms(posts), ["post_id"], "occurrences", TIE
        )
        return predictions.selectExpr(
            "post_id", "predicted_topic", "array_max(scores) AS log_score"
        )

    post_stream = stream_table(spark, data_dir, "posts", files_per_batch).filter(
        f"NOT {TRAIN_FILTER}"
    )
    return write_stream_to_table(
        outputs.growing_table("predicted_topics"), post_stream, poll_seconds, predict
    )
