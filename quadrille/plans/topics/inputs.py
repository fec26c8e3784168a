"""Shared inputs and conventions for the topic jobs.

A post's *terms* are its lowercased sequences of two or more letters, numbers or underscores. Models
and vocabularies are fit on the ``train`` subset; out-of-vocabulary terms in other subsets are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from quadrille.functions.text import terms
from quadrille.operators.metrics import weighted_f1
from quadrille.operators.terms import count_terms
from quadrille.runtime import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    repartition_if_small,
)
from quadrille.sources.tables import read_table

TRAIN_FILTER = "subset = 'train'"
DEV_FILTER = "subset = 'dev'"
POST_KEYS = ["post_id", "subset", "topic"]
MAX_TOPICS = 200


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled corpus as ``(post_id, subset, topic, body)``."""
    return repartition_if_small(read_table(spark, data_dir, "posts"))


def count_post_terms(posts: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return ``(*POST_KEYS, term, occurrences)``. A post with no terms produces one row with a null term."""
    return count_terms(
        posts, terms("body") if tokens is None else tokens, POST_KEYS, keep_empty=True
    )


def count_training_posts_by_topic(posts: DataFrame) -> dict[str, int]:
    """Return the number of training posts per topic."""
    topic_counts = dict(
        collect_bounded(
            posts.filter(TRAIN_FILTER).groupBy("topic").count(), MAX_TOPICS, "topics"
        )
    )
    if not topic_counts:
        raise ValueError("There are no training posts.")
    return topic_counts


def compute_sweep_scores(
    predictions: DataFrame, parameters: Sequence[float]
) -> DataFrame:
    """Return ``(parameter, n_rows, correct, weighted_f1)`` per parameter value, even if it has no predictions."""
    parameter_grid = create_local_df(
        predictions.sparkSession,
        [(float(value),) for value in parameters],
        "parameter double",
    )
    scores = weighted_f1(predictions, ["parameter"], "topic", "predicted_topic")
    return parameter_grid.join(
        broadcast_if_small(scores, len(parameters)), "parameter", "left"
    ).fillna(0, ["n_rows", "correct"])
