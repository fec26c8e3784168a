"""Build a labelled corpus from raw messages."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, when

from quadrille.functions.messages import PART_REMOVERS, extract_message_body
from quadrille.operators.ranking import first_fraction_condition
from quadrille.runtime import checkpoint, repartition_if_small
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_table

# Newsgroups to classify, in label order.
TOPICS = ("alt.atheism", "comp.graphics", "sci.space", "talk.religion.misc")


def build_labelled_corpus(
    messages: DataFrame,
    topics: Sequence[str] = TOPICS,
    remove: Sequence[str] = tuple(PART_REMOVERS),
) -> DataFrame:
    """Return deduplicated ``(message_id, subset, topic, label, body)`` rows for the given topics.

    The first half of the test messages, ordered by ID, is assigned to the ``dev`` subset.
    """
    filtered_messages = messages.filter(
        col("newsgroup").isin(*topics) & col("subset").isin("train", "test")
    )
    cleaned_messages = repartition_if_small(filtered_messages).withColumn(
        "body", extract_message_body("message", remove)
    )
    posts = checkpoint(
        cleaned_messages.selectExpr(
            "message_id", "subset", "newsgroup AS topic", "body"
        ).distinct()
    )
    is_test = col("subset") == "test"
    is_dev = is_test & first_fraction_condition(
        posts.filter(is_test), "message_id", Fraction(1, 2)
    )
    return posts.select(
        "message_id",
        when(is_dev, "dev").otherwise(col("subset")).alias("subset"),
        "topic",
        (array_position(lit(list(topics)), col("topic")) - 1)
        .cast("int")
        .alias("label"),
        "body",
    )


def post_corpus_load(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = TOPICS,
    remove: Sequence[str] = tuple(PART_REMOVERS),
    n_examples: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter messages by topic, extract their bodies, and split them into train, dev and test subsets.

    Headers, signatures and quotes are removed because they would let a classifier learn the author
    instead of the topic. Saves ``corpus`` partitioned by subset, ``subset_sizes``, and
    ``first_training_posts`` for inspection.
    """
    posts = build_labelled_corpus(
        read_table(spark, data_dir, "raw_posts"), topics, remove
    )
    outputs = Outputs(spark, output_dir)
    corpus = outputs.save("corpus", posts, partition_by=["subset"])
    outputs.save_all(
        {
            "subset_sizes": corpus.groupBy("subset").agg(count("*").alias("n_posts")),
            "first_training_posts": corpus.filter("subset = 'train'")
            .orderBy("message_id")
            .limit(n_examples),
        }
    )
    return corpus
