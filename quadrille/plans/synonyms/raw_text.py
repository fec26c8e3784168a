"""Compute co-occurrence directly from raw text, where overlapping n-grams would overcount each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from quadrille.functions.similarity import SCORES, comparable
from quadrille.functions.text import word_ngrams, extract_words
from quadrille.operators.cooccurrence import (
    build_stripes,
    build_cooccurrence_pairs,
    aggregate_stripes,
    build_window_contexts,
    with_stripe_size,
    exclude_words,
)
from quadrille.operators.overlaps import find_nearest_stripes
from quadrille.operators.ranking import top_n
from quadrille.operators.terms import compute_token_frequencies
from quadrille.plans.synonyms.inputs import (
    BASIS_SIZE,
    VOCABULARY_SIZE,
    build_word_lists,
)
from quadrille.runtime import checkpoint, repartition_if_small
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_table

WINDOW_RADIUS = 2


def _read_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "posts").select("body"))


def text_to_fivegrams(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Convert posts to an n-gram count table in the input format of the synonym jobs."""
    posts = _read_post_bodies(spark, data_dir).select(
        extract_words("body").alias("words")
    )
    return compute_token_frequencies(posts, word_ngrams("words", n)).selectExpr(
        "term AS ngram", "occurrences AS ngram_count", "n_posts AS post_count"
    )


def window_stripes_from_text(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reach: int = WINDOW_RADIUS,
) -> DataFrame:
    """Build each word's stripe from the words within ``reach`` positions of it in any post.

    Stop words count toward the window but are filtered out afterwards. No basis is applied, so a
    stripe can be as large as the vocabulary; :func:`synonyms_from_raw_text` builds bounded stripes.
    Saves ``window_stripes``, which other jobs accept as ``stripes_path``.
    """
    contexts = build_window_contexts(
        _read_post_bodies(spark, data_dir), extract_words("body"), reach
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    pairs = build_cooccurrence_pairs(
        exclude_words(contexts, stop_words)
    ).withColumnRenamed("neighbor", "term")
    stripes = aggregate_stripes(exclude_words(pairs, stop_words, "term"))
    return with_stripe_size(Outputs(spark, output_dir).save("window_stripes", stripes))


def synonyms_from_raw_text(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: int = WINDOW_RADIUS,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    n_pairs: int = 20,
) -> DataFrame:
    """Find the most similar word pairs in the posts, using the basis words in their context windows."""
    bodies = _read_post_bodies(spark, data_dir)
    words = extract_words("body")
    totals = (
        bodies.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("total"))
    )
    word_lists = build_word_lists(
        totals, read_table(spark, data_dir, "stop_words"), vocabulary_size, basis_size
    )
    stripes = checkpoint(
        build_stripes(build_window_contexts(bodies, words, reach), word_lists)
    )
    # Any pair in the global top n is also in its first term's top n.
    scores = (
        find_nearest_stripes(stripes, n_pairs)
        .filter("term_a < term_b")
        .select("term_a", "term_b", *SCORES)
    )
    return top_n(scores, [comparable("cosine").desc(), "term_a", "term_b"], n_pairs)
