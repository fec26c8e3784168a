"""Extract features from posts: term and n-gram counts, vocabularies and TF-IDF weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode, expr

from quadrille.functions.text import char_ngrams, stem_words, terms, word_ngrams
from quadrille.functions.vectors import sparse_vector
from quadrille.operators.terms import (
    assemble_sparse_rows,
    learn_vocabulary,
    compute_token_frequencies,
    with_tfidf,
)
from quadrille.plans.topics.inputs import (
    DEV_FILTER,
    POST_KEYS,
    TRAIN_FILTER,
    count_post_terms,
    read_posts,
)
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_table

# Minimal baseline vocabulary for classification: one word per topic.
TOPIC_WORDS = ("atheism", "graphics", "space", "religion")
MIN_POSTS = 10


def vocabulary_report(
    spark: SparkSession,
    data_dir: str,
    *,
    fixed_terms: Sequence[str] = TOPIC_WORDS,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Summarize the training text in one row: vocabulary sizes, sparsity and out-of-vocabulary dev terms.

    ``avg_nonzero`` is the mean number of distinct terms per post; ``fixed_avg_nonzero`` is the same
    mean restricted to ``fixed_terms``. ``pruned_size`` counts terms that occur in at least ``min_posts``
    posts, and ``char_gram_size`` counts distinct character bigrams and trigrams.
    """
    posts = read_posts(spark, data_dir)
    ngrams = posts.filter(TRAIN_FILTER).select(explode(char_ngrams("body"))).distinct()
    term_stats = (
        posts.filter(f"{TRAIN_FILTER} OR {DEV_FILTER}")
        .select("subset", explode(array_distinct(terms("body"))).alias("term"))
        .groupBy("term")
        .agg(
            expr(f"count_if({TRAIN_FILTER}) AS n_posts"),
            expr(f"bool_or({DEV_FILTER}) AS in_dev"),
        )
        .withColumn("fixed", col("term").isin(*fixed_terms))
    )
    totals = term_stats.selectExpr(
        "count_if(n_posts > 0) AS vocabulary_size",
        "min(term) FILTER (WHERE n_posts > 0) AS first_term",
        "max(term) FILTER (WHERE n_posts > 0) AS last_term",
        "coalesce(sum(n_posts), 0) AS nonzero",
        "coalesce(sum(n_posts) FILTER (WHERE fixed), 0) AS fixed_nonzero",
        f"count_if(n_posts >= {max(min_posts, 1)}) AS pruned_size",
        "try_divide(count_if(in_dev AND n_posts = 0), count_if(in_dev)) AS dev_missing_fraction",
    )
    return totals.withColumns(
        {
            "train_posts": read_table(spark, data_dir, "posts")
            .filter(TRAIN_FILTER)
            .agg(count("*"))
            .scalar(),
            "char_gram_size": ngrams.agg(count("*")).scalar(),
        }
    ).selectExpr(
        "train_posts",
        "vocabulary_size",
        "first_term",
        "last_term",
        "try_divide(nonzero, train_posts) AS avg_nonzero",
        "try_divide(try_divide(nonzero, train_posts), vocabulary_size) AS nonzero_fraction",
        "try_divide(fixed_nonzero, train_posts) AS fixed_avg_nonzero",
        "pruned_size",
        "char_gram_size",
        "dev_missing_fraction",
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count terms per post using the training vocabulary, which is indexed alphabetically.

    Also saves the counts as ``count_vectors``: one MLlib sparse vector per post, including empty vectors.
    """
    posts = read_posts(spark, data_dir)
    vocabulary = learn_vocabulary(posts.filter(TRAIN_FILTER), terms("body"))
    indexed_counts = vocabulary.look_up(count_post_terms(posts), "term_index")
    vector = sparse_vector(vocabulary.size, col("indices"), col("values")).alias(
        "counts"
    )
    Outputs(spark, output_dir).save(
        "count_vectors",
        assemble_sparse_rows(indexed_counts, POST_KEYS, "occurrences").select(
            *POST_KEYS, vector
        ),
    )
    return indexed_counts.filter("term_index IS NOT NULL").select(
        "post_id", "term", "term_index", "occurrences"
    )


def pruned_vocabulary(
    spark: SparkSession, data_dir: str, *, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Index the terms that occur in at least ``min_posts`` training posts, with their frequencies."""
    vocabulary = learn_vocabulary(
        read_posts(spark, data_dir).filter(TRAIN_FILTER), terms("body"), min_posts
    )
    return vocabulary.terms.select("term", "term_index", "n_posts", "occurrences")


def char_ngram_vocabulary(
    spark: SparkSession, data_dir: str, *, shortest: int = 2, longest: int = 3
) -> DataFrame:
    """Count character n-grams in the training posts, including spaces and punctuation."""
    ngrams = char_ngrams("body", shortest, longest)
    return compute_token_frequencies(
        read_posts(spark, data_dir).filter(TRAIN_FILTER), ngrams
    ).withColumnRenamed("term", "gram")


def word_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word bigrams in the training posts, grouped by topic."""
    posts = (
        read_posts(spark, data_dir)
        .filter(TRAIN_FILTER)
        .withColumn("terms", terms("body"))
    )
    return compute_token_frequencies(
        posts, word_ngrams("terms", 2), by=["topic"]
    ).withColumnRenamed("term", "bigram")


def normalized_post_text(
    spark: SparkSession, data_dir: str, *, word_length: int = 4
) -> DataFrame:
    """Normalize each post: lowercase, mask digits, strip punctuation and truncate words to rough stems.

    In ``normalized`` each word is preceded by one space.
    """
    posts = read_posts(spark, data_dir).withColumn(
        "words", stem_words("body", word_length)
    )
    return posts.selectExpr(
        "post_id",
        "concat_ws(' ', '', words) AS normalized",
        "bigint(size(words)) AS n_words",
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for every post, using document frequencies from the training posts."""
    posts = read_posts(spark, data_dir)
    train_posts = posts.filter(TRAIN_FILTER)
    weighted_terms = with_tfidf(
        count_post_terms(posts),
        learn_vocabulary(train_posts, terms("body")),
        train_posts.count(),
        ["post_id"],
    )
    return weighted_terms.filter("idf IS NOT NULL").select(
        "post_id", "term", "idf", "weight"
    )
