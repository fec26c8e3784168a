"""Bag-of-words features in long format: one row per post and term."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    log,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    when,
)

from quadrille.operators.joins import skew_aware_join
from quadrille.operators.ranking import with_global_index


class Vocabulary(NamedTuple):
    """A lookup table and its row count. Each row holds a ``term``, its ``n_posts`` and any other attributes."""

    terms: DataFrame
    size: int

    def look_up(
        self, df: DataFrame, *columns: Column | str, row_width: int = 1
    ) -> DataFrame:
        """Join the given vocabulary columns on ``term``; they are null for out-of-vocabulary terms."""
        term_attributes = self.terms.select("term", "n_posts", *columns)
        return skew_aware_join(
            df, term_attributes, "term", "n_posts", self.size, row_width
        )


def count_terms(
    posts: DataFrame,
    tokens: Column,
    keep_columns: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return ``(*keep_columns, term, occurrences)`` for each distinct token in each post.

    Counts are run lengths in each row's sorted token array, which avoids a shuffle. With
    ``keep_empty``, a post without tokens yields one row with a null term.
    """
    token_runs = (
        posts.select(*keep_columns, sort_array(tokens).alias("tokens"))
        .selectExpr(
            "*",
            "array_compact(transform(tokens, (t, i) -> IF(t <=> get(tokens, i + 1), NULL, i))) AS run_ends",
        )
        .select("*", posexplode_outer("run_ends").alias("run", "run_end"))
    )
    return (
        token_runs if keep_empty else token_runs.filter("run IS NOT NULL")
    ).selectExpr(
        *keep_columns,
        "get(tokens, run_end) AS term",
        "CAST(run_end - coalesce(get(run_ends, run - 1), -1) AS BIGINT) AS occurrences",
    )


def compute_token_frequencies(
    posts: DataFrame, tokens: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, term, occurrences, n_posts)`` for each distinct token across the posts.

    Each post's tokens are concatenated with its distinct tokens, so that one partial aggregation yields
    both counts; a distinct count of post IDs would shuffle every (post, term) pair.
    """
    combined_tokens = posts.select(*by, tokens.alias("tokens")).selectExpr(
        *by,
        "size(tokens) AS n_tokens",
        "concat(tokens, array_distinct(tokens)) AS listed",
    )
    return (
        combined_tokens.select(
            "*", posexplode_outer("listed").alias("position", "term")
        )
        .filter("position IS NOT NULL")
        .groupBy(*by, "term")
        .agg(
            expr("count_if(position < n_tokens) AS occurrences"),
            expr("count_if(position >= n_tokens) AS n_posts"),
        )
    )


def learn_vocabulary(
    posts: DataFrame, tokens: Column, min_posts: int = 1
) -> Vocabulary:
    """Index the tokens found in at least ``min_posts`` posts, with a 0-based ``term_index`` in code point order."""
    frequent_terms = compute_token_frequencies(posts, tokens).filter(
        col("n_posts") >= min_posts
    )
    return Vocabulary(*with_global_index(frequent_terms, ["term"], "term_index"))


def with_tfidf(
    term_counts: DataFrame,
    vocabulary: Vocabulary,
    n_training_posts: int,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``term_index``, ``idf`` and a TF-IDF ``weight``, L2-normalized per post; all are null for unknown terms.

    ``keys`` identify a post. The smoothed ``idf = ln((1 + n) / (1 + df)) + 1`` gives a nonzero weight even
    to terms that appear in every post; MLlib's ``IDF`` omits the final ``+ 1``.
    """
    idf = log((1 + n_training_posts) / (1 + col("n_posts"))) + 1
    tfidf = col("occurrences") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys)))
    return vocabulary.look_up(term_counts, "term_index", idf.alias("idf")).withColumn(
        "weight", tfidf / l2_norm
    )


def assemble_sparse_rows(
    entries: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one sparse row ``(*keys, indices, values)`` per post, with entries sorted by ``term_index``.

    Rows with a null ``term_index`` add no entry, but their post still appears in the output.
    """
    entry = when(
        col("term_index").isNotNull(),
        struct("term_index", col(value_column).alias("value")),
    )
    return (
        entries.groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(*keys, "entries.term_index AS indices", "entries.value AS values")
    )
