"""Word frequencies, neighbor counts and co-occurrence stripes.

Two words co-occur when they appear in the same phrase or context window. A term's *stripe* is
the set of words it co-occurs with. Restricting stripes to a fixed *basis* of words gives every
term a feature vector of bounded size, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from quadrille.functions.text import split_words
from quadrille.operators.ranking import top_n
from quadrille.runtime import broadcast_if_small


@dataclass(frozen=True)
class WordLists:
    """The vocabulary terms and the basis words used as their features, each with at most ``size`` rows."""

    vocabulary: DataFrame
    basis: DataFrame
    size: int


def explode_words(ngrams_df: DataFrame) -> DataFrame:
    """Explode each phrase into one ``(word, ngram_count)`` row per word."""
    return ngrams_df.select(explode(split_words("ngram")).alias("word"), "ngram_count")


def compute_word_totals(ngrams_df: DataFrame) -> DataFrame:
    """Return ``(word, total)``, summing the phrase counts over each word's occurrences."""
    return (
        explode_words(ngrams_df)
        .groupBy("word")
        .agg(F.sum("ngram_count").alias("total"))
    )


def exclude_words(
    df: DataFrame, excluded_df: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop rows whose ``word_col`` matches a ``word`` in ``excluded_df``."""
    return df.join(
        excluded_df.select(col("word").alias(word_col)), word_col, "left_anti"
    ).select(df.columns)


def select_vocabulary(
    totals_df: DataFrame, stop_words_df: DataFrame, size: int
) -> DataFrame:
    """Return ``(rank, word, total)`` for the ``size`` most frequent words, excluding stop words."""
    return top_n(exclude_words(totals_df, stop_words_df), [desc("total"), "word"], size)


def select_basis_words(vocabulary_df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` least frequent vocabulary words, in rank order.

    These words are frequent enough to give good coverage, yet rare enough to be informative.
    """
    return vocabulary_df.orderBy(desc("rank")).limit(size).orderBy("rank")


def _explode_with_position(
    df: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its ``position``.

    For a plain ``explode``, the optimizer infers a non-empty filter that re-evaluates the tokenizer
    expression producing the array. The outer variant avoids this.
    """
    return df.select(
        "*", posexplode_outer(array_col).alias("position", output_col)
    ).filter("position IS NOT NULL")


def build_phrase_contexts(ngrams_df: DataFrame) -> DataFrame:
    """Return ``(word, context)`` for each distinct word in each phrase, with the phrase's words as context."""
    phrases_df = ngrams_df.select(array_distinct(split_words("ngram")).alias("context"))
    return _explode_with_position(phrases_df, "context", "word").select(
        "word", "context"
    )


def build_window_contexts(
    texts_df: DataFrame, words_col: Column, reach: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, word, context)`` for each word position, with a window of ``reach`` words on each side."""
    window_start = greatest(col("position") - reach, lit(0))
    context_col = F.slice(
        "words", window_start + 1, col("position") + reach - window_start + 1
    )
    exploded_df = _explode_with_position(
        texts_df.select(*keep, words_col.alias("words")), "words", "word"
    )
    return exploded_df.select(*keep, "word", context_col.alias("context"))


def build_cooccurrence_pairs(
    contexts_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, word, neighbor)`` with duplicates. Self-pairs are included so that no word is dropped."""
    return _explode_with_position(contexts_df, "context", "neighbor").select(
        *keep, "word", "neighbor"
    )


def count_neighbors(
    contexts_df: DataFrame, of_words: Column | None = None
) -> DataFrame:
    """Return ``(word, neighbors)``, counting the distinct other words that each word co-occurs with.

    Pairs are deduplicated on both columns, which spreads frequent words across tasks and avoids skew.
    If ``of_words``, a predicate on ``word``, is given, only matching pairs are shuffled. Otherwise,
    each pair is shuffled in one direction and then counted for both of its words.
    """
    if of_words is None:
        pairs_df = (
            build_cooccurrence_pairs(contexts_df).filter("word <= neighbor").distinct()
        )
        group_key = explode(array("word", "neighbor"))
    else:
        pairs_df = build_cooccurrence_pairs(contexts_df.filter(of_words)).distinct()
        group_key = col("word")
    return (
        pairs_df.select(
            expr("word <> neighbor").alias("other"), group_key.alias("word")
        )
        .groupBy("word")
        .agg(count_if("other").alias("neighbors"))
    )


def aggregate_stripes(pairs_df: DataFrame) -> DataFrame:
    """Aggregate ``(term, word)`` pairs into ``(term, stripe)``. Stripes are sorted and exclude the term itself."""
    return (
        pairs_df.filter("term <> word")
        .distinct()
        .groupBy("term")
        .agg(sort_array(collect_list("word")).alias("stripe"))
    )


def build_basis_pairs(contexts_df: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return ``(term, word)``, with duplicates, for every vocabulary term in the context of a basis word.

    Contexts are filtered to basis words first, so only a small fraction of them is exploded.
    """
    basis_df = broadcast_if_small(word_lists.basis.select("word"), word_lists.size)
    vocabulary_df = broadcast_if_small(
        word_lists.vocabulary.selectExpr("word AS term"), word_lists.size
    )
    pairs_df = build_cooccurrence_pairs(
        contexts_df.join(basis_df, "word", "left_semi")
    ).withColumnRenamed("neighbor", "term")
    return pairs_df.join(vocabulary_df, "term", "left_semi")


def build_stripes(contexts_df: DataFrame, word_lists: WordLists) -> DataFrame:
    """Build the stripe of basis words for each vocabulary term, omitting empty stripes."""
    return aggregate_stripes(build_basis_pairs(contexts_df, word_lists))


def with_stripe_size(stripes_df: DataFrame) -> DataFrame:
    """Add ``stripe_size``, the number of words in each stripe."""
    return stripes_df.withColumn("stripe_size", F.size("stripe").cast("long"))


def build_inverted_index(stripes_df: DataFrame) -> DataFrame:
    """Return ``(basis_word, terms, stripe_sizes, n_terms)``. Posting lists are bounded by the vocabulary size."""
    return (
        with_stripe_size(stripes_df)
        .select("term", "stripe_size", explode("stripe").alias("basis_word"))
        .groupBy("basis_word")
        .agg(sort_array(collect_list(struct("term", "stripe_size"))).alias("postings"))
        .selectExpr(
            "basis_word",
            "postings.term AS terms",
            "postings.stripe_size AS stripe_sizes",
            "CAST(size(postings) AS BIGINT) AS n_terms",
        )
    )
