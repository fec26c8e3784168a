"""Inputs and saved steps that the word similarity jobs have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.operators.cooccurrence import (
    WordLists,
    build_stripes,
    select_basis_words,
    select_vocabulary,
    build_phrase_contexts,
    compute_word_totals,
)
from quadrille.operators.ranking import with_global_index
from quadrille.runtime import checkpoint, repartition_if_small
from quadrille.sources.ngrams import parse_valid_ngrams
from quadrille.sources.outputs import Outputs
from quadrille.sources.stripe_text import parse_stripe_lines
from quadrille.sources.tables import is_saved_table, read_table, read_text

VOCABULARY_SIZE = 10_000
BASIS_SIZE = 1_000


def read_ngrams(
    spark: SparkSession, data_dir: str, ngram_files: str | None = None
) -> DataFrame:
    """Read ``(ngram, ngram_count)`` from the text files or table at ``ngram_files``, or from ``data_dir`` if unset."""
    if ngram_files is None:
        ngrams = read_table(spark, data_dir, "ngrams")
    elif is_saved_table(spark, ngram_files):
        ngrams = spark.read.parquet(ngram_files)
    else:
        ngrams = parse_valid_ngrams(read_text(spark, ngram_files))
    return repartition_if_small(ngrams.select("ngram", "ngram_count"))


def build_word_lists(
    totals: DataFrame, stop_words: DataFrame, vocabulary_size: int, basis_size: int
) -> WordLists:
    """Build the vocabulary and basis for use within a single job."""
    vocabulary = checkpoint(select_vocabulary(totals, stop_words, vocabulary_size))
    return WordLists(
        vocabulary, select_basis_words(vocabulary, basis_size), vocabulary_size
    )


def materialize_word_lists(
    outputs: Outputs,
    ngrams: DataFrame,
    stop_words: DataFrame,
    vocabulary_size: int,
    basis_size: int,
) -> WordLists:
    """Materialize the vocabulary and basis as two tables, each in rank order."""
    vocabulary = outputs.step(
        "vocabulary",
        lambda: select_vocabulary(
            compute_word_totals(ngrams), stop_words, vocabulary_size
        ),
        [ngrams, stop_words, vocabulary_size],
    )
    basis = outputs.step(
        "basis",
        lambda: select_basis_words(vocabulary, basis_size),
        [basis_size],
        after="vocabulary",
    )
    return WordLists(vocabulary, basis, vocabulary_size)


def materialize_stripes(
    outputs: Outputs, ngrams: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Materialize the stripes as a table, using the word lists from :func:`materialize_word_lists`."""
    return outputs.step(
        "stripes",
        lambda: build_stripes(build_phrase_contexts(ngrams), word_lists),
        after="basis",
    )


def build_corpus_stripes(
    spark: SparkSession, data_dir: str, vocabulary_size: int, basis_size: int
) -> tuple[DataFrame, WordLists]:
    """Return the lazily evaluated stripes of the parsed corpus and the word lists used to build them."""
    ngrams = read_ngrams(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    word_lists = build_word_lists(
        compute_word_totals(ngrams), stop_words, vocabulary_size, basis_size
    )
    return build_stripes(build_phrase_contexts(ngrams), word_lists), word_lists


def load_stripes(
    spark: SparkSession,
    data_dir: str,
    stripes_path: str | None,
    vocabulary_size: int,
    basis_size: int,
) -> DataFrame:
    """Load stripes from ``stripes_path``, or build them from the corpus if no path is given.

    The path may be a stripes table saved by a job, or text files with one stripe per line.
    The result is checkpointed or backed by Parquet, so it is cheap to reuse.
    """
    if stripes_path is None:
        return checkpoint(
            build_corpus_stripes(spark, data_dir, vocabulary_size, basis_size)[0]
        )
    if is_saved_table(spark, stripes_path):
        return spark.read.parquet(stripes_path).select("term", "stripe")
    return checkpoint(
        parse_stripe_lines(read_text(spark, stripes_path)).select("term", "stripe")
    )


def derive_word_lists(stripes: DataFrame) -> WordLists:
    """Derive the vocabulary from the stripes' terms and the basis from their words, both ranked alphabetically."""
    (terms, n_terms), (words, n_words) = (
        with_global_index(
            stripes.selectExpr(f"{expr} AS word").distinct(), ["word"], "position"
        )
        for expr in ("term", "explode(stripe)")
    )
    select_exprs = ("int(position + 1) AS rank", "word")
    return WordLists(
        terms.selectExpr(*select_exprs),
        words.selectExpr(*select_exprs),
        max(n_terms, n_words, 1),
    )
