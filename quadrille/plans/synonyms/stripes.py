"""Select the vocabulary and basis, then build, export and invert the co-occurrence stripes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array

from quadrille.operators.cooccurrence import (
    WordLists,
    build_basis_pairs,
    build_inverted_index,
    build_phrase_contexts,
    with_stripe_size,
    compute_word_totals,
)
from quadrille.operators.ranking import top_n
from quadrille.plans.synonyms.inputs import (
    BASIS_SIZE,
    VOCABULARY_SIZE,
    build_corpus_stripes,
    derive_word_lists,
    load_stripes,
    read_ngrams,
    materialize_stripes,
    materialize_word_lists,
    build_word_lists,
)
from quadrille.runtime import broadcast_if_small
from quadrille.sources.outputs import Outputs
from quadrille.sources.stripe_text import (
    format_stripe_lines,
    parse_stripe_lines,
    parse_word_list,
)
from quadrille.sources.tables import read_table, read_text


def vocabulary_and_basis(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the candidate terms and the basis words used as their features.

    Saves ``vocabulary`` and ``basis``, and returns the vocabulary read back from storage.
    """
    stop_words = read_table(spark, data_dir, "stop_words")
    ngrams = read_ngrams(spark, data_dir, ngram_files)
    word_lists = materialize_word_lists(
        Outputs(spark, output_dir), ngrams, stop_words, vocabulary_size, basis_size
    )
    basis = word_lists.basis.selectExpr("rank", "true AS in_basis")
    return word_lists.vocabulary.join(basis, "rank", "left").fillna({"in_basis": False})


def cooccurrence_stripes(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the set of basis words that co-occur in an n-gram with each vocabulary term.

    Saves ``vocabulary``, ``basis``, ``stripes`` and, as a spot check, ``last_stripes`` (the stripes of
    the last three terms alphabetically). With ``resume``, word lists already in ``output_dir`` are reused.
    """
    outputs = Outputs(spark, output_dir, resume)
    ngrams = read_ngrams(spark, data_dir, ngram_files)
    stop_words = read_table(spark, data_dir, "stop_words")
    word_lists = materialize_word_lists(
        outputs, ngrams, stop_words, vocabulary_size, basis_size
    )
    stripes = materialize_stripes(outputs, ngrams, word_lists)
    outputs.save("last_stripes", stripes.orderBy("term", ascending=False).limit(3))
    return with_stripe_size(stripes)


def stripe_text_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the stripes to ``stripe_text`` as text files, then read them back and return the parsed rows."""
    stripes, _ = build_corpus_stripes(spark, data_dir, vocabulary_size, basis_size)
    table = Outputs(spark, output_dir).table("stripe_text")
    return parse_stripe_lines(table.replace_with_text(format_stripe_lines(stripes)))


def stripe_inverted_index(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Build an inverted index from each basis word to its co-occurring terms and their stripe sizes."""
    stripes, _ = build_corpus_stripes(spark, data_dir, vocabulary_size, basis_size)
    return build_inverted_index(stripes)


def cooccurrence_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    stripes_path: str | None = None,
    basis_file: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Build the one-hot co-occurrence matrix with one row per vocabulary term, including all-zero rows.

    Rows and basis words are indexed from 0 by frequency, and ``columns`` lists the row's nonzero
    column indices. If given, ``basis_file`` (a text file with one list of quoted words) defines the
    columns instead, so that matrices from different corpora can be compared. With ``stripes_path``,
    the matrix is built from saved stripes, and its rows and columns are in alphabetical order.
    """
    if stripes_path:
        stripes = load_stripes(
            spark, data_dir, stripes_path, vocabulary_size, basis_size
        )
        word_lists = derive_word_lists(stripes)
    else:
        ngrams = read_ngrams(spark, data_dir)
        word_lists = build_word_lists(
            compute_word_totals(ngrams),
            read_table(spark, data_dir, "stop_words"),
            vocabulary_size,
            basis_size,
        )
    if basis_file:
        custom_basis = parse_word_list(read_text(spark, basis_file))
        word_lists = WordLists(
            word_lists.vocabulary,
            custom_basis,
            max(word_lists.size, custom_basis.count()),
        )
    ranked_basis = top_n(
        word_lists.basis.selectExpr("word", "rank AS place"), ["place"], word_lists.size
    )
    column_indices = ranked_basis.selectExpr("word", "rank - 1 AS column")
    if stripes_path:
        pairs = stripes.selectExpr("term", "explode(stripe) AS word")
    else:
        pairs = build_basis_pairs(build_phrase_contexts(ngrams), word_lists)
    nonzero_rows = (
        pairs.join(broadcast_if_small(column_indices, word_lists.size), "word")
        .filter("term <> word")
        .distinct()
        .groupBy("term")
        .agg(sort_array(collect_list("column")).alias("columns"))
    )
    row_indices = word_lists.vocabulary.selectExpr("rank - 1 AS row", "word AS term")
    return row_indices.join(nonzero_rows, "term", "left").selectExpr(
        "row", "term", "coalesce(columns, array()) AS columns"
    )
