"""End-to-end analysis of a batch of n-grams in one job, so word and neighbor counts are computed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from quadrille.operators.cooccurrence import (
    WordLists,
    build_stripes,
    select_basis_words,
    select_vocabulary,
    count_neighbors,
    build_phrase_contexts,
    with_stripe_size,
    compute_word_totals,
)
from quadrille.operators.joins import union_all
from quadrille.operators.ranking import top_and_bottom_n, with_global_index
from quadrille.plans.synonyms.corpus import compute_ranking_overlap
from quadrille.plans.synonyms.inputs import BASIS_SIZE, VOCABULARY_SIZE, read_ngrams
from quadrille.runtime import broadcast_if_small, repartition_if_small
from quadrille.sources.ngrams import count_ngram_lines, parse_valid_ngrams
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import is_saved_table, read_lines, read_table

RANK_COLUMNS = {"total": "total_rank", "neighbors": "neighbor_rank"}


def ngram_file_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    list_length: int = 10,
    overlap_length: int = 1_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each word's frequency, neighbor count, ranks, vocabulary and basis membership, and stripe size.

    ``ngram_files`` is the path to raw text files or to a table saved by ``ngram_file_ingest``. Ranks start at 1
    for the largest value, with ties broken by word. ``stripe_size`` is null for out-of-vocabulary words.

    Saves ``vocabulary``, ``basis`` and ``stripes``, and three reports: ``corpus_summary`` (counts of lines, skipped
    lines and words), ``extreme_words`` (the top and bottom ``list_length`` words of each ranking) and
    ``ranking_overlap`` (how many of the top and bottom ``overlap_length`` words the rankings share).
    """
    outputs = Outputs(spark, output_dir)
    ngrams, line_counts = _read_ngrams_with_line_counts(spark, data_dir, ngram_files)
    word_stats, n_words = _rank_words(ngrams)
    totals = word_stats.select("word", "total")
    neighbor_counts = word_stats.select("word", "neighbors")
    stop_words = read_table(spark, data_dir, "stop_words")
    vocabulary = outputs.save(
        "vocabulary", select_vocabulary(totals, stop_words, vocabulary_size)
    )
    word_lists = WordLists(
        vocabulary,
        outputs.save("basis", select_basis_words(vocabulary, basis_size)),
        vocabulary_size,
    )
    saved_tables = outputs.save_all(
        {
            "stripes": build_stripes(build_phrase_contexts(ngrams), word_lists),
            "corpus_summary": line_counts.withColumn(
                "n_words", lit(n_words).cast("long")
            ),
            "extreme_words": _get_top_and_bottom_words(word_stats, list_length),
            "ranking_overlap": compute_ranking_overlap(
                neighbor_counts, totals, overlap_length
            ),
        }
    )
    membership = broadcast_if_small(
        _get_vocabulary_membership(word_lists, saved_tables["stripes"]), vocabulary_size
    )
    return word_stats.join(membership, "word", "left").fillna(
        False, ["in_vocabulary", "in_basis"]
    )


def _read_ngrams_with_line_counts(
    spark: SparkSession, data_dir: str, ngram_files: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid n-grams and a single-row DataFrame of total and skipped line counts."""
    if ngram_files and is_saved_table(spark, ngram_files):
        ngrams = read_ngrams(spark, data_dir, ngram_files)
        return ngrams, ngrams.selectExpr("count(*) AS n_lines", "0L AS n_skipped")
    lines = repartition_if_small(
        read_lines(spark, data_dir, "ngram_lines", ngram_files).select("line")
    )
    return parse_valid_ngrams(lines), count_ngram_lines(lines)


def _rank_words(ngrams: DataFrame) -> tuple[DataFrame, int]:
    """Rank words by frequency and by neighbor count. Also return the number of distinct words."""
    word_stats = compute_word_totals(ngrams).join(
        count_neighbors(build_phrase_contexts(ngrams)), "word"
    )
    for metric, rank_column in RANK_COLUMNS.items():
        word_stats, n_words = with_global_index(
            word_stats, [desc(metric), "word"], rank_column
        )
    return (
        word_stats.withColumns(
            {rank_column: col(rank_column) + 1 for rank_column in RANK_COLUMNS.values()}
        ),
        n_words,
    )


def _get_top_and_bottom_words(word_stats: DataFrame, n: int) -> DataFrame:
    metric_dfs = (
        word_stats.selectExpr(f"'{metric}' AS measure", "word", f"{metric} AS value")
        for metric in RANK_COLUMNS
    )
    return union_all(
        top_and_bottom_n(df, col("value"), ["word"], n) for df in metric_dfs
    )


def _get_vocabulary_membership(word_lists: WordLists, stripes: DataFrame) -> DataFrame:
    """Return ``(word, in_vocabulary, in_basis, stripe_size)`` for each vocabulary word."""
    return (
        word_lists.vocabulary.selectExpr("word", "true AS in_vocabulary")
        .join(word_lists.basis.selectExpr("word", "true AS in_basis"), "word", "left")
        .join(
            with_stripe_size(stripes).selectExpr("term AS word", "stripe_size"),
            "word",
            "left",
        )
        .fillna({"stripe_size": 0})
    )
