"""Incrementally merge new n-gram files into stored results without reprocessing the existing corpus.

The first run in an ``output_dir`` performs an initial load from the ``ngrams`` table. Every run,
including the first, then merges the input files not yet recorded as processed. Text files are
tracked by full path, and processed files are not read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quadrille.operators.cooccurrence import (
    WordLists,
    build_stripes,
    build_phrase_contexts,
    compute_word_totals,
)
from quadrille.plans.synonyms.inputs import (
    BASIS_SIZE,
    VOCABULARY_SIZE,
    read_ngrams,
    materialize_word_lists,
)
from quadrille.runtime import checkpoint, create_local_df, repartition_if_small
from quadrille.sources.ngrams import parse_valid_ngrams
from quadrille.sources.outputs import IncrementalTable, Outputs
from quadrille.sources.tables import list_files, read_lines, read_table

FILES_PER_MERGE = 10_000


def merge_new_files(
    table: IncrementalTable,
    data_dir: str,
    ngram_files: str | None,
    compute_upserts: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``compute_upserts(new_ngrams, existing_rows)`` for unprocessed files and return the updated table."""
    spark = table.spark
    # List the files before creating the scan, so a file the scan has not seen is never marked as processed.
    listed_files = list_files(spark, ngram_files) if ngram_files else None
    lines = read_lines(spark, data_dir, "ngram_lines", ngram_files)
    input_files = checkpoint(
        listed_files if ngram_files else lines.select("file_name").dropna().distinct()
    )
    while new_files := input_files.join(table.sources(), "file_name", "left_anti").take(
        FILES_PER_MERGE
    ):
        new_lines = repartition_if_small(
            lines.filter(lines["file_name"].isin([name for (name,) in new_files]))
        )
        sources = create_local_df(spark, new_files, "file_name string")
        table.add(
            compute_upserts(parse_valid_ngrams(new_lines), table.read()),
            sources=sources,
        )
    return table.read()


def word_count_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge word counts from new n-gram files into the ``merged_word_totals`` table.

    ``old_total`` is a word's total in the original corpus, and ``added`` is its total across all merged files.
    """
    table = Outputs(spark, output_dir).growing_table("merged_word_totals", ["word"])
    if not table.latest():
        totals = compute_word_totals(read_ngrams(spark, data_dir))
        table.add(
            totals.selectExpr(
                "word",
                "total AS old_total",
                "0L AS added",
                "total",
                "'unchanged' AS status",
            )
        )

    def compute_word_total_upserts(
        ngrams: DataFrame, existing_totals: DataFrame
    ) -> DataFrame:
        incoming_totals = compute_word_totals(ngrams).withColumnRenamed(
            "total", "delivered"
        )
        return incoming_totals.join(existing_totals, "word", "left").selectExpr(
            "word",
            "coalesce(old_total, 0) AS old_total",
            "coalesce(added, 0) + delivered AS added",
            "coalesce(total, 0) + delivered AS total",
            "IF(status IN ('unchanged', 'updated'), 'updated', 'inserted') AS status",
        )

    return merge_new_files(table, data_dir, ngram_files, compute_word_total_upserts)


def stripe_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge stripes from new n-gram files into the ``merged_stripes`` table.

    The saved ``vocabulary`` and ``basis`` are not updated, so that scores remain comparable.
    Raises ``ValueError`` if the requested sizes differ from those saved in ``list_sizes``.
    ``added_words`` counts the words added to a stripe since the initial load.
    """
    outputs = Outputs(spark, output_dir)
    requested_sizes = (vocabulary_size, basis_size)
    table = outputs.growing_table("merged_stripes", ["term"])
    if not table.latest():
        corpus = read_ngrams(spark, data_dir)
        word_lists = materialize_word_lists(
            outputs, corpus, read_table(spark, data_dir, "stop_words"), *requested_sizes
        )
        outputs.save(
            "list_sizes",
            create_local_df(
                spark, [requested_sizes], "vocabulary_size int, basis_size int"
            ),
        )
        table.add(
            build_stripes(build_phrase_contexts(corpus), word_lists).selectExpr(
                "*", "0L AS added_words"
            )
        )
    elif (
        stored_sizes := outputs.table("list_sizes").read().first()
    ) != requested_sizes:
        raise ValueError(f"The stored stripes were built with {stored_sizes.asDict()}.")
    else:
        word_lists = WordLists(
            outputs.table("vocabulary").read(),
            outputs.table("basis").read(),
            vocabulary_size,
        )

    def compute_stripe_upserts(
        ngrams: DataFrame, existing_stripes: DataFrame
    ) -> DataFrame:
        incoming_stripes = build_stripes(
            build_phrase_contexts(ngrams), word_lists
        ).withColumnRenamed("stripe", "delivered")
        return (
            incoming_stripes.join(existing_stripes, "term", "left")
            .selectExpr(
                "term", "delivered", "coalesce(stripe, array()) AS known", "added_words"
            )
            .selectExpr("*", "array_except(delivered, known) AS new_words")
            .filter("size(new_words) > 0")
            .selectExpr(
                "term",
                "sort_array(concat(known, new_words)) AS stripe",
                "coalesce(added_words, 0) + size(new_words) AS added_words",
            )
        )

    return merge_new_files(table, data_dir, ngram_files, compute_stripe_upserts)
