"""Compute word similarity within each document, treating it as a separate corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from quadrille.functions.similarity import set_scores
from quadrille.functions.text import extract_words
from quadrille.operators.cooccurrence import (
    build_cooccurrence_pairs,
    build_window_contexts,
    exclude_words,
)
from quadrille.operators.joins import salted_join, add_column_suffix
from quadrille.plans.synonyms.raw_text import WINDOW_RADIUS
from quadrille.runtime import create_local_df, repartition_if_small, compute_task_count
from quadrille.sources.documents import parse_document_lines
from quadrille.sources.outputs import Outputs
from quadrille.sources.stripe_text import parse_stripe_lines
from quadrille.sources.tables import is_saved_table, read_lines, read_table, read_text

DEFAULT_DOC_NAME = "text"
MIN_ENTRIES_PER_TASK = 100_000
MAX_ENTRIES_PER_TASK = 20_000_000


def short_text_term_cosines(
    spark: SparkSession,
    data_dir: str,
    *,
    document_files: str | None = None,
    text: str | None = None,
    stripes_path: str | None = None,
    reach: int = WINDOW_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the cosine similarity of every term pair in each document, using that document's stripes.

    A stripe contains the other terms within ``reach`` positions on the same line; stop words count toward
    the window but are excluded as terms. An empty stripe has cosine 0. A document with n terms produces
    n(n-1)/2 rows, so this is intended for short texts; a longer document's pairs are split across tasks.

    Instead of document lines, the input can be a single raw ``text`` or the stripes at ``stripes_path``
    (a saved table or text files). Input without document names is treated as one document named ``text``.

    Saves ``term_matrices`` (each document's one-hot matrix, one row per term, with the nonzero columns
    listed in ``stripe``) and ``matrix_sizes`` (entry and zero counts per matrix).
    """
    if sum(source is not None for source in (document_files, text, stripes_path)) > 1:
        raise ValueError("Give at most one of document_files, text and stripes_path.")
    if stripes_path is not None:
        cells = _read_stripe_cells(spark, stripes_path)
    else:
        texts = _read_texts(spark, data_dir, document_files, text)
        cells = _build_cooccurrence_cells(
            texts, read_table(spark, data_dir, "stop_words"), reach
        )
    outputs = Outputs(spark, output_dir)
    matrices = outputs.save("term_matrices", _build_matrix_rows(cells))
    sizes = outputs.save("matrix_sizes", _compute_matrix_sizes(matrices))
    n_entries = sizes.agg(F.sum("n_entries")).first()[0] or 0
    return _compute_cosine_similarities(
        matrices,
        compute_task_count(
            spark, n_entries, MIN_ENTRIES_PER_TASK, MAX_ENTRIES_PER_TASK
        ),
    )


def _read_texts(
    spark: SparkSession, data_dir: str, document_files: str | None, text: str | None
) -> DataFrame:
    if text is not None:
        return create_local_df(
            spark, [(DEFAULT_DOC_NAME, text)], "doc string, text string"
        )
    return parse_document_lines(
        repartition_if_small(read_lines(spark, data_dir, "doc_lines", document_files))
    )


def _build_cooccurrence_cells(
    texts: DataFrame, stop_words: DataFrame, reach: int
) -> DataFrame:
    """Return ``(doc, term, word)`` for each matrix's nonzero and diagonal cells, without deduplicating."""
    contexts = exclude_words(
        build_window_contexts(texts, extract_words("text"), reach, keep=["doc"]),
        stop_words,
    )
    cells = build_cooccurrence_pairs(contexts, keep=["doc"]).withColumnRenamed(
        "neighbor", "term"
    )
    return exclude_words(cells, stop_words, "term")


def _read_stripe_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read stripes as cells in the format of :func:`_build_cooccurrence_cells`.

    Words without a stripe of their own are also included as terms.
    """
    stripes = (
        spark.read.parquet(path)
        if is_saved_table(spark, path)
        else parse_stripe_lines(read_text(spark, path))
    )
    if "doc" not in stripes.columns:
        stripes = stripes.withColumn("doc", lit(DEFAULT_DOC_NAME))
    cells = stripes.selectExpr(
        "doc", "term", "explode(array_append(coalesce(stripe, array()), term)) AS word"
    )
    return cells.selectExpr(
        "doc", "explode(array(term, word)) AS term", "word"
    ).dropna()


def _build_matrix_rows(cells: DataFrame) -> DataFrame:
    """Aggregate cells into ``(doc, term, stripe)``. Diagonal cells only serve to preserve all-zero rows."""
    stripe = sort_array(collect_list(nullif("word", "term")))
    return cells.distinct().groupBy("doc", "term").agg(stripe.alias("stripe"))


def _compute_matrix_sizes(matrices: DataFrame) -> DataFrame:
    counts = matrices.groupBy("doc").agg(
        count("*").alias("n_terms"), F.sum(size("stripe")).alias("n_ones")
    )
    return counts.selectExpr(
        "doc",
        "n_terms",
        "n_terms * n_terms AS n_entries",
        "n_entries - n_ones AS n_zeros",
    )


def _compute_cosine_similarities(matrices: DataFrame, n_tasks: int) -> DataFrame:
    stripes_with_size = matrices.withColumn("size", size("stripe").cast("long"))
    left, right = (
        add_column_suffix(stripes_with_size, suffix, keep=["doc"])
        for suffix in ("_a", "_b")
    )
    cosine = when(
        col("shared_words") > 0, set_scores("shared_words")["cosine"]
    ).otherwise(0.0)
    return (
        salted_join(left, right, "doc", "term_b", n_tasks)
        .filter("term_a < term_b")
        .withColumn(
            "shared_words", size(array_intersect("stripe_a", "stripe_b")).cast("long")
        )
        .select(
            "doc",
            "term_a",
            "term_b",
            "size_a",
            "size_b",
            "shared_words",
            cosine.alias("cosine"),
        )
    )
