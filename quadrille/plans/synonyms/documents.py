"""Find similar documents in files of ``name<TAB>text`` lines, treating each document as a set of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from quadrille.functions.similarity import SCORES
from quadrille.functions.text import split_on_spaces, split_words
from quadrille.operators.cooccurrence import exclude_words
from quadrille.operators.set_search import (
    MinCosine,
    find_top_similar_pairs,
    find_similar_pairs,
)
from quadrille.runtime import repartition_if_small
from quadrille.sources.documents import document_line_counts, parse_document_lines
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_lines, read_table


def document_jaccard_top_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    document_files: str | None = None,
    n_pairs: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the document pairs with the highest Jaccard similarity, without normalizing the words.

    Saves ``document_line_counts``, which reports how many lines were skipped for a missing tab delimiter.
    """
    lines = read_lines(spark, data_dir, "doc_lines", document_files).select("line")
    Outputs(spark, output_dir).save("document_line_counts", document_line_counts(lines))
    documents = parse_document_lines(repartition_if_small(lines))
    words = documents.select("doc", explode(split_on_spaces("text")).alias("word"))
    top_pairs = find_top_similar_pairs(words, n_pairs)
    return top_pairs.selectExpr(
        "rank", "doc_a", "doc_b", "shared AS shared_words", "jaccard"
    )


def similar_document_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    document_files: str | None = None,
    min_cosine: float = 0.5,
) -> DataFrame:
    """List all document pairs with cosine similarity of at least ``min_cosine``, ignoring case and stop words."""
    lines = read_lines(spark, data_dir, "doc_lines", document_files).select("line")
    words = parse_document_lines(repartition_if_small(lines)).select(
        "doc", explode(split_words("text")).alias("word")
    )
    content_words = exclude_words(words, read_table(spark, data_dir, "stop_words"))
    pairs = find_similar_pairs(content_words, MinCosine(min_cosine))
    return pairs.selectExpr("doc_a", "doc_b", "shared AS shared_words", *SCORES)
