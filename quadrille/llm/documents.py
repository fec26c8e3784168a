"""Helpers for joining operator results back to their source documents.

Operators shuffle narrow result rows instead of full texts. Ids may be null or duplicated, so the join key
combines the id with a hash of the text. Rows with the same key are duplicates and get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64

from quadrille.llm.arrays import limit_arrow_batch_size
from quadrille.runtime import broadcast_or_shuffle

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Approximate memory footprint of a row with a document key, relative to a row with two numeric columns.
KEYED_ROW_WEIGHT = 3


def document_key(docs: DataFrame) -> Column:
    """Build the join key for ``(doc_id, text)`` rows. The key is a struct, so it matches even if the id is null."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and text as ``(document, text)`` for processing in Python workers."""
    return limit_arrow_batch_size(docs).select(
        document_key(docs).alias("document"), "text"
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, n_results: int, how: str
) -> DataFrame:
    """Join results to documents on the ``document`` key, broadcasting small results to avoid shuffling text."""
    results = broadcast_or_shuffle(results, KEYED_ROW_WEIGHT * n_results)
    return docs.join(results, document_key(docs) == results["document"], how)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent half-open ``(document, start, stop)`` spans."""
    window = Window.partitionBy("document").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("island", count_if("opens").over(window))
        .groupBy("document", "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates)
        .drop("island")
    )
