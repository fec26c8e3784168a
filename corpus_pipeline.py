"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Labels and
the benchmark are read from the data directory. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quadrille.llm import jobs
from quadrille.llm.decontamination import drop_contaminated
from quadrille.llm.documents import unique_column_name
from quadrille.llm.jaccard_join import drop_near_duplicates
from quadrille.llm.packing import pack_sequences
from quadrille.llm.quality import score_quality
from quadrille.llm.substring_dedup import remove_repeated_passages
from quadrille.llm.tables import read_corpus_table
from quadrille.runtime import repartition_if_small, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including those with null or empty text.

    The score depends only on the text, so duplicate rows are kept or dropped together.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(
        docs, jobs.train_quality_model(spark, sf_dir), column=score_col
    )
    return scored_df.filter(col(score_col) >= jobs.MIN_QUALITY).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of exact or near duplicates (5-word shingles, similarity 0.8).

    Duplicate rows are reduced to one. Rows with no words belong to no group and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a smaller id, and update ``n_chars``.

    Documents that lose all their words are dropped. Null texts, empty texts and passages repeated only
    under the same id are left unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    is_unchanged = size(spans_col) == 0
    deduped_df = remove_repeated_passages(docs, spans_column=spans_col).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.drop(spans_col)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-word windows that match a benchmark item.

    Texts with no words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 token ids. Null or empty text yields only the end-of-document id."""
    return pack_sequences(
        docs,
        jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        end_id=jobs.END_OF_DOCUMENT_ID,
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_for_training),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Returns ``(sequence_id, n_tokens, input_ids, pieces)``. The result is empty if there are no documents.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, repartition_if_small(docs), sf_dir))
    return docs
