"""Jobs that run each operator over a full table in a data directory, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.decontamination import compute_benchmark_overlap
from quadrille.llm.html_extraction import extract_main_text
from quadrille.llm.jaccard_join import find_similarity_components
from quadrille.llm.language_id import fit_language_model, identify_languages
from quadrille.llm.packing import pack_sequences
from quadrille.llm.quality import QualityModel, fit_quality_model, score_quality
from quadrille.llm.sharding import assign_shards, build_uniform_layout, assign_slots
from quadrille.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from quadrille.llm.tables import read_corpus_table
from quadrille.llm.token_counts import count_tokens
from quadrille.llm.top_k import quantize, top_k
from quadrille.runtime import repartition_if_small

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY = 0.7
LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train a quality model on the labels in a data directory, excluding the holdout set."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        f"NOT ({QUALITY_HOLDOUT_FILTER})"
    )
    return fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)


def build_chunk_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per document chunk in the packed sequences, with the CRC-32 of its packed token ids."""
    return sequences.selectExpr(
        "sequence_id", "input_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(input_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(
    spark: SparkSession,
    sf_dir: str,
    *,
    length: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return a manifest of chunk locations."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return build_chunk_manifest(
        pack_sequences(
            _read_documents(spark, sf_dir),
            tokenizer_path,
            end_id=END_OF_DOCUMENT_ID,
            length=length,
        )
    )


def document_shards(
    spark: SparkSession, sf_dir: str, *, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, and report the shard it would get with ``n_shards + 1`` shards.

    The sharding strategy (``law``) is ``key``: the shard depends only on the document id and the shard count.
    ``size`` is the text length in bytes plus 1.
    """
    sharded = assign_shards(
        read_corpus_table(spark, sf_dir, "documents"), build_uniform_layout(n_shards)
    )
    with_slots = assign_slots(sharded, tie_breakers=["text"])
    return assign_shards(
        with_slots, build_uniform_layout(n_shards + 1), column="grown_shard"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    overlap = compute_benchmark_overlap(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256) AS items_sha256",
        "contaminated",
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = quantize(read_corpus_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter(vectors["vec_id"] % query_every == 0), vectors, k)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on 80% of the documents."""
    docs = _read_documents(spark, sf_dir)
    model = fit_language_model(docs.filter(f"NOT ({LANGUAGE_HOLDOUT_FILTER})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "lang_pred",
        "score",
        "size(languages) AS n_languages",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, sf_dir, "pages"))
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def near_duplicate_groups(
    spark: SparkSession, sf_dir: str, *, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of their shingles."""
    return find_similarity_components(
        _read_documents(spark, sf_dir), shingle_words=shingle_words, threshold=threshold
    )


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length ``limit``."""
    token_counts = count_tokens(
        _read_documents(spark, sf_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return token_counts.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def deduplicated_passages(
    spark: SparkSession, sf_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that already appear in an earlier document."""
    return remove_repeated_passages(
        _read_documents(spark, sf_dir), PassageDedupConfig(min_words=min_words)
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_spans)) AS n_removed_spans",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed_words",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on 75% of the labels."""
    return score_quality(
        _read_documents(spark, sf_dir), train_quality_model(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, sf_dir, "documents"))
