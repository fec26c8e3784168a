"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window.
Identical windows select the same k-gram, so joining on the fingerprint finds every shared window. Each
match is then extended word by word in both directions. Documents are scanned once and their text is never
shuffled: a size-capped Bloom filter keeps only the fingerprints that may occur in the benchmark, each
with its context words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from quadrille.llm.arrays import to_list_array, expand_ranges, split_batches
from quadrille.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    select_keyed_texts,
    merge_spans,
)
from quadrille.llm.words import ALPHANUMERIC_TABLE, WordBatch
from quadrille.operators.joins import rebalance_for_join
from quadrille.runtime import broadcast_if_small, register_module_by_value, stage

GRAM_SHARE = 0.6
MAX_FILTER_WORDS = 1 << 22
FILTER_SHIFTS = (0, 6, 12, 18)
FINGERPRINT = (
    "fingerprint bigint, position bigint, before array<bigint>, after array<bigint>"
)
COMMON_PREFIX = "array_position(concat(zip_with({}, {}, (a, b) -> a <=> b), array(false)), false) - 1"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, item_ids, contaminated)`` for each ``(doc_id, text)`` row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. A window is ``window_words`` consecutive words of a ``benchmark`` item
    ``(item_id, text)``, or the whole item if it is shorter. A document word counts as a hit if it falls
    within a matching window. ``spans`` holds the half-open ranges of hits, and ``item_ids`` the distinct
    matching items. A document is contaminated if it has at least one hit and hits make up at least
    ``min_percent`` percent of its words.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate rows and
    rows with null ids each produce an output row. Items that share an id are reported as one item. Items
    with a null id produce hits but are omitted from ``item_ids``. Empty ``docs`` yields no rows, and an
    empty ``benchmark`` yields no hits. Extra columns are ignored.
    """
    overlap_df = _compute_overlap(docs, benchmark, window_words, min_percent)
    return overlap_df.selectExpr(
        "document.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop rows that :func:`compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    overlap_df = _compute_overlap(docs, benchmark, window_words, min_percent)
    contaminated_df = stage(overlap_df.filter("contaminated").select("document"))
    return join_document_results(
        docs, contaminated_df, contaminated_df.count(), "left_anti"
    )


def winnow(words: WordBatch, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of k-grams with the minimum hash in at least one window, keeping ties."""
    k = math.ceil(GRAM_SHARE * window_words)
    kgram_hashes = words.grams(k)
    shifts = range(1, window_words - k + 1)
    window_min = kgram_hashes.copy()
    for shift in shifts:
        np.minimum(window_min[:-shift], kgram_hashes[shift:], out=window_min[:-shift])
    is_window_start = words.room >= window_words
    is_selected = is_window_start & (kgram_hashes == window_min)
    for shift in shifts:
        is_selected[shift:] |= is_window_start[:-shift] & (
            kgram_hashes[shift:] == window_min[:-shift]
        )
    positions = np.flatnonzero(is_selected)
    return positions, kgram_hashes[positions] + window_words


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs a word.")
    item_fingerprints = stage(_fingerprint_benchmark_items(benchmark, window_words))
    n_fingerprints, guarantees = item_fingerprints.selectExpr(
        "count(*)", "collect_set(guarantee)"
    ).first()
    bloom = _build_bloom_filter(item_fingerprints, n_fingerprints)
    doc_fingerprints = stage(
        _fingerprint_documents(docs, bloom, guarantees or [window_words], window_words)
    )
    matches = (
        doc_fingerprints.selectExpr("document", "inline(fingerprints)")
        .distinct()
        .join(
            broadcast_if_small(item_fingerprints, n_fingerprints * window_words),
            "fingerprint",
        )
        .withColumn(
            "start",
            expr(
                f"position - ({COMMON_PREFIX.format('reverse(before)', 'reverse(item_before)')})"
            ),
        )
        .withColumn(
            "stop", expr(f"position + ({COMMON_PREFIX.format('after', 'item_after')})")
        )
        .filter("stop - start >= item_window")
    )
    matches_by_doc = (
        merge_spans(matches, collect_set("item_id").alias("item_ids"))
        .groupBy("document")
        .agg(
            expr("sum(stop - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, stop))) AS spans"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
    return doc_fingerprints.join(
        rebalance_for_join(matches_by_doc), "document", "left"
    ).select(
        "document",
        "n_words",
        expr("coalesce(n_hit, 0) AS n_hit"),
        expr("coalesce(spans, array()) AS spans"),
        expr("coalesce(item_ids, array()) AS item_ids"),
        (
            col("n_hit").isNotNull()
            & (100 * col("n_hit") >= min_percent * col("n_words"))
        ).alias("contaminated"),
    )


def _fingerprint_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Fingerprint each item using the largest winnowing guarantee threshold that fits its length.

    The threshold (``guarantee``) is ``window_words`` or a smaller power of two. Documents are winnowed
    once per threshold in use, so short items add at most a few passes.
    """
    guarantees = [1 << power for power in range((window_words - 1).bit_length())] + [
        window_words
    ]

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC_TABLE)
            tiers = np.searchsorted(guarantees, words.counts, "right") - 1
            for tier, guarantee in enumerate(guarantees):
                positions, hashes = winnow(words, guarantee)
                in_tier = tiers[words.rows[positions]] == tier
                row_ids = words.rows[positions[in_tier]]
                columns = {
                    "item_id": batch["item_id"].take(row_ids),
                    "item_window": np.minimum(words.counts[row_ids], window_words),
                    "guarantee": np.full(len(row_ids), guarantee),
                    "print": _with_context(
                        words,
                        positions[in_tier],
                        hashes[in_tier],
                        guarantee,
                        window_words,
                    ),
                }
                yield pa.record_batch(columns)

    items = benchmark.select("item_id", "text")
    id_type = items.schema[0].dataType.simpleString()
    schema = f"item_id {id_type}, item_window bigint, guarantee bigint, print struct<{FINGERPRINT}>"
    return (
        items.mapInArrow(fingerprint_batches, schema)
        .selectExpr(
            "* EXCEPT (print)",
            "print.fingerprint",
            "print.before AS item_before",
            "print.after AS item_after",
        )
        .distinct()
    )


def _build_bloom_filter(df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter that stores all bits of a fingerprint in one 64-bit word.

    A saturated filter only sends more false positives to the join; it does not affect the result.
    """
    bloom = np.zeros(
        min(1 << (4 * n_fingerprints).bit_length(), MAX_FILTER_WORDS), np.int64
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    blocks = df.groupBy(expr(f"shiftright(fingerprint, 24) & {len(bloom) - 1}")).agg(
        expr(f"bit_or({mask})")
    )
    indices, values = blocks.toArrow().columns
    bloom[indices.to_numpy()] = values.to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in FILTER_SHIFTS]
    )
    return bloom[hashes >> 24 & len(bloom) - 1] & masks == masks


def _fingerprint_documents(
    docs: DataFrame, bloom: np.ndarray, guarantees: list[int], window_words: int
) -> DataFrame:
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC_TABLE)
            candidates = []
            row_ids = []
            for guarantee in guarantees:
                positions, hashes = winnow(words, guarantee)
                in_bloom = _might_contain(bloom_broadcast.value, hashes)
                candidates.append(
                    _with_context(
                        words,
                        positions[in_bloom],
                        hashes[in_bloom],
                        guarantee,
                        window_words,
                    )
                )
                row_ids.append(words.rows[positions[in_bloom]])
            candidates = pa.concat_arrays(candidates)
            row_ids = np.concatenate(row_ids)
            per_doc = to_list_array(
                candidates.take(np.argsort(row_ids)),
                np.bincount(row_ids, minlength=len(batch)),
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_words": words.counts,
                    "fingerprints": per_doc,
                }
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, n_words bigint, fingerprints array<struct<{FINGERPRINT}>>"
    return select_keyed_texts(docs).mapInArrow(fingerprint_batches, schema)


def _with_context(
    words: WordBatch,
    positions: np.ndarray,
    hashes: np.ndarray,
    guarantee: int,
    window_words: int,
) -> pa.StructArray:
    """Attach enough context word hashes to each fingerprint to cover any window that uses this ``guarantee``.

    ``before`` holds the words preceding the fingerprint's position, and ``after`` starts at that position.
    """
    max_window = min(2 * guarantee - 1, window_words)
    text_offsets = positions - words.bounds[words.rows[positions]]
    n_before = np.minimum(text_offsets, max_window - 1)
    n_after = np.minimum(words.room[positions], max_window)
    word_hashes = words.hashes.view(np.int64)
    columns = {
        "fingerprint": hashes.view(np.int64),
        "position": text_offsets,
        "before": to_list_array(
            word_hashes[expand_ranges(positions - n_before, n_before)], n_before
        ),
        "after": to_list_array(word_hashes[expand_ranges(positions, n_after)], n_after),
    }
    return pa.record_batch(columns).to_struct_array()


register_module_by_value(__name__)
