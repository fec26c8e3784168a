"""Identify document languages with a mixture model (based on Lui, Lau and Baldwin, TACL 2014).

The model stores per-language likelihoods of hashed byte n-grams, estimated from all labelled texts.
Each text is split into short segments that are assumed to be monolingual. Expectation-maximisation (EM)
estimates the language proportions, and a language is selected only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from quadrille.llm.arrays import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    to_list_array,
    expand_ranges,
    split_batches,
    slice_by_text_bytes,
    concat_utf8_bytes,
)
from quadrille.llm.documents import unique_column_name
from quadrille.runtime import collect_bounded, register_module_by_value

UNDETERMINED = "und"
NGRAM_BYTE_LENGTHS = (2, 3, 4)
SEGMENT_BYTES = 16
# Interpolation weight of the cross-language mean in each language's n-gram distribution.
SMOOTHING = 0.05
TOLERANCE = 1e-3
MAX_MODEL_ENTRIES = 1 << 25
SPACE = ord(" ")
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and log-likelihood ratios against the cross-language mean, by n-gram bucket and language."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_language_model(docs: DataFrame, *, bucket_bits: int = 18) -> LanguageModel:
    """Fit a model from the n-gram counts of ``(text, lang)`` rows, skipping nulls and including duplicates.

    Counts are pre-aggregated per task, so each task shuffles at most a model-sized set of sums. The model has
    ``2 ** bucket_bits`` entries per language. An error is raised if the total exceeds ``MAX_MODEL_ENTRIES``;
    reduce ``bucket_bits`` in that case.
    """
    examples = limit_arrow_batch_size(docs).select("text", "lang").dropna()
    language_rows = collect_bounded(
        docs.select("lang").dropna().distinct(),
        MAX_MODEL_ENTRIES >> bucket_bits,
        "languages at these bucket bits",
    )
    languages = sorted(row.lang for row in language_rows)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << bucket_bits), np.int64)
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                ngrams, _ = _hash_ngrams_to_buckets(
                    batch["text"].filter(pc.equal(batch["lang"], language)), bucket_bits
                )
                counts[languages.index(language.as_py())] += np.bincount(
                    ngrams.ravel(), minlength=1 << bucket_bits
                )
        entries = np.flatnonzero(counts)
        yield pa.record_batch({"entry": entries, "n": counts.ravel()[entries]})

    entries, sums = (
        examples.mapInArrow(count_ngrams, "entry bigint, n bigint")
        .groupBy("entry")
        .sum("n")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), 1 << bucket_bits), np.float32)
    counts.flat[entries.to_numpy()] = sums.to_numpy()
    counts[:, 0] = 0
    has_ngrams = counts.any(axis=1)
    likelihoods = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    mean = likelihoods.sum(axis=0) / max(1, len(likelihoods))
    ratios = np.divide(likelihoods, mean, out=np.ones_like(likelihoods), where=mean > 0)
    log_ratios = np.ascontiguousarray(np.log((1 - SMOOTHING) * ratios + SMOOTHING).T)
    return LanguageModel(
        [language for language, is_trained in zip(languages, has_ngrams) if is_trained],
        log_ratios,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, computed from ``text`` alone without a shuffle.

    ``languages`` lists the selected languages as ``(lang, share)``, sorted by descending share and then by name.
    Each additional language must improve the log-likelihood by more than ``penalty`` plus the log of the segment
    count. ``lang_pred`` is the top language, and ``score`` is its mean probability over the text's segments.

    Text that is null or has no letters gets ``und``, score 0 and no languages, as does all text if the model
    is empty. Text is never truncated, and identical texts get identical results. Empty input returns no rows.
    Other columns are preserved, and existing columns with the three output names are overwritten.
    """
    languages = model.languages
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            _predict(texts[rows], languages, log_ratios_bc.value, penalty)
            for rows in slice_by_text_bytes(texts)
        ]
        return pa.concat_arrays(chunks)

    prediction = expr(
        f"CAST(('{UNDETERMINED}', 0, array()) AS struct<{PREDICTION_SCHEMA}>)"
    )
    if languages:
        prediction = when(col("text").rlike(r"\p{L}"), predict("text")).otherwise(
            prediction
        )
    prediction_col = unique_column_name(docs, "prediction")
    fields = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score", "languages")
    }
    return (
        limit_arrow_batch_size(docs)
        .withColumn(prediction_col, prediction)
        .withColumns(fields)
        .drop(prediction_col)
    )


def fit_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Estimate mixture proportions over each text's ``allowed`` languages with EM, returning one column per text.

    ``likelihoods`` has one row per language and one column per segment; text i has ``lengths[i]`` segments.
    Convergence is checked per text, so a text's result does not depend on the rest of the batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    active = np.arange(len(lengths))
    while len(active):
        joint = likelihoods * np.repeat(proportions[:, active], lengths, axis=1)
        joint /= joint.sum(axis=0)
        updated = (
            np.add.reduceat(joint, lengths_to_offsets(lengths)[:-1], axis=1) / lengths
        )
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > TOLERANCE
        proportions[:, active] = updated
        likelihoods = likelihoods.compress(np.repeat(unconverged, lengths), axis=1)
        active = active[unconverged]
        lengths = lengths[unconverged]
    return proportions


def select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Choose each text's languages by greedy forward selection and return their mixture proportions.

    Languages are added in order of their weight in the full mixture while the penalised likelihood improves.
    """
    active = np.arange(len(lengths))
    shape = (len(likelihoods), len(lengths))
    ranking = np.argsort(
        -fit_proportions(likelihoods, lengths, np.ones(shape, bool)),
        axis=0,
        kind="stable",
    )
    best_proportions = np.zeros(shape)
    allowed = np.zeros(shape, bool)
    best_log_likelihood = np.full(len(active), -np.inf)
    for next_language in ranking:
        allowed[next_language[active], active] = True
        proportions = fit_proportions(likelihoods, lengths, allowed[:, active])
        mixture_likelihoods = (
            likelihoods * np.repeat(proportions, lengths, axis=1)
        ).sum(axis=0)
        log_likelihood = np.add.reduceat(
            np.log(mixture_likelihoods), lengths_to_offsets(lengths)[:-1]
        )
        improved = log_likelihood - best_log_likelihood > penalty + np.log(lengths)
        best_proportions[:, active[improved]] = proportions[:, improved]
        likelihoods = likelihoods.compress(np.repeat(improved, lengths), axis=1)
        active = active[improved]
        lengths = lengths[improved]
        best_log_likelihood = log_likelihood[improved]
        if not len(active):
            break
    return best_proportions


def _predict(
    texts: pa.Array, languages: list[str], log_ratios: np.ndarray, penalty: float
) -> pa.StructArray:
    likelihoods, lengths = _compute_segment_likelihoods(texts, log_ratios)
    proportions = select_languages(likelihoods, lengths, penalty).T
    order = np.argsort(-proportions, axis=1, kind="stable")
    proportions = np.take_along_axis(proportions, order, axis=1)
    labels = pa.array(languages)
    mean_probability = (
        np.add.reduceat(likelihoods, lengths_to_offsets(lengths)[:-1], axis=1) / lengths
    )
    selected = pa.record_batch(
        {
            "lang": labels.take(order[proportions > 0]),
            "share": proportions[proportions > 0],
        }
    )
    columns = {
        "lang_pred": labels.take(order[:, 0]),
        "score": mean_probability[order[:, 0], np.arange(len(texts))].clip(0, 1),
        "languages": to_list_array(
            selected.to_struct_array(), (proportions > 0).sum(axis=1)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_segment_likelihoods(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment likelihoods, normalised to sum to 1 across languages, and the segment count per text."""
    ngrams, offsets = _hash_ngrams_to_buckets(texts, len(log_ratios).bit_length() - 1)
    lengths = -(-np.diff(offsets) // SEGMENT_BYTES)
    starts = np.repeat(offsets[:-1], lengths) + SEGMENT_BYTES * expand_ranges(
        np.zeros_like(lengths), lengths
    )
    last_positions = np.repeat(offsets[1:] - 1, lengths)
    log_scores = np.zeros((len(starts), log_ratios.shape[1]), np.float32)
    for step in range(SEGMENT_BYTES):
        for buckets in ngrams.take(np.minimum(starts + step, last_positions), axis=1):
            log_scores += log_ratios.take(buckets, axis=0)
    # Correct for overcounting by overlapping n-grams: each byte appears in sum(NGRAM_BYTE_LENGTHS) of them.
    likelihoods = np.exp(
        np.ascontiguousarray(log_scores.T, float) / sum(NGRAM_BYTE_LENGTHS)
    )
    return likelihoods / likelihoods.sum(axis=0), lengths


def _hash_ngrams_to_buckets(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket per n-gram length and byte position of the lowercased words, plus the text offsets.

    An n-gram that extends past the end of its text maps to bucket 0, which is neutral for all languages.
    """
    data, offsets = concat_utf8_bytes(pc.utf8_lower(texts.fill_null("")), b" ", b" ")
    data = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    byte_windows = np.ndarray(
        offsets[-1], "<u4", data[keep_mask].tobytes() + bytes(3), strides=(1,)
    ).copy()
    ngrams = np.empty((len(NGRAM_BYTE_LENGTHS), len(byte_windows)), np.uint32)
    for buckets, size in zip(ngrams, NGRAM_BYTE_LENGTHS):
        buckets[:] = (
            byte_windows & (1 << 8 * size) - 1
        ) * 0x9E3779B1 >> 32 - bucket_bits
        buckets[np.maximum(offsets[1:, None] - np.arange(1, size), 0)] = 0
    return ngrams, offsets


register_module_by_value(__name__)
