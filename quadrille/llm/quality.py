"""Score text quality with a compression-based classifier.

Two zstandard dictionaries are trained on labelled text, one on high-quality (positive) examples and one on
low-quality (negative) examples. A text's margin is the difference between its two compressed sizes per
byte of text, and Platt scaling converts it to a probability. The scaling is fitted on out-of-fold margins,
since the dictionaries will not have seen the unlabelled texts either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from quadrille.llm.arrays import limit_arrow_batch_size, release_memory
from quadrille.runtime import broadcast_if_small, register_module_by_value, stage

# Compress in chunks of this size; otherwise a long text mostly matches against itself instead of the dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 3
N_FOLDS = 3
# Weight of the prior, in bytes. Margins are smoothed toward the median because short texts are noisy.
PRIOR_BYTES = 128

CompressionDictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the (negative, positive) dictionaries, median margin and Platt scaling parameters."""

    dictionaries: CompressionDictionaries
    usual_margin: float
    slope: float
    intercept: float


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 4_000,
    max_chunks: int = 4_000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a model on ``(doc_id, text)`` documents and ``(doc_id, quality)`` labels, where quality is 0 or 1.

    At most ``max_examples`` labelled ids are used, and each dictionary is trained on at most ``max_chunks``
    chunks from anywhere in their texts. Both are sampled by hash, so partitioning and row order have no effect.

    Null ids, null labels, ids with conflicting labels, and null or empty texts are ignored. Duplicate rows
    count once. If either class has no examples, the model predicts the smoothed fraction of positive examples.
    """
    examples_df = stage(_sample_examples(docs_df, labels_df, max_examples))
    chunks_by_label = [
        _sample_chunks(examples_df.filter(col("quality") == label), max_chunks)
        for label in (0, 1)
    ]

    def train_dictionaries(holdout_fold: int) -> CompressionDictionaries:
        samples = [
            chunks.filter(pc.field("fold") != holdout_fold)["chunk"].to_pylist()
            for chunks in chunks_by_label
        ]
        samples = _remove_common_lines(samples)
        return tuple(
            _build_dictionary(sample, dictionary_bytes) if all(samples) else b""
            for sample in samples
        )

    dictionaries_by_fold = [train_dictionaries(fold) for fold in range(N_FOLDS)]

    def compute_holdout_savings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(dictionaries_by_fold):
                holdout = batch.filter(pc.equal(batch["fold"], fold))
                savings, sizes = _compute_compression_savings(
                    holdout["text"], dictionaries
                )
                yield pa.record_batch(
                    {"quality": holdout["quality"], "saved": savings, "size": sizes}
                )

    stats = examples_df.mapInArrow(
        compute_holdout_savings, "quality int, saved bigint, size bigint"
    ).toArrow()
    stats = stats.sort_by([(name, "ascending") for name in stats.column_names])
    labels, savings, sizes = (column.to_numpy() for column in stats.columns)
    median_margin = float(np.median(savings / sizes)) if len(sizes) else 0.0
    return QualityModel(
        train_dictionaries(holdout_fold=-1),
        median_margin,
        *fit_platt_scaling(
            _compute_margins(savings, sizes, median_margin), labels == 1
        ),
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, *, column: str = "score"
) -> DataFrame:
    """Add a column with the probability that ``text`` is high quality. Does not shuffle.

    Null and empty texts score 0, long texts are not truncated, and identical texts get the same score. Empty
    input returns no rows. Other columns are preserved, and ``column`` is overwritten if it already exists.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        savings, sizes = _compute_compression_savings(texts, model.dictionaries)
        scores = _sigmoid(
            model.slope * _compute_margins(savings, sizes, model.usual_margin)
            + model.intercept
        )
        return pa.array(np.where(sizes > 0, scores, 0.0))

    return limit_arrow_batch_size(docs_df).withColumn(column, score("text"))


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Smoothed targets keep them finite on separable data."""
    n_positive = int(is_positive.sum())
    n_negative = int((~is_positive).sum())
    if not n_positive or not n_negative or not np.ptp(margins):
        return 0.0, float(np.log((n_positive + 1) / (n_negative + 1)))
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    while True:
        probs = _sigmoid(features @ weights)
        step = np.linalg.lstsq(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (targets - probs),
        )[0]
        while log_loss(weights + step) > log_loss(weights):
            step /= 2
        if log_loss(weights) - log_loss(weights + step) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights += step


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return one ``(quality, text, fold)`` row per sampled id. Duplicate texts are assigned to the same fold."""
    sampled_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("int(min(quality)) AS quality"),
            expr("min(quality) = max(quality) AS agreed"),
        )
        .filter("agreed")
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs_df.select("doc_id", "text")
        .filter("text <> ''")
        .join(broadcast_if_small(sampled_df, max_examples), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .selectExpr("quality", "text", f"pmod(xxhash64(text), {N_FOLDS}) AS fold")
    )


def _sample_chunks(examples_df: DataFrame, max_chunks: int) -> pa.Table:
    chunk_starts_expr = (
        f"explode(sequence(1, octet_length(text), {CHUNK_BYTES})) AS start"
    )
    return (
        examples_df.selectExpr("fold", "text", chunk_starts_expr)
        .selectExpr("fold", f"substring(binary(text), start, {CHUNK_BYTES}) AS chunk")
        .orderBy(xxhash64("chunk"), "fold")
        .limit(max_chunks)
        .toArrow()
    )


def _remove_common_lines(samples: list[list[bytes]]) -> list[list[bytes]]:
    """Remove boilerplate lines found in both classes, which would bias scores toward whichever dictionary kept them."""
    common_lines = set.intersection(
        *(
            {line for chunk in chunks for line in chunk.splitlines()}
            for chunks in samples
        )
    )
    return [
        [
            cleaned
            for chunk in chunks
            if (
                cleaned := b"\n".join(
                    line for line in chunk.splitlines() if line not in common_lines
                )
            )
        ]
        for chunks in samples
    ]


def _build_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, split_point=1.0, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough data to train on, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[-size:]


def _compute_compression_savings(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the bytes saved by the positive dictionary over the negative one and the uncompressed size."""
    compress_negative, compress_positive = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        ).compress
        for content in dictionaries
    )
    savings, sizes = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        data = text.as_py() or b""
        chunks = (
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        )
        savings[i], sizes[i] = sum(
            len(compress_negative(chunk)) - len(compress_positive(chunk))
            for chunk in chunks
        ), len(data)
    release_memory()
    return savings, sizes


def _compute_margins(
    savings: np.ndarray, sizes: np.ndarray, median_margin: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * median_margin) / (sizes + PRIOR_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


register_module_by_value(__name__)
