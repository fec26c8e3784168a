"""Compute covariances and principal components of binary records from one pass that counts feature pairs.

MLlib's ``PCA`` neither centers the data before projecting it nor reports absolute variances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, array_append, lit

from quadrille.functions.vectors import double_array
from quadrille.models.passes import PartitionedDataset
from quadrille.operators.sparse_rows import SparseRows
from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_FEATURES = 4_096
NEGLIGIBLE_VARIANCE = 1e-9
LOADING_TOLERANCE = 1e-6


class PairCounts(NamedTuple):
    """The record count and the feature co-occurrence matrix, whose diagonal holds per-feature counts."""

    n_records: int
    both: np.ndarray

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix."""
        if self.n_records < 2:
            raise ValueError("A covariance needs at least two training records.")
        n = float(self.n_records)
        feature_counts = self.both.diagonal()
        return (n * self.both - np.outer(feature_counts, feature_counts)) / (
            n * (n - 1)
        )


class PrincipalAxes(NamedTuple):
    """The feature means and unit-length principal axes, one per row, in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, features_col: str, n_components: int) -> Column:
        """Center each record and project it onto the leading axes, returning an array column."""

        def project_onto_axis(axis: np.ndarray) -> Column:
            loadings = double_array(axis)
            return aggregate(
                features_col,
                lit(-float(axis @ self.mean)),
                lambda acc, index: acc + loadings[index],
            )

        return array(*map(project_onto_axis, self.axes[:n_components]))


def count_pairs(records_df: DataFrame, features_col: str, width: int) -> PairCounts:
    """Count feature pairs in checkpointed records whose ``features_col`` holds distinct indices below ``width``."""
    if width > MAX_FEATURES:
        raise ValueError(
            f"A covariance matrix is limited to {MAX_FEATURES:,} features."
        )
    # Append a constant feature to get the record count in the same pass.
    dataset = PartitionedDataset.of(
        records_df.select(array_append(features_col, width).alias("indices"))
    )
    counts = dataset.sum(_accumulate_pair_counts, width + 1, (width + 1, width + 1))
    return PairCounts(int(counts[-1, -1]), counts[:-1, :-1])


def _accumulate_pair_counts(
    counts: np.ndarray, batch: pa.RecordBatch, width: int
) -> None:
    for offset in range(0, len(batch), 4_096):
        matrix = SparseRows.of(batch.slice(offset, 4_096)).dense(np.arange(width))
        counts += matrix.T @ matrix


def compute_principal_axes(counts: PairCounts) -> PrincipalAxes:
    """Compute all principal axes, each signed so that its largest-magnitude loading (first on ties) is positive."""
    variances, eigenvectors = np.linalg.eigh(counts.covariance())
    variances = variances[::-1]
    axes = eigenvectors.T[::-1]
    is_max_loading = (
        np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) - LOADING_TOLERANCE
    )
    signs = np.sign(
        np.take_along_axis(axes, is_max_loading.argmax(axis=1, keepdims=True), axis=1)
    )
    mean = counts.both.diagonal() / counts.n_records
    return PrincipalAxes(
        mean, signs * axes, np.where(variances < NEGLIGIBLE_VARIANCE, 0.0, variances)
    )
