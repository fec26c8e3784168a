"""Fit multiple Gaussian mixtures in shared passes over the data, with four covariance types.

MLlib's ``GaussianMixture`` supports only full covariances and requires at least two components.

With ``z = (1, *point)``, a component's log density is linear in the products ``z[i] * z[j]``. Their
weighted sums, the component's *moments*, are the sufficient statistics for expectation-maximization (EM).
Each task therefore needs only two matrix multiplications per mixture.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from quadrille.models.kmeans import squared_distance_sql
from quadrille.models.passes import PartitionedDataset
from quadrille.models.training import SEED
from quadrille.operators.sparse_rows import to_list_array
from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)

COVARIANCE_TYPES = ("spherical", "tied", "diag", "full")
# Added to all variances to avoid a singular covariance when a component collapses onto a single point.
VARIANCE_FLOOR = 1e-6
MAX_ITERATIONS = 5_000
# Each mixture runs this many initializations to a loose tolerance. Only the best is refined further.
STARTS, ROUGH_TOLERANCE = 3, 1e-3
# (step size, momentum) pairs tried alongside the plain EM step. They scale the EM step and the previous update.
OVERRELAXATION_FACTORS = ((1.8, 0.6), (1.8, 1.0), (1.0, 2.0))


class MixtureSpec(NamedTuple):
    """Specification of a mixture to fit on the first ``dimensions`` coordinates of the points with ``label``."""

    label: int
    dimensions: int
    components: int
    covariance: str

    @property
    def n_parameters(self) -> int:
        """Number of free parameters: means, distinct covariance entries, and all but one weight."""
        d, k = self.dimensions, self.components
        n_covariance_params = {
            "spherical": k,
            "tied": math.comb(d + 1, 2),
            "diag": k * d,
            "full": k * math.comb(d + 1, 2),
        }
        return k * d + n_covariance_params[self.covariance] + k - 1

    @property
    def n_stored(self) -> int:
        """Number of mean and covariance array elements, counting symmetric entries twice and excluding weights."""
        d, k = self.dimensions, self.components
        return (
            k * d
            + {"spherical": k, "tied": d * d, "diag": k * d, "full": k * d * d}[
                self.covariance
            ]
        )


class GaussianMixture(NamedTuple):
    """Mixture parameters: one weight, mean and full covariance matrix per component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def coefficients(self) -> np.ndarray:
        """Return each component's matrix ``A`` such that ``z @ A @ z`` is its weighted log density."""
        k, d = self.means.shape
        centering = np.concatenate(
            [-self.means[:, :, None], np.broadcast_to(np.eye(d), (k, d, d))], axis=2
        )
        quadratic_forms = (
            -0.5
            * centering.transpose(0, 2, 1)
            @ np.linalg.solve(self.covariances, centering)
        )
        quadratic_forms[:, 0, 0] += (
            np.log(self.weights)
            - np.linalg.slogdet(2 * np.pi * self.covariances)[1] / 2
        )
        return quadratic_forms


class MixtureFit(NamedTuple):
    """A fitted mixture, the number of training points, and their mean log density."""

    mixture: GaussianMixture
    n_points: int
    mean_log_density: float


class _EMRun:
    """State of one EM run. Each pass evaluates the ``trials`` and keeps the one with the highest likelihood."""

    def __init__(self, spec: MixtureSpec, initial_centers: np.ndarray) -> None:
        k, d = spec.components, spec.dimensions
        # Near-zero initial variances assign each point to its nearest center.
        initial_mixture = GaussianMixture(
            np.full(k, 1 / k),
            initial_centers[:k],
            np.tile(VARIANCE_FLOOR * np.eye(d), (k, 1, 1)),
        )
        self.shape = spec
        self.trials = [initial_mixture]
        self.fit = MixtureFit(initial_mixture, 0, -math.inf)
        self.gains = [math.inf]
        self.moments = None
        self._tried = [None]
        self._held = None

    def advance(self, statistics: np.ndarray) -> None:
        """Select the best trial, given one row of :func:`_e_step` output per trial, and propose the next trials."""
        best_index = statistics[:, 0].argmax()
        self.moments = statistics[best_index, 1:].reshape(self.shape.components, -1)
        n_points = round(self.moments[:, 0].sum())
        fit = MixtureFit(
            self.trials[best_index],
            n_points,
            float(statistics[best_index, 0] / n_points),
        )
        self.fit, self.gains = fit, [
            self.gains[-1],
            fit.mean_log_density - self.fit.mean_log_density,
        ]
        previous = self._held
        current = self._tried[best_index]
        self._held, self._tried = current, [self.moments]
        if previous is not None:
            extrapolated = [
                current
                + step * (self.moments - current)
                + momentum * (current - previous)
                for step, momentum in OVERRELAXATION_FACTORS
            ]
            size = self.shape.dimensions + 1
            self._tried += [
                moments
                for moments in extrapolated
                if np.linalg.eigvalsh(moments.reshape(-1, size, size)).min() > 0
            ]
        self.trials = [_m_step(moments, self.shape) for moments in self._tried]


def fit_mixtures(
    points_df: DataFrame,
    key: str,
    specs: Sequence[MixtureSpec],
    tolerance: float = 1e-6,
) -> list[MixtureFit]:
    """Fit one mixture per spec to cached ``(key, label, point)`` rows. Initialization and EM use all points.

    A mixture converges when two consecutive passes each improve the mean log density by less than
    ``tolerance``. Raises ``RuntimeError`` if any mixture fails to converge.
    """
    if unknown_types := {spec.covariance for spec in specs} - set(COVARIANCE_TYPES):
        raise ValueError(f"Unknown covariance kinds: {sorted(unknown_types)}")
    initial_centers = _sample_initial_centers(points_df, key, specs)
    dataset = PartitionedDataset.of(points_df.select("label", "point"))
    runs_by_spec = [
        [
            _EMRun(spec, initial_centers[spec.label, spec.dimensions, restart])
            for restart in range(STARTS)
        ]
        for spec in specs
    ]
    _run_em(
        dataset,
        [run for runs in runs_by_spec for run in runs],
        max(tolerance, ROUGH_TOLERANCE),
    )
    best_runs = [
        max(runs, key=lambda run: run.fit.mean_log_density) for runs in runs_by_spec
    ]
    _run_em(dataset, best_runs, tolerance)
    return [
        max(
            run.fit,
            _fit_single_gaussian(run.moments, run.shape),
            key=lambda fit: fit.mean_log_density,
        )
        for run in best_runs
    ]


def _run_em(
    dataset: PartitionedDataset, runs: Sequence[_EMRun], tolerance: float
) -> None:
    for _ in range(MAX_ITERATIONS):
        if not (runs := [run for run in runs if max(run.gains) >= tolerance]):
            return
        trials = [
            (run.shape.label, trial.coefficients())
            for run in runs
            for trial in run.trials
        ]
        end_offsets = np.cumsum([1 + coefficients.size for _, coefficients in trials])
        statistics = iter(
            np.split(
                dataset.sum(_accumulate_statistics, trials, [int(end_offsets[-1])]),
                end_offsets[:-1],
            )
        )
        for run in runs:
            run.advance(np.stack([next(statistics) for _ in run.trials]))
    raise RuntimeError(f"Mixtures did not converge: {[run.shape for run in runs]}")


def _sample_initial_centers(
    points_df: DataFrame, key: str, specs: Sequence[MixtureSpec]
) -> dict[tuple[int, int, int], np.ndarray]:
    """Sample k-means++ centers for each ``(label, dimensions, restart)``, using one pass per draw.

    Maximizing weight divided by exponential noise samples a point with probability proportional to its weight.
    """
    initial_centers = {
        (spec.label, spec.dimensions, restart): []
        for spec in specs
        for restart in range(STARTS)
    }
    for draw in range(max(spec.components for spec in specs)):
        priority_exprs = []
        for (label, _, restart), centers in initial_centers.items():
            weight_sql = f"array_min(array({', '.join(squared_distance_sql('point', center) for center in centers) or '1D'}))"
            noise_sql = f"-ln((pmod(xxhash64({key}, {SEED}, {restart}, {draw}), {2**40}) + 0.5D) / {2**40})"
            priority_exprs.append(
                f"IF(label = {label}, {weight_sql} / {noise_sql}, NULL)"
            )
        sampled_df = (
            points_df.selectExpr(
                "point",
                f"posexplode(array({', '.join(priority_exprs)})) AS (number, bid)",
            )
            .groupBy("number")
            .agg(max_by("point", "bid"))
        )
        for ((label, dimensions, _), centers), (_, point) in zip(
            initial_centers.items(), sorted(sampled_df.collect()), strict=True
        ):
            if point is None:
                raise ValueError(f"There are no training points with label {label}.")
            centers.append(point[:dimensions])
    return {
        init_key: np.array(centers) for init_key, centers in initial_centers.items()
    }


def with_log_densities(
    points_df: DataFrame, mixtures: Sequence[GaussianMixture]
) -> DataFrame:
    """Replace ``point`` with ``log_densities``, an array of its log density under each mixture."""
    mixture_coeffs = [mixture.coefficients() for mixture in mixtures]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = {
                size: _compute_outer_products(_to_coordinate_matrix(batch)[: size - 1])
                for size in {len(coeffs[0]) for coeffs in mixture_coeffs}
            }
            log_densities = np.stack(
                [
                    _compute_responsibilities(products[len(coeffs[0])], coeffs)[0]
                    for coeffs in mixture_coeffs
                ],
                axis=1,
            )
            yield batch.drop_columns(["point"]).append_column(
                "log_densities", to_list_array(log_densities)
            )

    return points_df.mapInArrow(
        score_batches,
        points_df.drop("point")
        .selectExpr("*", "array(double(NULL)) log_densities")
        .schema,
    )


def _to_coordinate_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``point`` column to a matrix with one row per dimension."""
    return np.asarray(pc.list_flatten(batch["point"])).reshape(len(batch), -1).T


def _compute_outer_products(coordinates: np.ndarray) -> np.ndarray:
    z = np.vstack([np.ones(coordinates.shape[1]), coordinates])
    return (z[:, None] * z).reshape(len(z) ** 2, -1)


def _compute_responsibilities(
    products: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's log density and component responsibilities."""
    log_joint = coefficients.reshape(len(coefficients), -1) @ products
    max_log_joint = log_joint.max(axis=0)
    scaled_joint = np.exp(log_joint - max_log_joint)
    normalizer = scaled_joint.sum(axis=0)
    return max_log_joint + np.log(normalizer), scaled_joint / normalizer


def _e_step(products: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the total log-likelihood followed by each component's moments, as a flat array."""
    log_densities, responsibilities = _compute_responsibilities(products, coefficients)
    return np.append(log_densities.sum(), responsibilities @ products.T)


def _m_step(moments: np.ndarray, spec: MixtureSpec) -> GaussianMixture:
    """Estimate the maximum-likelihood mixture for ``spec`` from the component moments."""
    moments = moments.reshape(spec.components, spec.dimensions + 1, -1)
    # Add a tiny fraction of the global mean moments to keep empty components well defined.
    moments = moments + 1e-12 * moments.sum(axis=0) / moments[:, 0, 0].sum()
    soft_counts = moments[:, 0, 0]
    identity = np.eye(spec.dimensions)
    weights = soft_counts / soft_counts.sum()
    means = moments[:, 0, 1:] / soft_counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / soft_counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    if spec.covariance == "spherical":
        covariances = (
            identity
            * np.trace(covariances, axis1=1, axis2=2)[:, None, None]
            / spec.dimensions
        )
    elif spec.covariance == "diag":
        covariances = identity * covariances
    elif spec.covariance == "tied":
        covariances[:] = np.tensordot(weights, covariances, axes=1)
    return GaussianMixture(weights, means, covariances + VARIANCE_FLOOR * identity)


def _fit_single_gaussian(moments: np.ndarray, spec: MixtureSpec) -> MixtureFit:
    """Fit a baseline whose components all equal the best single Gaussian, a lower bound on the optimal likelihood."""
    total_moments = moments.sum(axis=0)
    mixture = _m_step(np.tile(total_moments, spec.components), spec)
    mean_log_density = mixture.coefficients()[
        0
    ].ravel() @ total_moments / total_moments[0] + math.log(spec.components)
    return MixtureFit(mixture, round(total_moments[0]), float(mean_log_density))


def _accumulate_statistics(
    total: np.ndarray, batch: pa.RecordBatch, trials: Sequence[tuple[int, np.ndarray]]
) -> None:
    coordinates = _to_coordinate_matrix(batch)
    labels = np.asarray(batch["label"])
    product_keys = {(label, len(coeffs[0])) for label, coeffs in trials}
    products = {
        (label, size): _compute_outer_products(coordinates[: size - 1, labels == label])
        for label, size in product_keys
    }
    total += np.concatenate(
        [_e_step(products[label, len(coeffs[0])], coeffs) for label, coeffs in trials]
    )
