"""k-means clustering of points stored as arrays of doubles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quadrille.models.training import SEED


def fit_centers(
    points_df: DataFrame, point_col: str, k: int, tolerance: float
) -> np.ndarray:
    """Fit k-means and return ``k`` centers, one per row, or fewer if there are too few distinct points.

    Iteration stops when no center moves more than ``tolerance``.
    """
    vectors_df = points_df.select(array_to_vector(col(point_col)).alias("features"))
    if k == 1:
        # MLlib requires at least two clusters.
        return np.array(
            [vectors_df.select(Summarizer.mean(col("features"))).first()[0].toArray()]
        )
    return np.array(
        KMeans(k=k, maxIter=300, tol=tolerance, seed=SEED)
        .fit(vectors_df)
        .clusterCenters()
    )


def squared_distance_sql(point_col: str, center: Sequence[float]) -> str:
    """Build a SQL expression for the squared distance between an array column and ``center``."""
    return " + ".join(
        f"pow({point_col}[{axis}] - ({float(value)!r}D), 2)"
        for axis, value in enumerate(center)
    )


def nearest_center(point_col: str, centers: np.ndarray) -> Column:
    """Return a struct with the ``squared_distance`` to the nearest center and its index, ``cluster``."""
    candidate_exprs = [
        f"struct({squared_distance_sql(point_col, center)} AS squared_distance, {cluster_id} AS cluster)"
        for cluster_id, center in enumerate(centers)
    ]
    return expr(f"array_min(array({', '.join(candidate_exprs)}))")
