"""Clustering, density estimation and Gaussian mixture classification of PCA-projected specimens."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    posexplode,
    sqrt,
)

from quadrille.models.kmeans import fit_centers, nearest_center
from quadrille.models.mixture import (
    COVARIANCE_TYPES,
    MixtureFit,
    MixtureSpec,
    fit_mixtures,
    with_log_densities,
)
from quadrille.models.training import cached_for_training
from quadrille.operators.metrics import compute_confusion_counts, with_binary_metrics
from quadrille.plans.specimens.records import (
    EDIBLE,
    N_FEATURES,
    POISONOUS,
    TEST,
    TRAIN,
    project_onto_principal_components,
    read_specimens,
)
from quadrille.runtime import (
    broadcast_if_small,
    checkpoint,
    run_in_parallel,
    create_local_df,
)
from quadrille.sources.outputs import Outputs

CENTER_TOLERANCE = 0.002
# Densities are evaluated at GRID_POINTS points per axis over [-GRID_REACH, GRID_REACH].
GRID_POINTS, GRID_REACH = 50, 4.0


def _fit_training_mixtures(
    points: DataFrame, n_train: int, specs: Sequence[MixtureSpec]
) -> list[MixtureFit]:
    labels = {spec.label for spec in specs}
    train = points.filter(TRAIN).filter(col("label").isin(labels)).drop("subset")
    with cached_for_training(train, "line_id", n_train) as cached:
        return fit_mixtures(cached, "line_id", specs)


def _compute_test_densities(
    points: DataFrame, n_train: int, configs: Sequence[tuple[int, int, str]]
) -> DataFrame:
    """Return the test records with ``log_densities``, ordered poisonous then edible for each configuration."""
    specs = [
        MixtureSpec(label, *config)
        for config in configs
        for label in (POISONOUS, EDIBLE)
    ]
    mixtures = [fit.mixture for fit in _fit_training_mixtures(points, n_train, specs)]
    return with_log_densities(points.filter(TEST).drop("subset"), mixtures)


def kmeans_cluster_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    max_clusters: int = 6,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run k-means on the 2D training projection for each k up to ``max_clusters``, and profile the clusters.

    ``radius`` is the distance from the center to the furthest member. Clusters are numbered by
    ascending center coordinates, x first.
    """
    points, n_train = project_onto_principal_components(
        read_specimens(spark, data_dir, record_files, n_features), n_features, 2
    )
    k_values = range(1, max_clusters + 1)
    with cached_for_training(points.filter(TRAIN), "line_id", n_train) as train:
        fitted_centers = run_in_parallel(
            spark, lambda k: fit_centers(train, "point", k, CENTER_TOLERANCE), k_values
        )
        sorted_centers = [
            centers[sorted(range(len(centers)), key=lambda i: tuple(centers[i]))]
            for centers in fitted_centers
        ]
        assignments = posexplode(
            array(*[nearest_center("point", centers) for centers in sorted_centers])
        )
        cluster_stats = (
            train.select("label", assignments.alias("number", "nearest"))
            .groupBy("number", "nearest.cluster")
            .agg(
                count("*"),
                count_if(col("label") == POISONOUS),
                sqrt(F.max("nearest.squared_distance")),
                F.sum("nearest.squared_distance"),
            )
            .collect()
        )
    return create_local_df(
        spark,
        [
            (k_values[i], cluster, n_train, *sorted_centers[i][cluster], *stats)
            for i, cluster, *stats in sorted(cluster_stats)
        ],
        """k int, cluster int, n_train bigint, center_x double, center_y double,
           members bigint, poisonous bigint, radius double, squared_error double""",
    )


def mixture_density_fits(
    spark: SparkSession,
    data_dir: str,
    *,
    max_components: int = 4,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit 2D Gaussian mixtures to the poisonous training specimens for each component count and covariance type.

    Returns one row per model and component. Saves ``density_grid``, each model's negative log
    density on a regular grid, for contour plots.
    """
    points, n_train = project_onto_principal_components(
        read_specimens(spark, data_dir, record_files, n_features), n_features, 2
    )
    configs = list(product(range(1, max_components + 1), COVARIANCE_TYPES))
    fits = _fit_training_mixtures(
        points, n_train, [MixtureSpec(POISONOUS, 2, *config) for config in configs]
    )
    Outputs(spark, output_dir).save(
        "density_grid", _build_density_grid(spark, configs, fits)
    )
    rows = [
        (
            *config,
            component_index,
            n_points,
            weight,
            *mean,
            *cov.diagonal(),
            cov[0, 1],
            mean_log_density,
        )
        for config, (mixture, n_points, mean_log_density) in zip(configs, fits)
        for component_index, (weight, mean, cov) in enumerate(
            sorted(zip(*mixture), key=lambda component: tuple(component[1]))
        )
    ]
    return create_local_df(
        spark,
        rows,
        """components int, covariance string, component int, n_fitted bigint, weight double, mean_x double,
           mean_y double, var_x double, var_y double, cov_xy double, mean_log_density double""",
    )


def _build_density_grid(
    spark: SparkSession, configs: Sequence[tuple[int, str]], fits: Sequence[MixtureFit]
) -> DataFrame:
    step = 2 * GRID_REACH / (GRID_POINTS - 1)
    grid = spark.range(GRID_POINTS**2, numPartitions=1).select(
        (col("id") % GRID_POINTS * step - GRID_REACH).alias("x"),
        (floor(col("id") / GRID_POINTS) * step - GRID_REACH).alias("y"),
    )
    indexed_configs = [(i, *config) for i, config in enumerate(configs)]
    models = create_local_df(
        spark, indexed_configs, "number int, components int, covariance string"
    )
    return (
        with_log_densities(
            grid.withColumn("point", array("x", "y")), [fit.mixture for fit in fits]
        )
        .select("x", "y", posexplode("log_densities").alias("number", "log_density"))
        .join(broadcast_if_small(models, len(configs)), "number")
        .selectExpr(
            "components", "covariance", "x", "y", "-log_density AS negative_log_density"
        )
    )


def mixture_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 2,
    components: int = 4,
    covariance: str = "full",
    record_files: str | None = None,
    n_features: int = N_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify each test specimen by the class mixture with the higher likelihood, predicting poisonous on ties.

    Saves ``test_scores``: the confusion counts, accuracy and F1.
    """
    points, n_train = project_onto_principal_components(
        read_specimens(spark, data_dir, record_files, n_features),
        n_features,
        dimensions,
    )
    predictions = checkpoint(
        _compute_test_densities(
            points, n_train, [(dimensions, components, covariance)]
        ).selectExpr(
            "line_id",
            "label",
            "log_densities[0] AS log_density_poisonous",
            "log_densities[1] AS log_density_edible",
            "int(log_densities[0] >= log_densities[1]) AS prediction",
        )
    )
    Outputs(spark, output_dir).save(
        "test_scores", with_binary_metrics(compute_confusion_counts(predictions))
    )
    return predictions


def mixture_budget_search(
    spark: SparkSession,
    data_dir: str,
    *,
    max_parameters: int = 50,
    max_dimensions: int = 5,
    max_components: int = 5,
    count_stored: bool = False,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Grid search for the most accurate two-mixture classifier with at most ``max_parameters`` parameters.

    Configurations over the limit are listed but not fitted. Ties for ``best`` are broken by the
    fewest components, then the simplest covariance type, then the fewest dimensions. The limit applies to
    free parameters, or to all elements of the mean and covariance arrays if ``count_stored`` is set.
    """
    specimens = read_specimens(spark, data_dir, record_files, n_features)
    points, n_train = project_onto_principal_components(
        specimens, n_features, max_dimensions
    )
    grid_by_complexity = product(
        range(1, max_components + 1), COVARIANCE_TYPES, range(1, max_dimensions + 1)
    )
    specs = {
        (d, k, cov_type): MixtureSpec(POISONOUS, d, k, cov_type)
        for k, cov_type, d in grid_by_complexity
    }
    param_counts = {
        config: 2 * (spec.n_stored if count_stored else spec.n_parameters)
        for config, spec in specs.items()
    }
    accuracies = {}
    if eligible_configs := [
        config
        for config, n_params in param_counts.items()
        if n_params <= max_parameters
    ]:
        prediction_exprs = [
            f"log_densities[{2 * i}] >= log_densities[{2 * i + 1}]"
            for i in range(len(eligible_configs))
        ]
        model_scores = (
            _compute_test_densities(points, n_train, eligible_configs)
            .selectExpr(
                "label",
                f"posexplode(array({', '.join(prediction_exprs)})) AS (number, poisonous)",
            )
            .groupBy("number")
            .agg(expr("count_if(int(poisonous) = label) / count(*)"))
        )
        accuracies = {
            eligible_configs[i]: accuracy
            for i, accuracy in sorted(model_scores.collect())
        }
    best_config = max(accuracies, key=accuracies.get, default=None)
    return create_local_df(
        spark,
        [
            (*config, n_params, accuracies.get(config), config == best_config)
            for config, n_params in param_counts.items()
        ],
        "dimensions int, components int, covariance string, parameters int, accuracy double, best boolean",
    )
