"""Load the specimens and run covariance analysis and PCA on their binary features."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit, transform, when

from quadrille.models.pca import count_pairs, compute_principal_axes
from quadrille.operators.ranking import first_fraction_condition
from quadrille.runtime import checkpoint, create_local_df, repartition_if_small
from quadrille.sources.outputs import Outputs
from quadrille.sources.specimens import (
    parse_feature_names,
    parse_specimen_lines,
    read_numbered_lines,
)
from quadrille.sources.tables import read_lines, read_table

N_FEATURES = 126
TRAIN_FRACTION = Fraction(7, 8)
TRAIN = "subset = 'train'"
TEST = "subset = 'test'"
POISONOUS, EDIBLE = 1, 0


def read_specimens(
    spark: SparkSession, data_dir: str, record_files: str | None, n_features: int
) -> DataFrame:
    """Parse and checkpoint the specimens, returning ``(line_id, label, features, rejected_line, subset)``.

    The first seven eighths of the valid lines are ``train``, and the rest ``test``. Malformed
    lines are ``rejected``, and only those retain their raw text in ``rejected_line``.
    """
    lines = (
        read_numbered_lines(spark, record_files)
        if record_files
        else read_table(spark, data_dir, "mushroom_lines")
    )
    records = checkpoint(
        parse_specimen_lines(repartition_if_small(lines), n_features).selectExpr(
            "line_id",
            "label",
            "features",
            "IF(label IS NULL, line, NULL) AS rejected_line",
        )
    )
    is_train = first_fraction_condition(
        records.filter("label IS NOT NULL"), "line_id", TRAIN_FRACTION
    )
    return records.withColumn(
        "subset",
        when(isnull("label"), "rejected").when(is_train, "train").otherwise("test"),
    )


def project_onto_principal_components(
    specimens: DataFrame, n_features: int, dimensions: int
) -> tuple[DataFrame, int]:
    """Project the valid specimens onto the leading principal components of the training records.

    Returns a ``(line_id, subset, label, point)`` DataFrame and the number of training records.
    """
    pair_counts = count_pairs(specimens.filter(TRAIN), "features", n_features)
    point = (
        compute_principal_axes(pair_counts)
        .project("features", dimensions)
        .alias("point")
    )
    return (
        specimens.filter("label IS NOT NULL").select(
            "line_id", "subset", "label", point
        ),
        pair_counts.n_records,
    )


def mushroom_record_load(
    spark: SparkSession,
    data_dir: str,
    *,
    record_files: str | None = None,
    name_file: str | None = None,
    n_features: int = N_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse sparse specimen lines into labelled records with feature names and a train/test split by line order.

    Saves ``rejected_records`` with the malformed lines, and ``record_counts`` per subset.
    """
    specimens = read_specimens(spark, data_dir, record_files, n_features)
    name_lookup = lit(
        parse_feature_names(
            read_lines(spark, data_dir, "mushroom_names", name_file), n_features
        )
    )
    subset_counts = specimens.groupBy("subset").agg(count("*").alias("n_records"))
    Outputs(spark, output_dir).save_all(
        {
            "rejected_records": specimens.filter("label IS NULL").selectExpr(
                "line_id", "rejected_line AS line"
            ),
            "record_counts": subset_counts.withColumn("n_features", lit(n_features)),
        }
    )
    feature_names = transform("features", lambda feature: name_lookup[feature]).alias(
        "feature_names"
    )
    return specimens.select("line_id", "subset", "label", "features", feature_names)


def mushroom_feature_covariance(
    spark: SparkSession,
    data_dir: str,
    *,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute the counts and sample covariance of each feature pair over the training records."""
    train = read_specimens(spark, data_dir, record_files, n_features).filter(TRAIN)
    pair_counts = count_pairs(train, "features", n_features)
    a, b = np.triu_indices(n_features)
    cooccurrence = pair_counts.both.astype(np.int64)
    covariances = (
        pair_counts.covariance()[a, b] if pair_counts.n_records > 1 else [None] * len(a)
    )
    return create_local_df(
        spark,
        zip(
            a,
            b,
            cooccurrence[a, a],
            cooccurrence[b, b],
            cooccurrence[a, b],
            covariances,
        ),
        "feature_a int, feature_b int, count_a bigint, count_b bigint, count_both bigint, covariance double",
    )


def pca_explained_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute the per-component and cumulative explained variance of PCA on the training records."""
    train = read_specimens(spark, data_dir, record_files, n_features).filter(TRAIN)
    pair_counts = count_pairs(train, "features", n_features)
    variances = (
        compute_principal_axes(pair_counts).variances
        if pair_counts.n_records > 1
        else np.zeros(0)
    )
    cumulative_variances = variances.cumsum()
    total_variance_sql = f"{float(cumulative_variances.max(initial=0))!r}D"
    return create_local_df(
        spark,
        zip(range(1, n_features + 1), variances, cumulative_variances),
        "k int, variance double, cumulative_variance double",
    ).selectExpr(
        "*",
        f"try_divide(variance, {total_variance_sql}) AS fraction",
        f"try_divide(cumulative_variance, {total_variance_sql}) AS cumulative_fraction",
    )


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 2,
    record_files: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Project all valid specimens onto the leading principal components of the training records."""
    points, _ = project_onto_principal_components(
        read_specimens(spark, data_dir, record_files, n_features),
        n_features,
        dimensions,
    )
    coordinates = [f"point[{axis}] AS pc{axis + 1}" for axis in range(dimensions)]
    return points.selectExpr("line_id", "subset", "label", *coordinates)
