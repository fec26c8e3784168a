"""Stacking ensembles for departure delays, evaluated on the year after the training period.

Each job returns one row per test record with the base model and ensemble predictions. It saves
``class_weights``, ``vote_counts`` (test records by label and base predictions) and ``prediction_counts``
(by label and final prediction). With ``folds > 1``, the meta-learner is trained on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.delays import exceeds
from quadrille.models.stacking import fit_stacking_model
from quadrille.models.training import (
    SEED,
    build_feature_assembler,
    cached_for_training,
    with_binary_label,
)
from quadrille.models.trees import (
    build_decision_tree,
    build_weighted_gbt,
    build_weighted_forest,
)
from quadrille.operators.metrics import count_outcomes
from quadrille.operators.preparation import compute_balanced_weights, split_by_year
from quadrille.plans.flights.inputs import (
    COMPLETED_FILTER,
    LABEL_EXPR,
    LAST_TRAINING_YEAR,
    NETWORK_FEATURES,
    read_feature_records,
)
from quadrille.plans.flights.training_tables import with_class_weights
from quadrille.runtime import checkpoint, create_local_df
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import HAZARD_FLAGS_2H

BASELINE_FEATURES = [
    "month",
    "day_of_week",
    "dep_hour",
    *HAZARD_FLAGS_2H,
    "od_median_delay_2h",
    "delay_state_2017_2h",
    "outbound_delay_2h",
    "inbound_delay_2h",
]


def train_and_test_stack(
    records: DataFrame,
    feature_cols: Sequence[str],
    estimators: Mapping[str, Estimator],
    folds: int,
    outputs: Outputs,
) -> DataFrame:
    """Fit a stacking ensemble on the ``train`` subset of ``records``, score ``test`` and save the reports."""
    weighted, class_counts = with_class_weights(records.fillna(0))
    assembled = with_binary_label(
        build_feature_assembler(feature_cols).transform(weighted)
    )
    train = assembled.filter("subset = 'train'").select(
        "record_id", "label", "weight", "features"
    )
    with cached_for_training(train, "record_id", sum(class_counts.values())) as cached:
        ensemble = fit_stacking_model(cached, estimators, "record_id", folds)
    test = assembled.filter("subset = 'test'").select("record_id", "label", "features")
    predictions = checkpoint(ensemble.transform(test).drop("features"))
    weight_rows = [
        (label, class_counts[label], weight)
        for label, weight in compute_balanced_weights(class_counts).items()
    ]
    outputs.save_all(
        {
            "class_weights": create_local_df(
                outputs.spark, weight_rows, "label int, n bigint, weight double"
            ),
            "vote_counts": count_outcomes(predictions, ["label", *estimators]),
            "prediction_counts": count_outcomes(predictions, ["label", "prediction"]),
        }
    )
    return predictions


def delay_stack_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    folds: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Stack a random forest and a decision tree on calendar, weather and airport features."""
    records = read_feature_records(
        spark, data_dir, "utc", LABEL_EXPR, *BASELINE_FEATURES, where=COMPLETED_FILTER
    )
    binarized = records.withColumn("od_median_delay_2h", exceeds("od_median_delay_2h"))
    split = split_by_year(binarized, "utc", last_training_year)
    estimators = {
        "forest_pred": build_weighted_forest(),
        "tree_pred": build_decision_tree(),
    }
    return train_and_test_stack(
        split, BASELINE_FEATURES, estimators, folds, Outputs(spark, output_dir)
    )


def delay_stack_network(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    folds: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Stack a random forest and a decision tree on weather, network and previous aircraft delay features."""
    records = read_feature_records(
        spark, data_dir, "utc2h", LABEL_EXPR, *NETWORK_FEATURES, where=COMPLETED_FILTER
    )
    split = split_by_year(records, "utc2h", last_training_year)
    estimators = {
        "forest_pred": build_weighted_forest(),
        "tree_pred": build_decision_tree(),
    }
    return train_and_test_stack(
        split, NETWORK_FEATURES, estimators, folds, Outputs(spark, output_dir)
    )


def delay_stack_boosted(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    folds: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Stack two differently seeded random forests and gradient-boosted trees on ``NETWORK_FEATURES``."""
    records = read_feature_records(
        spark, data_dir, "utc2h", LABEL_EXPR, *NETWORK_FEATURES, where=COMPLETED_FILTER
    )
    split = split_by_year(records, "utc2h", last_training_year)
    estimators = {
        "forest1_pred": build_weighted_forest(),
        "forest2_pred": build_weighted_forest(seed=SEED + 1),
        "boosted_pred": build_weighted_gbt(),
    }
    return train_and_test_stack(
        split, NETWORK_FEATURES, estimators, folds, Outputs(spark, output_dir)
    )
