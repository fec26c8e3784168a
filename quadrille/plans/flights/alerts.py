"""End-to-end evaluation of the precision-recall tradeoff for delay alerts, starting from the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from quadrille.functions.vectors import double_array
from quadrille.operators.metrics import compute_confusion_counts
from quadrille.operators.preparation import is_in_year_range
from quadrille.plans.flights.features import MODEL_TABLE_FEATURES, flight_model_table
from quadrille.plans.flights.inputs import LAST_TRAINING_YEAR
from quadrille.plans.flights.predictors import (
    fit_balanced_forest,
    with_delay_probability,
)
from quadrille.runtime import create_local_df
from quadrille.sources.outputs import Outputs

ALERT_FEATURES = ["month", "day_of_week", *MODEL_TABLE_FEATURES]


def delay_alert_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    last_training_year: int = LAST_TRAINING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a delay model on features derived from the raw feeds, and evaluate each alert threshold.

    A test-year flight triggers an alert if a class-weighted random forest predicts a delay probability
    above the threshold. ``recall`` is the fraction of delays detected, and ``precision`` the fraction of
    alerts that were correct. Saves ``flight_model_table`` and the feature importances as ``input_importance``.
    """
    outputs = Outputs(spark, output_dir)
    test_year = last_training_year + 1
    flights = flight_model_table(spark, data_dir, output_dir=outputs.folder)
    train = flights.filter(is_in_year_range(flights, "utc2h", last=last_training_year))
    model = fit_balanced_forest(train, "flight_id", ALERT_FEATURES)
    importances = zip(ALERT_FEATURES, model.stages[-1].featureImportances.toArray())
    outputs.save(
        "input_importance",
        create_local_df(spark, importances, "input string, importance double"),
    )
    alerts = (
        with_delay_probability(
            flights.filter(is_in_year_range(flights, "utc2h", test_year, test_year)),
            model,
        )
        .withColumn("threshold", explode(double_array(thresholds)))
        .withColumn("prediction", expr("int(probability > threshold)"))
    )
    return compute_confusion_counts(alerts, ["threshold"]).selectExpr(
        "*",
        "try_divide(tp, positives) AS recall",
        "try_divide(tp, tp + fp) AS precision",
    )
