"""Stacking ensemble that fits a logistic regression meta-model on the 0/1 predictions of base classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from quadrille.functions.vectors import positive_probability
from quadrille.models.training import with_binary_label
from quadrille.operators.joins import union_all
from quadrille.runtime import checkpoint, run_in_parallel


@dataclass(frozen=True)
class StackingModel:
    """Fitted base models, keyed by prediction column name, and the meta-model that combines them."""

    base: Mapping[str, Model]
    top: LogisticRegressionModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each base model's prediction, the ensemble's ``probability`` of label 1 and its ``prediction``."""
        predictions_df = _with_base_predictions(df, self.base)
        return (
            self.top.transform(
                _build_meta_assembler(self.base).transform(predictions_df)
            )
            .select(
                *predictions_df.columns,
                positive_probability("probability").alias("probability"),
            )
            .withColumn("prediction", expr("IF(probability > 0.5, 1, 0)"))
        )


def fit_stacking_model(
    train_df: DataFrame, estimators: Mapping[str, Estimator], key: str, n_folds: int = 1
) -> StackingModel:
    """Fit the base models and the meta-model on rows with ``features`` and ``label``.

    With one fold, the meta-model is trained on in-sample predictions, which favors base models that
    overfit. With more folds, the rows are split by ``key`` and the meta-model is trained on
    out-of-fold predictions.
    """
    base_models = _fit_base_models(train_df, estimators)
    if n_folds > 1:
        fold = pmod(xxhash64(key), lit(n_folds))
        out_of_fold_dfs = [
            _with_base_predictions(
                train_df.filter(fold == held_out),
                _fit_base_models(train_df.filter(fold != held_out), estimators),
            )
            for held_out in range(n_folds)
        ]
        predictions_df = union_all(out_of_fold_dfs)
    else:
        predictions_df = _with_base_predictions(train_df, base_models)
    # There are few distinct prediction combinations. Weighting each by its row count yields the same
    # model as fitting on all rows, and avoids scanning the training data on every optimizer iteration.
    counts_df = checkpoint(predictions_df.groupBy("label", *base_models).count())
    meta_estimator = LogisticRegression(
        featuresCol="votes", weightCol="count", maxIter=100
    )
    return StackingModel(
        base_models,
        meta_estimator.fit(
            _build_meta_assembler(base_models).transform(with_binary_label(counts_df))
        ),
    )


def _fit_base_models(
    train_df: DataFrame, estimators: Mapping[str, Estimator]
) -> dict[str, Model]:
    models = run_in_parallel(
        train_df.sparkSession,
        lambda estimator: estimator.fit(train_df),
        estimators.values(),
    )
    return dict(zip(estimators, models))


def _with_base_predictions(
    df: DataFrame, base_models: Mapping[str, Model]
) -> DataFrame:
    for name, model in base_models.items():
        df = model.transform(df).selectExpr(*df.columns, f"int(prediction) AS {name}")
    return df


def _build_meta_assembler(base_models: Mapping[str, Model]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(base_models), outputCol="votes")
