"""Classification metrics for multiple models at once, each identified by its ``group_cols``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from quadrille.operators.ranking import range_partition_sorted


def count_outcomes(predictions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows, as ``n``, for each combination of label and prediction values."""
    return predictions_df.groupBy(*columns).agg(count("*").alias("n"))


def compute_confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class sizes and the confusion matrix from ``label`` and ``prediction``; 1 is positive."""
    conditions = {
        "positives": "label = 1",
        "negatives": "label = 0",
        "tp": "label = 1 AND prediction = 1",
        "fn": "label = 1 AND prediction = 0",
        "fp": "label = 0 AND prediction = 1",
        "tn": "label = 0 AND prediction = 0",
    }
    return predictions_df.groupBy(*group_cols).agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ]
    )


def with_binary_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``accuracy``, per-class F1 (0 if undefined) and support-weighted F1."""
    return confusion_df.selectExpr(
        "*",
        "try_divide(tp + tn, positives + negatives) AS accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1_positive",
        "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0) AS f1_negative",
    ).selectExpr(
        "*",
        "try_divide(positives * f1_positive + negatives * f1_negative, positives + negatives) AS weighted_f1",
    )


def compute_class_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Compute the ``support``, ``predicted`` and ``correct`` counts and ``f1`` for each ``class``."""
    is_correct = f"`{label_col}` <=> `{prediction_col}`"
    stack_expr = f"stack(2, `{label_col}`, true, {is_correct}, `{prediction_col}`, false, false) AS (class, actual, hit)"
    return (
        predictions_df.selectExpr(*group_cols, stack_expr)
        .groupBy(*group_cols, "class")
        .agg(
            expr("count_if(actual) AS support"),
            expr("count_if(NOT actual) AS predicted"),
            expr("count_if(hit) AS correct"),
        )
        .withColumn("f1", expr("2 * correct / (support + predicted)"))
    )


def weighted_f1(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Compute ``n_rows``, ``correct`` and ``weighted_f1``, the support-weighted mean of per-class F1."""
    return (
        compute_class_metrics(predictions_df, group_cols, label_col, prediction_col)
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(support), 0) AS n_rows"),
            expr("coalesce(sum(correct), 0) AS correct"),
            expr("try_divide(sum(support * f1), sum(support)) AS weighted_f1"),
        )
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC AUC from ``score`` and ``label``.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half; it is null unless both classes are present. The distinct scores are range
    partitioned. Pairs within a partition are counted locally, and pairs across partitions are
    derived from partition totals, which avoids ranking all of a model's scores in a single task.
    """
    score_counts_df = scored_df.groupBy(*group_cols, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    partitioned_df = range_partition_sorted(
        score_counts_df, [*group_cols, "score"]
    ).withColumn("wins", expr("0.5D * positives * negatives"))
    partition_totals_df = _merge_score_levels(
        partitioned_df, [*group_cols, "slice"], "score"
    )
    return _merge_score_levels(partition_totals_df, group_cols, "slice").selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def _merge_score_levels(
    levels_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum ordered score levels, adding to ``wins`` each pair of a positive and a lower-level negative."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        levels_df.withColumn(
            "beaten", zeroifnull(F.sum("negatives").over(preceding_window))
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr("sum(wins + double(positives) * beaten) AS wins"),
        )
    )
