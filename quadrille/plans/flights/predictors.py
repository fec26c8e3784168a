"""Standalone delay and duration models, all evaluated on a chronological train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quadrille.functions.vectors import positive_probability
from quadrille.models.training import (
    SEED,
    build_feature_assembler,
    cached_for_training,
    fit_feature_pipeline,
    with_binary_label,
)
from quadrille.models.trees import (
    build_decision_tree,
    tree_rules,
    build_weighted_forest,
)
from quadrille.operators.joins import union_all
from quadrille.operators.metrics import compute_confusion_counts, roc_auc
from quadrille.operators.preparation import (
    count_classes,
    class_weight,
    fill_missing,
    is_in_year_range,
    split_by_year,
)
from quadrille.operators.profiling import columns_of_kind, count_nulls
from quadrille.plans.flights.inputs import (
    COMPLETED_FILTER,
    TIMING_NOT_NULL_FILTER,
    LABEL_EXPR,
    LAST_TRAINING_YEAR,
    NETWORK_FEATURES,
    read_flights,
    read_feature_records,
)
from quadrille.plans.flights.training_tables import BINNED_DELAYS, read_binned_records
from quadrille.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_in_parallel,
    new_scratch_path,
    create_local_df,
)
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import (
    DELAY_STATES,
    HAZARD_FLAGS,
    HAZARD_FLAGS_2H,
    OUTCOME_COLUMNS,
    PREVIOUS_DELAYS,
    TRAILING_DELAYS,
)
from quadrille.sources.tables import read_table

SCHEDULE_FEATURES = [
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "distance_group",
    "op_carrier_airline_id",
]
TREE_FEATURE_SETS = {
    "no_weather": SCHEDULE_FEATURES + DELAY_STATES + BINNED_DELAYS,
    "weather": SCHEDULE_FEATURES + DELAY_STATES + BINNED_DELAYS + HAZARD_FLAGS_2H,
}
BACKTEST_FEATURES = [
    "month",
    "day_of_week",
    *HAZARD_FLAGS_2H,
    *TRAILING_DELAYS,
    *PREVIOUS_DELAYS,
]
TEST_COUNTS_SCHEMA = "n_train bigint, positives bigint, negatives bigint, tp bigint, fn bigint, fp bigint, tn bigint"
MAX_BACKTEST_YEARS = 200
FOREST_MODEL_NAME = "delay_forest"


def delay_tree_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = (5, 10, 15, 20),
    last_training_year: int = LAST_TRAINING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute confusion counts for decision trees at each depth, with and without weather features.

    Saves ``tree_rules``, with one row per tree and node, and ``input_null_counts``.
    """
    records = read_binned_records(spark, data_dir, [*SCHEDULE_FEATURES, LABEL_EXPR])
    records = with_binary_label(
        checkpoint(split_by_year(records, "year", last_training_year))
    )
    train = records.filter("subset = 'train'")
    test = records.filter("subset = 'test'")
    n_train = train.count()
    with cached_for_training(train, "record_id", n_train) as cached:

        def fit_and_evaluate(params: tuple[str, int]) -> tuple[tuple, DataFrame]:
            feature_set, depth = params
            assemble = build_feature_assembler(TREE_FEATURE_SETS[feature_set]).transform
            model_path = new_scratch_path(spark, "tree")
            tree = build_decision_tree(depth).fit(assemble(cached))
            tree.save(model_path)
            tp, fn, fp, tn = (
                compute_confusion_counts(tree.transform(assemble(test)))
                .select("tp", "fn", "fp", "tn")
                .first()
            )
            rules = tree_rules(spark, model_path, TREE_FEATURE_SETS[feature_set])
            tagged_rules = rules.select(
                lit(feature_set).alias("feature_set"),
                lit(depth).alias("max_depth"),
                "*",
            )
            return (*params, n_train, tp + fn, fp + tn, tp, fn, fp, tn), tagged_rules

        counts, rules = zip(
            *run_in_parallel(
                spark, fit_and_evaluate, product(TREE_FEATURE_SETS, depths)
            )
        )
    Outputs(spark, output_dir).save_all(
        {"tree_rules": union_all(rules), "input_null_counts": count_nulls(records)}
    )
    return create_local_df(
        spark, counts, f"feature_set string, max_depth int, {TEST_COUNTS_SCHEMA}"
    )


def delay_year_backtest(
    spark: SparkSession, data_dir: str, *, depth: int = 5
) -> DataFrame:
    """Run an expanding-window backtest: for each year, evaluate a tree trained on all prior years."""
    records = read_feature_records(
        spark,
        data_dir,
        "year",
        LABEL_EXPR,
        *BACKTEST_FEATURES,
        where="dep_del15 IN (0, 1)",
    )
    records = checkpoint(records.fillna(0))
    year_counts = dict(
        collect_bounded(records.groupBy("year").count(), MAX_BACKTEST_YEARS, "years")
    )
    assembled = (
        build_feature_assembler(BACKTEST_FEATURES)
        .transform(records)
        .select("record_id", "year", "label", "features")
    )
    rows = []
    if len(year_counts) > 1:
        with cached_for_training(
            with_binary_label(assembled), "record_id", sum(year_counts.values())
        ) as cached:

            def fit_and_evaluate(test_year: int) -> tuple:
                tree = build_decision_tree(depth).fit(
                    cached.filter(col("year") < test_year)
                )
                counts = compute_confusion_counts(
                    tree.transform(cached.filter(col("year") == test_year))
                ).first()
                return (
                    test_year,
                    sum(
                        count for year, count in year_counts.items() if year < test_year
                    ),
                    *counts,
                )

            rows = run_in_parallel(spark, fit_and_evaluate, sorted(year_counts)[1:])
    return create_local_df(spark, rows, f"test_year int, {TEST_COUNTS_SCHEMA}")


def delay_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare random forest, logistic regression and gradient-boosted trees by ROC AUC.

    Features are all columns except identifiers, timestamps, outcomes and hazards. Returns one score
    per model and test record, and saves each model with its feature pipeline as ``models/NAME``.
    """
    table = read_table(spark, data_dir, "flight_features")
    numeric_cols = columns_of_kind(
        table, "number", without=["record_id", *OUTCOME_COLUMNS, *HAZARD_FLAGS]
    )
    string_cols = columns_of_kind(table, "string")
    records = fill_missing(
        read_feature_records(
            spark,
            data_dir,
            LABEL_EXPR,
            *numeric_cols,
            *string_cols,
            where=TIMING_NOT_NULL_FILTER,
        )
    )
    records = with_binary_label(
        checkpoint(split_by_year(records, "year", last_training_year))
    )
    train = records.filter("subset = 'train'")
    feature_pipeline = fit_feature_pipeline(train, numeric_cols, string_cols)
    encoded = feature_pipeline.transform(records).select(
        "record_id", "subset", "label", "features"
    )
    estimators = {
        "random_forest": RandomForestClassifier(numTrees=20, seed=SEED),
        "logistic_regression": LogisticRegression(
            maxIter=10, regParam=0.3, elasticNetParam=0.2
        ),
        "boosted_trees": GBTClassifier(maxIter=10, seed=SEED),
    }
    outputs = Outputs(spark, output_dir)
    with cached_for_training(
        encoded.filter("subset = 'train'"), "record_id", train.count()
    ) as cached:

        def fit_and_score(name: str) -> DataFrame:
            model = estimators[name].fit(cached)
            outputs.save_model(
                f"models/{name}", PipelineModel([*feature_pipeline.stages, model])
            )
            return model.transform(encoded.filter("subset = 'test'")).select(
                lit(name).alias("model"),
                "record_id",
                "label",
                positive_probability("probability").alias("score"),
            )

        scores = checkpoint(
            union_all(run_in_parallel(spark, fit_and_score, estimators))
        )
    auc_by_model = roc_auc(scores, ["model"]).select("model", "auc")
    return scores.join(broadcast_if_small(auc_by_model, len(estimators)), "model")


def fit_balanced_forest(
    train: DataFrame, key: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a random forest with balanced class weights. ``train`` should be cheap to rescan."""
    class_counts = count_classes(train)
    weighted = with_binary_label(train.withColumn("weight", class_weight(class_counts)))
    with cached_for_training(weighted, key, sum(class_counts.values())) as cached:
        return Pipeline(
            stages=[build_feature_assembler(feature_cols), build_weighted_forest()]
        ).fit(cached)


def load_or_train_forest(
    spark: SparkSession, data_dir: str, outputs: Outputs, last_training_year: int
) -> PipelineModel:
    """Load the class-weighted forest from ``outputs``, training it first unless resuming from a saved model.

    The first pipeline stage is the assembler, so the saved model records its own feature columns.
    """
    if not (outputs.resume and outputs.table(FOREST_MODEL_NAME).latest()):
        records = read_feature_records(
            spark,
            data_dir,
            "utc2h",
            LABEL_EXPR,
            *NETWORK_FEATURES,
            where=COMPLETED_FILTER,
        )
        train = checkpoint(
            records.filter(
                is_in_year_range(records, "utc2h", last=last_training_year)
            ).fillna(0)
        )
        outputs.save_model(
            FOREST_MODEL_NAME, fit_balanced_forest(train, "record_id", NETWORK_FEATURES)
        )
    return outputs.load_model(FOREST_MODEL_NAME)


def with_delay_probability(records: DataFrame, forest: PipelineModel) -> DataFrame:
    """Add the predicted delay ``probability``, filling null features with 0. Supports streaming input."""
    scored = forest.transform(records.fillna(0, forest.stages[0].getInputCols()))
    return scored.select(
        *records.columns, positive_probability("probability").alias("probability")
    )


def delay_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Train, save and reload the ``delay_forest`` model, then score all flights after the training years.

    With ``resume``, an existing model in ``output_dir`` is reused without retraining.
    """
    forest = load_or_train_forest(
        spark, data_dir, Outputs(spark, output_dir, resume), last_training_year
    )
    records = read_feature_records(
        spark, data_dir, "utc2h", "dep_del15", *forest.stages[0].getInputCols()
    )
    holdout = records.filter(
        is_in_year_range(records, "utc2h", first=last_training_year + 1)
    )
    return with_delay_probability(holdout, forest).selectExpr(
        "record_id",
        "dep_del15",
        "probability",
        "IF(probability > 0.5, 1, 0) AS prediction",
    )


def flight_duration_regression(
    spark: SparkSession, data_dir: str, *, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict each test-year flight's duration from schedule features to identify likely overruns.

    The ridge regression target is the overrun rather than the duration, so predictions fall back
    to the schedule where training data is sparse, such as for an unseen airport.
    """
    categorical_cols = [
        "op_unique_carrier",
        "origin",
        "dest",
        "month",
        "departure_hour",
    ]
    flights = read_flights(
        spark,
        data_dir,
        *[
            "year",
            "month",
            "op_unique_carrier",
            "origin",
            "dest",
            "crs_dep_time DIV 100 AS departure_hour",
        ],
        *[
            "distance",
            "crs_elapsed_time",
            "actual_elapsed_time",
            "cancelled",
            "diverted",
        ],
    ).filter(f"{COMPLETED_FILTER} AND actual_elapsed_time > 0 AND crs_elapsed_time > 0")
    flights = checkpoint(split_by_year(flights, "year", last_training_year))
    train = flights.filter("subset = 'train'").withColumn(
        "label", expr("actual_elapsed_time - crs_elapsed_time")
    )
    regression = LinearRegression(regParam=0.1, predictionCol="expected_overrun")
    feature_pipeline = fit_feature_pipeline(
        train, ["distance", "crs_elapsed_time"], categorical_cols
    )
    model = Pipeline(stages=[feature_pipeline, regression]).fit(train)
    return model.transform(flights.filter("subset = 'test'")).selectExpr(
        "flight_id",
        "crs_elapsed_time",
        "actual_elapsed_time",
        "crs_elapsed_time + expected_overrun AS predicted_elapsed_time",
        "expected_overrun",
    )
