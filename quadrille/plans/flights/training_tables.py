"""Profile the wide feature table and prepare training data for the delay models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.functions.delays import DELAY_THRESHOLD, UNKNOWN_BIN, delay_bin, exceeds
from quadrille.functions.similarity import comparable
from quadrille.operators.metrics import (
    compute_confusion_counts,
    roc_auc,
    with_binary_metrics,
)
from quadrille.operators.preparation import (
    count_classes,
    class_weight,
    fill_missing,
    fit_category_index,
    split_by_year,
)
from quadrille.operators.profiling import profile_columns, columns_of_kind
from quadrille.operators.ranking import top_n
from quadrille.plans.flights.inputs import (
    COMPLETED_FILTER,
    TIMING_NOT_NULL_FILTER,
    LABEL_EXPR,
    LAST_TRAINING_YEAR,
    read_feature_records,
)
from quadrille.runtime import create_local_df, stage
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import (
    DELAY_STATES,
    HAZARD_FLAGS_2H,
    PAGERANKS,
    PREVIOUS_DELAYS,
    TRAILING_DELAYS,
)
from quadrille.sources.tables import read_table

CATEGORY_COLUMNS = ["op_unique_carrier", "origin", "dest"]
BINNED_DELAYS = [f"{name}_binned" for name in PREVIOUS_DELAYS]
DELAY_FLAGS = [f"{name}_binary" for name in TRAILING_DELAYS]
CONTINUOUS_FEATURES = [
    *TRAILING_DELAYS,
    *PAGERANKS,
    *PREVIOUS_DELAYS,
    "mean_prev_dep_delay",
]


def read_binned_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read labelled records with ``columns``, fill null hazard flags and delay states, and bin previous delays."""
    encoded_columns = HAZARD_FLAGS_2H + DELAY_STATES
    return (
        read_feature_records(
            spark,
            data_dir,
            *columns,
            *encoded_columns,
            *PREVIOUS_DELAYS,
            where="dep_del15 IS NOT NULL",
        )
        .fillna(UNKNOWN_BIN, encoded_columns)
        .withColumns(
            {
                binned_name: delay_bin(name)
                for binned_name, name in zip(BINNED_DELAYS, PREVIOUS_DELAYS)
            }
        )
        .drop(*PREVIOUS_DELAYS)
    )


def with_class_weights(records: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add a ``weight`` column that balances the training classes. Also return the training class counts."""
    records = stage(records)
    class_counts = count_classes(records.filter("subset = 'train'"))
    return records.withColumn("weight", class_weight(class_counts)), class_counts


def feature_column_profile(
    spark: SparkSession, data_dir: str, *, max_categories: int = 20
) -> DataFrame:
    """Profile every column: type, nulls, distinct values, and whether to treat it as categorical."""
    return profile_columns(
        read_table(spark, data_dir, "flight_features"), max_categories
    )


def binned_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare labelled records for the tree models, with missing values set to -1 and delays binned."""
    return read_binned_records(spark, data_dir, ["year", "dep_del15"])


def weighted_training_table(
    spark: SparkSession, data_dir: str, *, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Prepare completed flights for the stacked models, split by year, with class weights and delay flags."""
    records = read_feature_records(
        spark, data_dir, "utc2h", LABEL_EXPR, *TRAILING_DELAYS, where=COMPLETED_FILTER
    )
    flags = [
        exceeds(name).alias(flag) for name, flag in zip(TRAILING_DELAYS, DELAY_FLAGS)
    ]
    split_records = split_by_year(records, "utc2h", last_training_year).select(
        "record_id", "subset", "label", *flags
    )
    weighted_records, _ = with_class_weights(split_records)
    return weighted_records.select(
        "record_id", "subset", "label", "weight", *DELAY_FLAGS
    )


def indexed_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    last_year: int = LAST_TRAINING_YEAR + 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Fill missing values in records with non-null timing, and index string columns by descending frequency.

    Saves ``indexed_features`` with all columns, and returns only the main columns.
    """
    records = fill_missing(
        read_table(spark, data_dir, "flight_features").filter(
            f"year <= {last_year} AND {TIMING_NOT_NULL_FILTER}"
        )
    )
    string_columns = columns_of_kind(records, "string")
    category_index = fit_category_index(
        records.select("record_id", *string_columns).distinct(), string_columns
    )
    indexed_features = Outputs(spark, output_dir).save(
        "indexed_features", category_index.with_indexes(records.distinct())
    )
    index_columns = [f"{name}_index" for name in string_columns]
    return indexed_features.select(
        "record_id",
        *string_columns,
        "dep_del15",
        "prev_dep_delay_fair_1",
        *index_columns,
    )


def category_one_hot(
    spark: SparkSession, data_dir: str, *, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """One-hot encode carrier, origin and destination, with the sparse vector's indices in ``positions``.

    The category index is fitted on the training years, so unseen values have no position.
    """
    records = fill_missing(
        read_feature_records(spark, data_dir, "year", *CATEGORY_COLUMNS)
    )
    category_index = fit_category_index(
        records.filter(col("year") <= last_training_year), CATEGORY_COLUMNS
    )
    return category_index.with_positions(records).selectExpr(
        "record_id", f"{category_index.width} AS width", "positions"
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the continuous features by univariate ROC AUC for predicting delayed departures."""
    records = read_feature_records(
        spark, data_dir, LABEL_EXPR, *CONTINUOUS_FEATURES, where="dep_del15 IN (0, 1)"
    )
    scores = records.unpivot("label", CONTINUOUS_FEATURES, "feature", "score").filter(
        "score IS NOT NULL"
    )
    features = create_local_df(
        spark, [(name,) for name in CONTINUOUS_FEATURES], "feature string"
    )
    feature_aucs = features.join(
        roc_auc(scores, ["feature"]), "feature", "left"
    ).fillna(0, ["positives", "negatives"])
    ranked = top_n(
        feature_aucs,
        [comparable("auc").desc_nulls_last(), "feature"],
        len(CONTINUOUS_FEATURES),
    )
    return ranked.select(*feature_aucs.columns, "rank")


def delay_flag_scorecard(
    spark: SparkSession, data_dir: str, *, threshold: float = DELAY_THRESHOLD
) -> DataFrame:
    """Evaluate a baseline that predicts a delay when a trailing delay exceeds ``threshold``, per feature and year."""
    evaluation_filter = f"{COMPLETED_FILTER} AND dep_del15 IN (0, 1)"
    predictions = (
        read_feature_records(
            spark,
            data_dir,
            "year",
            LABEL_EXPR,
            *TRAILING_DELAYS,
            where=evaluation_filter,
        )
        .unpivot(["year", "label"], TRAILING_DELAYS, "feature", "delay")
        .withColumn("prediction", exceeds("delay", threshold))
    )
    return (
        with_binary_metrics(compute_confusion_counts(predictions, ["feature", "year"]))
        .withColumnsRenamed({"f1_positive": "f1_delayed", "f1_negative": "f1_punctual"})
        .drop("positives", "negatives")
    )
