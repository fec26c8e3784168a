"""Prepare training data for MLlib estimators, which scan it repeatedly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from quadrille.runtime import compute_task_count

SEED = 12345
MOST_ROWS_PER_TASK = 1_000_000
# Tree estimators cache a value for every feature of a row, including the zeros of a sparse vector.
MOST_CELLS_PER_TASK = 1 << 24
# In addition to the features, a random forest caches each row's bootstrap sample count for every tree.
LEARNER_CELLS_PER_ROW = 64
# Declares both classes, so estimators skip the scan to infer them and accept data with only one class.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@contextmanager
def cached_for_training(
    rows: DataFrame,
    key: str,
    n_rows: int,
    least_per_task: int = 8_000,
    most_per_task: int = MOST_ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Repartition ``rows`` according to data size and cache them for the duration of the ``with`` block.

    Partitioning and sorting by ``key`` ensures that a lost partition is recomputed identically, so
    seeded estimators draw the same samples from it. Wider rows lower the row limit per partition.
    """
    if n_rows == 0:
        raise ValueError("There are no training rows.")
    cells_per_row = LEARNER_CELLS_PER_ROW + sum(
        field.metadata.get("ml_attr", {}).get("num_attrs", 1) for field in rows.schema
    )
    n_partitions = compute_task_count(
        rows.sparkSession,
        n_rows,
        least_per_task,
        min(most_per_task, MOST_CELLS_PER_TASK / cells_per_row),
    )
    cached_df = rows.repartition(n_partitions, key).sortWithinPartitions(key).cache()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def with_binary_label(rows: DataFrame) -> DataFrame:
    """Attach metadata marking ``label`` as having the classes 0 and 1."""
    return rows.withMetadata("label", TWO_CLASSES)


def build_feature_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    """Build an assembler that combines numeric columns into ``features``. Nulls become NaN instead of raising."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol="features", handleInvalid="keep"
    )


def fit_feature_pipeline(
    train: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> PipelineModel:
    """Fit a pipeline that builds ``features`` from non-null numeric and one-hot encoded categorical columns.

    Categories not seen during training are encoded as all zeros.
    """
    if train.isEmpty():
        raise ValueError("There are no training rows.")
    text_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("text", "index", "one_hot")
    )
    # Prefix the values because the encoder names its outputs after the categories and rejects empty names.
    prefixed_cols_sql = ", ".join(
        f"concat_ws('=', '{name}', {name}) AS {text_col}"
        for name, text_col in zip(categorical_cols, text_cols)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefixed_cols_sql} FROM __THIS__"),
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train)
