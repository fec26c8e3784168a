"""Training data preparation: deduplication, imputation, time splits, class weights and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from quadrille.functions.times import is_before_year
from quadrille.operators.ranking import with_global_index
from quadrille.runtime import broadcast_if_small


def deduplicate_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select ``key`` and ``columns`` once per key, assuming rows that share a key are exact duplicates.

    This assumption allows a plain hash aggregation over just these columns, which collapses any
    number of duplicates before the shuffle.
    """
    return df.selectExpr(*dict.fromkeys([key, *columns])).distinct()


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and ``'0'`` in string columns."""
    return df.fillna(0).fillna("0")


def is_in_year_range(
    df: DataFrame, column: str, first: int | None = None, last: int | None = None
) -> Column:
    """Check whether a year, date or timestamp column is in an inclusive year range; false for nulls."""
    data_type = dict(df.dtypes)[column]
    condition = col(column).isNotNull()
    if first is not None:
        condition &= ~is_before_year(column, data_type, first)
    if last is not None:
        condition &= is_before_year(column, data_type, last + 1)
    return condition


def split_by_year(df: DataFrame, column: str, last_training_year: int) -> DataFrame:
    """Add ``subset``: ``train`` through ``last_training_year`` and ``test`` for the following year.

    All other rows are dropped.
    """
    subset = when(
        is_in_year_range(df, column, last=last_training_year), "train"
    ).otherwise("test")
    return df.filter(
        is_in_year_range(df, column, last=last_training_year + 1)
    ).withColumn("subset", subset)


def count_classes(df: DataFrame) -> dict[int, int]:
    """Count the rows for ``label`` 0 and 1, omitting empty classes."""
    counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    return {label: count for label, count in enumerate(counts) if count}


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give each of two classes half of the total weight."""
    return {
        label: sum(class_counts.values()) / (2 * count)
        for label, count in class_counts.items()
    }


def class_weight(class_counts: Mapping[int, int]) -> Column:
    """Map ``label`` to its weight from :func:`compute_balanced_weights`, or null for an unseen class."""
    weight_expr = lit(None).cast("double")
    for label, weight in compute_balanced_weights(class_counts).items():
        weight_expr = when(col("label") == label, weight).otherwise(weight_expr)
    return weight_expr


class CategoryIndex(NamedTuple):
    """The vocabulary of a set of string columns, ordered by descending frequency within each column.

    ``values`` holds ``(column, value, position)``, where ``column`` is an index into ``columns``
    and the positions run from 0 to ``width - 1`` across all columns. Unlike the labels of MLlib's
    ``StringIndexer``, the vocabulary stays in a DataFrame, so column cardinality is not limited.
    """

    columns: Sequence[str]
    values: DataFrame
    width: int

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add ``positions``, each row's vocabulary positions in ascending order, skipping unseen values."""
        joined_df = self._joined(df, self.values, "position")
        position_cols = [f"{name}_position" for name in self.columns]
        return joined_df.withColumn(
            "positions", array_compact(array(*position_cols))
        ).select(*df.columns, "positions")

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add ``NAME_index`` per column: the value's 0-based rank in that column, or null if unseen."""
        offsets_df = self.values.groupBy("column").agg(F.min("position").alias("start"))
        indexed_df = self.values.join(offsets_df, "column").withColumn(
            "index", expr("position - start")
        )
        index_cols = [f"{name}_index" for name in self.columns]
        return self._joined(df, indexed_df, "index").selectExpr(
            *df.columns, *index_cols
        )

    def _joined(
        self, df: DataFrame, vocabulary_df: DataFrame, code_col: str
    ) -> DataFrame:
        for column_index, name in enumerate(self.columns):
            lookup_df = vocabulary_df.filter(f"column = {column_index}").selectExpr(
                f"value AS {name}", f"int({code_col}) {name}_{code_col}"
            )
            df = df.join(broadcast_if_small(lookup_df, self.width), name, "left")
        return df


def fit_category_index(df: DataFrame, columns: Sequence[str]) -> CategoryIndex:
    """Index the values of ``columns`` by descending frequency, breaking ties by value."""
    counts_df = (
        df.select(posexplode(array(*columns)).alias("column", "value"))
        .groupBy("column", "value")
        .count()
    )
    return CategoryIndex(
        columns,
        *with_global_index(counts_df, ["column", desc("count"), "value"], "position"),
    )
