"""Find runs of consecutive rows that meet a condition (gaps and islands).

To avoid sending a hot key to a single task, rows are sorted into balanced range partitions and
merged into runs within each partition. Only a partition's first and last run can cross a partition
boundary, so a second pass merges at most two partial runs per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from quadrille.operators.ranking import range_partition_sorted
from quadrille.runtime import checkpoint, checkpoint_with_metrics, compute_task_count

MOST_ROWS_PER_SLICE = 250_000


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    value_col: str,
) -> DataFrame:
    """Return one row per maximal run of a key's rows that meet ``condition``, treating null as false.

    ``order_by`` must be unique within a key. The result has the run's ``first`` row as a struct, its
    ``length``, the ``later_sum`` of ``value_col`` over the rows after the first, and whether it was
    ``ended`` by a non-matching row with the same key.
    """
    is_match = coalesce(condition, lit(False))
    partition_window = Window.partitionBy("slice").orderBy("place")
    single_row_runs_df = (
        _range_partition_bounded(df, [*keys, *order_by])
        .select(
            "slice",
            struct("slice", "row_in_slice").alias("place"),
            struct(*keys).alias("key"),
            struct(*df.columns).alias("first"),
            is_match.cast("long").alias("length"),
            when(is_match, col(value_col)).otherwise(0).alias("whole_sum"),
            lit(0).alias("later_sum"),
            (~is_match).alias("ended"),
        )
        .withColumn(
            "at_edge",
            lag("slice").over(partition_window).isNull()
            | lead("slice").over(partition_window).isNull(),
        )
    )
    partial_runs_df = checkpoint(
        _merge_partial_runs(single_row_runs_df, ["slice", "key"]).filter(
            "at_edge OR length > 0"
        )
    )
    boundary_runs_df = _merge_partial_runs(partial_runs_df.filter("at_edge"), ["key"])
    runs_df = (
        partial_runs_df.filter("NOT at_edge")
        .drop("slice")
        .unionByName(boundary_runs_df)
    )
    return runs_df.filter("length > 0").select("first", "length", "later_sum", "ended")


def _range_partition_bounded(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Ordered slices, placed so that a window per slice gives no task much more than ``MOST_ROWS_PER_SLICE`` rows.

    Spark would size the slices by their compressed bytes, and hash several of them to one task.
    """
    df, (n_rows,) = checkpoint_with_metrics(df, "count(*)")
    if n_rows <= MOST_ROWS_PER_SLICE:
        return range_partition_sorted(df, order_by)
    n_partitions = compute_task_count(
        df.sparkSession, n_rows, MOST_ROWS_PER_SLICE / 4, MOST_ROWS_PER_SLICE
    )
    return range_partition_sorted(df, order_by, n_partitions).repartitionById(
        n_partitions, "slice"
    )


def _merge_partial_runs(
    partial_runs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive partial runs, starting a new run after each one marked ``ended``."""
    window = Window.partitionBy(*group_cols).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partial_runs_df.withColumns(
            {
                "opens": lag("ended", 1, True).over(window),
                "run": count_if("ended").over(preceding_window),
            }
        )
        .groupBy(*group_cols, "run")
        .agg(
            F.min("place").alias("place"),
            min_by("first", "place").alias("first"),
            F.sum("length").alias("length"),
            F.sum("whole_sum").alias("whole_sum"),
            F.sum(expr("IF(opens, later_sum, whole_sum)")).alias("later_sum"),
            F.max("ended").alias("ended"),
            F.max("at_edge").alias("at_edge"),
        )
        .drop("run")
    )
