"""Descriptive statistics: column profiles, grouped reports and histograms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    grouping_id,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quadrille.operators.joins import union_all
from quadrille.runtime import create_local_df


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: non-null and null counts, min, max, mean and sample standard deviation."""
    summary_exprs = [
        f"""named_struct(
            'measure', '{name}', 'n_values', count(`{name}`), 'n_nulls', count(*) - count(`{name}`),
            'min_value', double(min(`{name}`)), 'max_value', double(max(`{name}`)),
            'mean_value', avg(`{name}`), 'std_dev', stddev_samp(`{name}`))"""
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(summary_exprs)}) AS summaries").select(
        inline("summaries")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of every column."""
    return df.selectExpr(
        *[f"count(*) - count(`{name}`) AS `{name}`" for name in df.columns]
    )


def column_kind(data_type: DataType) -> str:
    """Classify a data type as ``string``, ``number``, ``timestamp`` or ``other``."""
    if isinstance(data_type, StringType):
        return "string"
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    return "other"


def columns_of_kind(df: DataFrame, kind: str, without: Sequence[str] = ()) -> list[str]:
    """Return the column names of a given :func:`column_kind` in schema order, excluding ``without``."""
    return [
        field.name
        for field in df.schema
        if column_kind(field.dataType) == kind and field.name not in without
    ]


def profile_columns(df: DataFrame, max_categories: int) -> DataFrame:
    """Return one row per column: kind, null count, exact distinct count and whether it is categorical.

    Columns of the same type are unpivoted and counted by value, so each is scanned once and the
    work is partitioned by value rather than by column.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    value_count_dfs = [
        df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr(
            "column_name",
            f"'{column_kind(data_type)}' AS kind",
            "value IS NULL AS missing",
            "count",
        )
        for data_type, names in columns_by_type.items()
    ]
    # A zero count for every column keeps it in the profile when the table is empty.
    placeholders_df = create_local_df(
        df.sparkSession,
        [(field.name, column_kind(field.dataType), True, 0) for field in df.schema],
        "column_name string, kind string, missing boolean, count bigint",
    )
    return (
        union_all([*value_count_dfs, placeholders_df])
        .groupBy("column_name", "kind")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(missing, count, 0)) AS n_nulls"),
            F.expr("count_if(NOT missing) AS n_distinct"),
        )
        .withColumn(
            "categorical",
            F.expr(
                f"kind = 'string' OR (kind = 'number' AND n_distinct <= {max_categories})"
            ),
        )
    )


def aggregate_grouping_sets(
    df: DataFrame,
    reports: Mapping[str, Sequence[str]],
    counts: Mapping[str, str],
    means: Mapping[str, str],
) -> DataFrame:
    """Compute the same aggregates for several grouping sets in a single scan.

    ``reports`` maps each report to its grouping keys. Keys of other reports are null in its rows,
    and a report without keys always has one row. ``counts`` and ``means`` map output names to SQL
    expressions whose non-null values are counted or averaged. The input is pre-aggregated by all
    keys and the reports are rolled up from that, which avoids replicating input rows per report.
    """
    all_keys = list(dict.fromkeys(key for keys in reports.values() for key in keys))
    pre_agg_df = df.groupBy(all_keys).agg(
        *[
            F.expr(f"count({expr}) AS `n {name}`")
            for name, expr in {**counts, **means}.items()
        ],
        *[F.expr(f"sum({expr}) AS `sum {name}`") for name, expr in means.items()],
    )
    agg_exprs = [F.expr(f"coalesce(sum(`n {name}`), 0) AS `{name}`") for name in counts]
    agg_exprs += [
        F.expr(f"try_divide(sum(`sum {name}`), sum(`n {name}`)) AS `{name}`")
        for name in means
    ]
    report_dfs = [
        pre_agg_df.agg(*agg_exprs).withColumn("report", lit(name))
        for name, keys in reports.items()
        if not keys
    ]
    if grouping_sets := {name: keys for name, keys in reports.items() if keys}:
        # A grouping ID has one bit per key, set when that key is rolled up.
        grouping_ids = [
            int("".join("0" if key in keys else "1" for key in all_keys), 2)
            for keys in grouping_sets.values()
        ]
        report_name = map_from_arrays(lit(grouping_ids), lit(list(grouping_sets)))[
            grouping_id().cast("int")
        ]
        report_dfs.append(
            pre_agg_df.groupingSets(list(grouping_sets.values()), *all_keys).agg(
                *agg_exprs, report_name.alias("report")
            )
        )
    return union_all(report_dfs).select("report", *all_keys, *counts, *means)


def histogram(df: DataFrame, column: str, bins: int, cutoff: int) -> DataFrame:
    """Count the non-negative integers below ``cutoff`` in equal-width bins, including empty bins.

    Returns ``(bin, lower_edge, upper_edge, n_rows, n_above)``, where ``n_above`` counts the values
    above the cutoff. The result is empty if no value is below the cutoff.
    """
    # At most cutoff + 2 rows remain after this aggregation, so an unpartitioned window is safe.
    value_counts_df = df.groupBy(
        least(col(column), lit(cutoff + 1)).cast("long").alias("value")
    ).count()
    global_window = Window.partitionBy()
    in_range_value = when(col("value") < cutoff, col("value"))
    bin_expr = (
        f"IF(high = low, 0, least({bins} * (value - low) DIV (high - low), {bins - 1}))"
    )
    return (
        value_counts_df.withColumns(
            {
                "low": F.min(in_range_value).over(global_window),
                "high": F.max(in_range_value).over(global_window),
                "n_above": F.expr(f"sum(IF(value > {cutoff}, count, 0))").over(
                    global_window
                ),
            }
        )
        .filter(col("value") < cutoff)
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .groupBy("bin", "low", "high", "n_above")
        .agg(F.expr(f"sum(IF(bin = {bin_expr}, count, 0)) AS n_rows"))
        .selectExpr(
            "bin",
            f"low + bin * (high - low) / {bins} AS lower_edge",
            f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
            "n_rows",
            "n_above",
        )
    )
