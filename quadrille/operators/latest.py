"""As-of join that returns the latest N values per key, with unbounded lookback.

An unbounded lookback rules out overlapping time buckets, and a window partitioned by key would send
a hot key to a single task. Instead, probes and events are sorted together into balanced range
partitions, whose boundaries may fall within a key or even a timestamp. Each partition only needs
the last N values from the preceding partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from quadrille.operators.joins import union_all
from quadrille.operators.ranking import range_partition_sorted, top_n_per_group
from quadrille.runtime import create_local_df


def with_latest_values(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    sequence_col: str,
    value_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Add ``NAME_1`` to ``NAME_n`` to each probe: each value column's latest values as of ``at``.

    Both inputs have the columns ``key``, ``at`` and ``sequence_col``. Among events with the same
    timestamp, a larger ``sequence_col`` is more recent. Events also have the ``value_cols``, in
    which nulls are ignored. A null key or timestamp never matches.
    """
    timeline_df = union_all(
        [
            events_df.dropna(subset=[key, "at"]).selectExpr("*", "false AS asked"),
            probes_df.selectExpr("*", "true AS asked"),
        ]
    )
    partitioned_df = range_partition_sorted(
        timeline_df, [key, "at", "asked", sequence_col]
    )
    carryover_dfs = [
        _carry_forward_values(partitioned_df, key, name, n) for name in value_cols
    ]
    window_sql = f"PARTITION BY slice, {key} ORDER BY row_in_slice"
    lag_exprs = [
        f"lag({name}, {offset}) IGNORE NULLS OVER ({window_sql}) AS {name}_{offset}"
        for name in value_cols
        for offset in range(1, n + 1)
    ]
    return (
        union_all([partitioned_df, *carryover_dfs])
        .selectExpr(*probes_df.columns, *lag_exprs, "asked")
        .filter("asked")
        .drop("asked")
    )


def _carry_forward_values(
    partitioned_df: DataFrame, key: str, value_col: str, n: int
) -> DataFrame:
    """Build rows that seed each partition with the last ``n`` non-null values preceding it.

    At most ``n`` rows per partition are collected to the driver.
    """
    non_null_df = partitioned_df.filter(col(value_col).isNotNull()).select(
        "slice", "row_in_slice", key, value_col
    )
    partition_tails = defaultdict(list)
    for row in sorted(
        top_n_per_group(non_null_df, ["slice"], [desc("row_in_slice")], n).collect()
    ):
        partition_tails[row["slice"]].append((row[key], row[value_col]))
    carryover_rows, latest_values = [], []
    for partition_id in range(partitioned_df.rdd.getNumPartitions()):
        carryover_rows += [
            (partition_id, row_index, *value)
            for row_index, value in enumerate(latest_values, start=-n)
        ]
        latest_values = [*latest_values, *partition_tails[partition_id]][-n:]
    return create_local_df(
        partitioned_df.sparkSession, carryover_rows, non_null_df.schema.toDDL()
    )
