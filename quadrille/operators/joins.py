"""Union and join helpers, including joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

from quadrille.runtime import MAX_BROADCAST_ROWS, broadcast_if_small

ROWS_PER_SLOT = 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``keep``, to disambiguate a self-join."""
    return df.toDF(*[name if name in keep else name + suffix for name in df.columns])


def rebalance_for_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a possibly skewed DataFrame.

    Adaptive query execution (AQE) can neither measure nor split such a join while it shares a stage
    with the aggregation. With an extra shuffle in between, AQE broadcasts the aggregate if it turns
    out to be small, and otherwise splits the other side's hot keys.
    """
    return agg_df.hint("rebalance")


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    frequency_col: str,
    n_keys: int,
    row_width: int = 1,
) -> DataFrame:
    """Left join to a lookup table of ``n_keys`` unique keys, using key frequencies to avoid skew.

    A small table is broadcast whole; ``row_width`` is its row size as a multiple of a narrow row.
    For a large table, only keys with more than ``1 / broadcast_limit`` of the total frequency are
    broadcast, and there are at most ``broadcast_limit`` of them. The remaining rows to shuffle are
    few and contain no hot keys.
    """
    broadcast_limit = max(MAX_BROADCAST_ROWS // row_width, 1)
    if n_keys <= broadcast_limit:
        return df.join(broadcast(table.drop(frequency_col)), key, "left")
    is_hot_key = (
        col(frequency_col)
        > table.agg(F.sum(frequency_col)).first()[0] / broadcast_limit
    )
    hot_joined_df = df.join(broadcast(table.filter(is_hot_key)), key, "left")
    is_resolved = col(frequency_col).isNotNull() | col(key).isNull()
    cold_joined_df = (
        hot_joined_df.filter(~is_resolved)
        .select(df.columns)
        .join(table.filter(~is_hot_key).hint("merge"), key, "left")
    )
    return (
        hot_joined_df.filter(is_resolved)
        .unionByName(cold_joined_df)
        .drop(frequency_col)
    )


def salted_join(
    replicated_df: DataFrame,
    salted_df: DataFrame,
    key: str,
    salt_by: str,
    n_partitions: int | None = None,
    rows_per_slot: int = ROWS_PER_SLOT,
    n_divided: int | None = None,
) -> DataFrame:
    """Inner join with salting, choosing each key's salt count from its row count in ``salted_df``.

    Rows of ``salted_df`` are salted by the hash of ``salt_by``, and rows of ``replicated_df`` are
    replicated for every salt of their key. AQE cannot do this: it detects skew by input size, and a
    key with a modest number of rows on both sides can still produce most of the output. For the
    same reason, ``n_partitions`` can set the parallelism explicitly.

    ``n_divided``, the row count of ``salted_df``, bounds the number of keys with multiple salts. If
    those keys can be broadcast, each side is shuffled once instead of twice.
    """
    hot_keys_df = rebalance_for_join(
        salted_df.groupBy(key)
        .agg(ceil(count(salt_by) / rows_per_slot).alias("_slots"))
        .filter("_slots > 1")
    )
    if n_divided is not None:
        hot_keys_df = broadcast_if_small(hot_keys_df, n_divided // rows_per_slot)
    replicated_df, salted_df = (
        df.join(hot_keys_df, key, "left").fillna({"_slots": 1})
        for df in (replicated_df, salted_df)
    )
    replicated_df = replicated_df.withColumn(
        "_slot", expr("explode(sequence(0, _slots - 1))")
    )
    salted_df = salted_df.withColumn("_slot", pmod(xxhash64(salt_by), "_slots"))
    if n_partitions:
        replicated_df, salted_df = replicated_df.repartition(
            n_partitions, key, "_slot"
        ), salted_df.repartition(n_partitions, key, "_slot")
    return (
        replicated_df.drop("_slots")
        .join(salted_df.drop("_slots"), [key, "_slot"])
        .drop("_slot")
    )
