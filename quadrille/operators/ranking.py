"""Top-N queries, global row indexes and positional splits that avoid single-partition sorts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from quadrille.runtime import checkpoint

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
PARTITION_ROW_MASK = (1 << 33) - 1
SEARCH_BITS = 12


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a leading 1-based ``rank`` column.

    Each partition keeps only its local top ``n``, and the ranking window processes only ``n`` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_and_bottom_n(
    df: DataFrame,
    value: Column,
    tiebreakers: Sequence[str],
    n: int,
    side_labels: tuple[str, str] = ("top", "bottom"),
) -> DataFrame:
    """Return the top and bottom ``n`` rows by ``value``, with leading ``side`` and ``rank`` columns."""
    top_df, bottom_df = (
        top_n(df, [sort_expr, *tiebreakers], n).select(lit(label).alias("side"), "*")
        for label, sort_expr in zip(side_labels, (value.desc(), value.asc()))
    )
    return top_df.unionByName(bottom_df)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def range_partition_sorted(
    df: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Sort into balanced range partitions, adding 0-based ``slice`` (partition ID) and ``row_in_slice``.

    The range boundaries are sampled, so the result is checkpointed to keep them stable. If
    ``n_partitions`` is omitted, Spark chooses the partition count.
    """
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order_by)
        .withColumn("slice", spark_partition_id())
        .withColumn(
            "row_in_slice", monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK)
        )
    )


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global index ordered by ``order_by``, and return the result with its row count.

    Only the partition sizes are collected. A row's index is its position within its partition plus
    the total size of the preceding partitions.
    """
    partitioned_df = range_partition_sorted(df, order_by)
    sizes = dict(partitioned_df.groupBy("slice").count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition_id, 0)
            for partition_id in range(max(sizes, default=0) + 1)
        ),
    ]
    global_index = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice] + row_in_slice"
    )
    return (
        partitioned_df.withColumn(index_col, global_index).drop(
            "slice", "row_in_slice"
        ),
        offsets[-1],
    )


def first_fraction_condition(df: DataFrame, key: str, share: Fraction) -> Column:
    """Build a filter for the first ``floor(share * n)`` of ``n`` rows, ordered by a unique integer key.

    The exact boundary is found without sorting: each pass counts the rows in a few thousand key
    ranges and narrows the search to the range that contains the boundary.
    """
    count, low, high = df.agg(F.count(key), F.min(key), F.max(key)).first()
    target_rank = math.floor(count * share)
    if target_rank == 0:
        return lit(False)
    while high - low + 1 > count and target_rank < count:
        shift = max((high - low).bit_length() - SEARCH_BITS, 0)
        ranges_df = (
            df.filter(col(key).between(low, high))
            .groupBy(shiftright(col(key).cast("long"), shift))
            .agg(F.count(key), F.min(key), F.max(key))
        )
        for _, count, low, high in sorted(ranges_df.collect()):
            if target_rank <= count:
                break
            target_rank -= count
    return col(key) <= (high if target_rank == count else low + target_rank - 1)


def sample_condition(key: Column | str, fraction: float, seed: int = 0) -> Column:
    """Build a deterministic, hash-based filter that samples each key with probability ``fraction``."""
    n_buckets = 1 << 30
    return pmod(xxhash64(key, lit(seed)), lit(n_buckets)) < fraction * n_buckets
