"""Exact rolling medians over the bucketed timelines of :mod:`quadrille.operators.trailing`.

Spark recomputes a sliding ``percentile`` for every window frame, which is quadratic in the number
of events per key. Here each task evaluates all frames in a chunk of its timeline at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quadrille.operators.trailing import with_time_buckets, build_timeline
from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)


def compute_rolling_medians(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    windows: Mapping[str, int],
) -> DataFrame:
    """Compute ``n_WINDOW`` and ``median_WINDOW`` over ``(at - duration, at]`` for each distinct probe.

    Duplicate values at the same timestamp are pre-aggregated and shuffled once, with their count.
    """
    group_cols = ["bucket", *keys]
    reach = max(windows.values())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            # Read at least as many rows as are carried over, so the work stays linear for huge frames.
            new_batches = [batch]
            while (
                sum(map(len, new_batches)) < sum(map(len, carryover))
                and (next_batch := next(batches, None)) is not None
            ):
                new_batches.append(next_batch)
            table = pa.Table.from_batches(carryover + new_batches).combine_chunks()
            monotonic_time = _build_monotonic_time(table, group_cols, reach)
            is_probe = np.asarray(table["asked"])
            yield from _compute_probe_medians(
                table, monotonic_time, np.flatnonzero(is_probe), keys, windows
            ).to_batches()
            carryover = table.filter(
                ~is_probe & (monotonic_time > monotonic_time[-1] - reach)
            ).to_batches()

    value_counts_df = (
        build_timeline(probes_df, events_df, keys)
        .groupBy(*keys, "at", "asked", col(value_col).cast("double").alias("value"))
        .agg(count(value_col).alias("times"))
    )
    sorted_df = (
        with_time_buckets(value_counts_df, reach)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "at", "asked")
    )
    output_exprs = [
        expr
        for window_name in windows
        for expr in (f"0L AS n_{window_name}", f"value AS median_{window_name}")
    ]
    return sorted_df.mapInArrow(
        process_partition, sorted_df.selectExpr(*keys, "at", *output_exprs).schema
    )


def _build_monotonic_time(
    table: pa.Table, group_cols: Sequence[str], reach: int
) -> np.ndarray:
    """Build a non-decreasing time axis over all rows.

    Groups are separated by ``reach``, the maximum lookback, so no window frame spans two groups.
    """
    deltas = np.minimum(np.diff(table["at"]), reach)
    for name in group_cols:
        deltas[np.asarray(pc.not_equal(table[name][1:], table[name][:-1]), bool)] = (
            reach
        )
    return np.append(0, deltas.cumsum())


def _compute_probe_medians(
    table: pa.Table,
    monotonic_time: np.ndarray,
    probe_indices: np.ndarray,
    keys: Sequence[str],
    windows: Mapping[str, int],
) -> pa.Table:
    weights = np.asarray(table["times"])
    event_indices = np.flatnonzero(weights)
    values = np.asarray(table["value"])[event_indices]
    weights = weights[event_indices]
    ends = np.searchsorted(event_indices, probe_indices)
    cum_weights = np.append(0, weights.cumsum())
    result = table.select([*keys, "at"]).take(probe_indices)
    for window_name, duration in windows.items():
        starts = np.searchsorted(
            monotonic_time[event_indices],
            monotonic_time[probe_indices] - duration,
            "right",
        )
        counts = cum_weights[ends] - cum_weights[starts]
        medians = np.zeros(len(probe_indices))
        if (non_empty := counts > 0).any():
            median_ranks = np.stack([counts[non_empty] - 1, counts[non_empty]]) // 2
            medians[non_empty] = _range_nth_smallest(
                values, weights, starts[non_empty], ends[non_empty], median_ranks
            ).mean(axis=0)
        result = result.append_column(f"n_{window_name}", pa.array(counts))
        result = result.append_column(
            f"median_{window_name}", pa.array(medians, mask=~non_empty)
        )
    return result


def _range_nth_smallest(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    nth: np.ndarray,
) -> np.ndarray:
    """Return the ``nth`` smallest value (0-based) in each range, with ``weights`` as frequencies.

    As in a wavelet matrix, the values are partitioned by one bit of their rank at a time. Each range
    stays contiguous in both halves, and the search continues in the half that contains its result.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    for bit in reversed(range(len(unique_values).bit_length())):
        low_mask = (ranks >> bit) % 2 == 0
        cum_low_counts, cum_low_weights = np.append(0, low_mask.cumsum()), np.append(
            0, (low_mask * weights).cumsum()
        )
        n_low = cum_low_weights[ends] - cum_low_weights[starts]
        in_low_half = nth < n_low
        nth = np.where(in_low_half, nth, nth - n_low)
        starts, ends = (
            np.where(
                in_low_half,
                cum_low_counts[bound],
                cum_low_counts[-1] + bound - cum_low_counts[bound],
            )
            for bound in (starts, ends)
        )
        ranks, weights = (
            np.append(array[low_mask], array[~low_mask]) for array in (ranks, weights)
        )
    return unique_values[ranks[starts]]
