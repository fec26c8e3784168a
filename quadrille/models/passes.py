"""Fit all models in a sweep using shared passes over the training data.

MLlib fits one model at a time, so a sweep of 30 models scans its input 30 times per iteration.
Here each task uses NumPy to compute the statistics of all unconverged models on its partition, and
only the sums are collected. Tasks stream rows in batches and never load a whole partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)

# Maximum values sent to any one process. Above this, executors first merge the partial sums by index range.
MOST_NUMBERS_RECEIVED = 1 << 24
_SPARSE = "part bigint, positions binary, values binary"


class PartitionedDataset(NamedTuple):
    """A DataFrame that is cheap to rescan, and its partition count."""

    rows: DataFrame
    partitions: int

    @classmethod
    def of(cls, rows: DataFrame) -> PartitionedDataset:
        """Wrap a cached or checkpointed DataFrame and record its partition count."""
        return cls(rows, rows.rdd.getNumPartitions())

    def sum(
        self,
        accumulate: Callable[[np.ndarray, pa.RecordBatch, Any], None],
        parameters: Any,
        shape: Sequence[int],
    ) -> np.ndarray:
        """Aggregate all batches into an array of ``shape`` using ``accumulate(array, batch, parameters)``.

        The parameters are broadcast. The caller must bound the size of both the parameters and the result.
        Each task sends only the nonzero entries of its partial sum.
        """
        broadcast_params = self.rows.sparkSession.sparkContext.broadcast(parameters)
        size = math.prod(shape)
        n_ranges = math.ceil(size * self.partitions / MOST_NUMBERS_RECEIVED)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                accumulate(total.reshape(shape), batch, broadcast_params.value)
            nonzero_positions = np.flatnonzero(total)
            split_points = np.searchsorted(
                nonzero_positions, np.arange(1, n_ranges) * size // n_ranges
            )
            partials = [
                (range_id, positions, total[positions])
                for range_id, positions in enumerate(
                    np.split(nonzero_positions, split_points)
                )
            ]
            yield from _serialize_partials(partials).to_batches()

        partials_df = self.rows.mapInArrow(aggregate_partition, _SPARSE)
        if n_ranges > 1:
            partials_df = partials_df.groupBy("part").applyInArrow(
                _sum_partials, _SPARSE
            )
        try:
            return np.bincount(
                *_entries(partials_df.toArrow()), minlength=size
            ).reshape(shape)
        finally:
            broadcast_params.destroy()


def _serialize_partials(
    partials: Sequence[tuple[int, np.ndarray, np.ndarray]],
) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "part": range_id,
                "positions": positions.astype(np.int32).tobytes(),
                "values": values.tobytes(),
            }
            for range_id, positions, values in partials
        ]
    )


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    positions, values = (
        b"".join(rows[name].to_pylist()) for name in ("positions", "values")
    )
    return np.frombuffer(positions, np.int32), np.frombuffer(values)


def _sum_partials(rows: pa.Table) -> pa.Table:
    positions, values = _entries(rows)
    positions, inverse_indices = np.unique(positions, return_inverse=True)
    return _serialize_partials(
        [(rows["part"][0].as_py(), positions, np.bincount(inverse_indices, values))]
    )
