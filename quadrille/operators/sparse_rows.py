"""A task's numpy view of array columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)

BANDS_PER_DOUBLING = 4
# A product gathers this many numbers at a time, so that they stay in the processor's cache.
MAX_GATHER_CELLS = 1 << 16


class SparseRows(NamedTuple):
    """The ``indices`` and ``values`` columns, flat. Row ``r`` owns the ``lengths[r]`` entries from ``starts[r]`` on."""

    starts: np.ndarray
    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> SparseRows:
        """Flatten the rows. Without a ``values`` column, every listed index has the value 1."""
        lengths = np.asarray(pc.list_value_length(rows["indices"]), np.intp)
        indices = np.asarray(pc.list_flatten(rows["indices"]), np.intp)
        values = (
            pc.list_flatten(rows["values"])
            if "values" in rows.column_names
            else np.ones(len(indices))
        )
        return cls(
            np.cumsum(lengths) - lengths,
            lengths,
            indices,
            np.asarray(values, np.float64),
        )

    def per_entry(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's figure for all its entries."""
        return np.repeat(per_row, self.lengths)

    def row_numbers(self) -> np.ndarray:
        """The row of every entry."""
        return self.per_entry(np.arange(len(self.lengths)))

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """The rows as a matrix with just the given, ascending indices for columns."""
        matrix = np.zeros((len(self.lengths), len(columns)))
        wanted = np.isin(self.indices, columns)
        matrix[
            self.row_numbers()[wanted], np.searchsorted(columns, self.indices[wanted])
        ] = self.values[wanted]
        return matrix


class BandedRows(NamedTuple):
    """Non-empty sparse rows in bands of similar length: their numbers, and their indices and values padded with 0."""

    n_rows: int
    bands: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, rows: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> BandedRows:
        """Arrange entries, given in any order by their row, index and value."""
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows)
        starts = np.cumsum(lengths) - lengths
        grades = np.ceil(BANDS_PER_DOUBLING * np.log2(lengths))
        bands = []
        if np.array_equal(values, narrow := values.astype(np.float32)):
            values = narrow
        for grade in np.unique(grades):
            members = np.flatnonzero(grades == grade).astype(np.int32)
            steps = np.arange(lengths[members].max())
            filled = steps < lengths[members, None]
            entries = order[(starts[members, None] + steps) * filled]
            bands.append(
                (members, indices[entries].astype(np.int32), values[entries] * filled)
            )
        return cls(len(lengths), bands)

    def times(self, dense: np.ndarray, power: int = 1) -> np.ndarray:
        """The product of the rows, with each value raised to ``power``, and a dense matrix."""
        product = np.empty((self.n_rows, dense.shape[1]))
        for members, indices, values in self.bands:
            step = max(MAX_GATHER_CELLS // (indices.shape[1] * dense.shape[1]), 1)
            for first in range(0, len(members), step):
                own = slice(first, first + step)
                factors = values[own, None].astype(np.float64) ** power
                product[members[own]] = (factors @ dense.take(indices[own], axis=0))[
                    :, 0
                ]
        return product


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A dense matrix as an array column, one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
