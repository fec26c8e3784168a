"""Test that the sparse matrix products used for L1 fits match their dense equivalents."""

import pickle

import numpy as np
from quadrille.operators.sparse_rows import BandedRows


def test_banded_products_match_dense_products():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 80)) * (rng.random((300, 80)) < rng.random((300, 1)))
    matrix[:, -1] = 1
    dense, (rows, columns) = rng.normal(size=(80, 36)), np.nonzero(matrix)
    banded = BandedRows.of(rows[::-1], columns[::-1], matrix[rows, columns][::-1])
    assert np.allclose(banded.times(dense), matrix @ dense) and np.allclose(
        banded.times(dense, 2), matrix**2 @ dense
    )
