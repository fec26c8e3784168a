"""Tests that block-max search matches a full scan and scores fewer candidates on clustered vectors."""

import math

import numpy as np
import pytest

from quadrille.llm import top_k as search
from quadrille.llm.top_k import BlockIndex, quantize, top_k
from quadrille.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def make_quantized_vectors_df(spark, rows):
    return quantize(
        with_conflicting_columns(
            create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
        )
    )


def brute_force_top_k(rows, k):
    rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {row for row in rows if row[0] % 10 == 0}:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_search_matches_brute_force_across_many_tiles(spark, scattered, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_COMPONENTS", 64 * 30)
    rng = np.random.default_rng(0)
    rows = [(n - 50, (rng.integers(-2, 3, 6) / 200).tolist()) for n in range(300)]
    rows += [(n, [0.01] * 6) for n in range(300, 400)] + [
        (400, []),
        (410, [0.0] * 6),
        (420, [-1.0] * 9),
        rows[0],
        rows[60],
    ]
    rows += [(430, [1e6 + 0.01] * 6), (431, [1e6 + 0.02] * 6)]
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (521, [math.inf]),
        (522, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_quantized_vectors_df(spark, rows + invalid_rows)
    result_df = top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_size=4)
    assert_same_rows(collect_tuples(result_df), list(brute_force_top_k(rows, 5)))


def test_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-99, 99, (40, 32))[
        rng.integers(40, size=8_000)
    ] + rng.integers(-5, 5, (8_000, 32))
    index = BlockIndex(np.arange(8_000), vectors, 32)
    _, _, scores = index.search(np.full(50, -1), vectors[:50], 5)
    assert (scores.reshape(50, 5) == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert index.n_scored < 0.15 * 50 * 8_000


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_quantized_vectors_df(spark, [(0, [1.0]), (1, [-1.0])])
    empty_df = make_quantized_vectors_df(spark, [])
    assert_same_rows(
        collect_tuples(top_k(vectors_df, vectors_df, 5)),
        [(0, 1, 1, -65536), (1, 1, 0, -65536)],
    )
    assert (
        collect_tuples(top_k(vectors_df, empty_df, 5))
        == collect_tuples(top_k(empty_df, vectors_df, 5))
        == []
    )
