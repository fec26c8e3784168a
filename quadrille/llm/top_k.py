"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Spark partitions the candidates into segments and the queries into groups, both of bounded size, and each task
searches one segment for one group. A segment is ordered so that similar vectors are adjacent, then split into
blocks. Each dimension is treated as two terms, its positive and negative parts; the dot product of a query's
weights and a block's term maxima is an upper bound on every score in the block. A query scans blocks in
descending order of these bounds, and stops when they fall below its k-th best score. Pruning effectiveness
depends on how clustered the vectors are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform

from quadrille.runtime import register_module_by_value, stage, compute_task_count

SEGMENT_COMPONENTS = 1 << 21
LEAST_SEGMENT_COMPONENTS = 1 << 18
# Minimum cost of a row, in vector components, regardless of its dimension.
LEAST_WIDTH = 64
QUERIES_AT_ONCE = 2048
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or if any component is null or non-finite.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_size: int = 32
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

    Both inputs are ``(vec_id, vector)`` as returned by :func:`quantize`. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Short and empty vectors are zero-padded.
    Duplicate candidate rows are ranked separately. Queries are deduplicated, and different queries with
    the same id share a ranking. An empty input returns no rows, and extra columns are ignored.
    Raises an error if the vector norms are large enough that a score could overflow 64 bits.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be positive.")
    # Materialized row ids spread even identical rows evenly, and keep partitioning deterministic on task retries.
    salted_columns = (
        "vec_id",
        "vector",
        "xxhash64(monotonically_increasing_id()) AS lot",
    )
    candidates = stage(candidates.selectExpr(*salted_columns))
    queries = stage(
        queries.select("vec_id", "vector").distinct().selectExpr(*salted_columns)
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (queries, candidates)
    )
    dim = max(query_dim, candidate_dim, 1)
    row_cost = max(dim, LEAST_WIDTH)
    n_segments = compute_task_count(
        candidates.sparkSession,
        n_candidates * row_cost,
        LEAST_SEGMENT_COMPONENTS,
        SEGMENT_COMPONENTS,
    )
    n_groups = max(1, math.ceil(n_queries * row_cost / SEGMENT_COMPONENTS))

    def search_segment(query_group: pa.Table, segment: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(query_group) and len(segment):
            index = BlockIndex(
                segment["vec_id"].to_numpy(), _to_matrix(segment, dim), block_size
            )
            for start in range(0, len(query_group), QUERIES_AT_ONCE):
                query_batch = query_group[start : start + QUERIES_AT_ONCE]
                results.append(
                    index.search(
                        query_batch["vec_id"].to_numpy(),
                        _to_matrix(query_batch, dim),
                        k,
                    )
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    segment_top_k = (
        _assign_tiles(queries, "query_group", n_groups, "segment", n_segments)
        .cogroup(
            _assign_tiles(candidates, "segment", n_segments, "query_group", n_groups)
        )
        .applyInArrow(search_segment, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return segment_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class BlockIndex:
    """Block-max index over one segment, storing each block's ids, forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        blocks = _bisect(vectors, np.arange(len(ids)), block_size)
        self._ids = [ids[block] for block in blocks]
        self._vectors = [vectors[block] for block in blocks]
        self._maxima = np.array(
            [np.concatenate([block.max(0), -block.min(0)]) for block in self._vectors]
        )
        self._longest = np.linalg.norm(np.abs(vectors.astype(float)).max(0))
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query ids, candidate ids and scores.

        Each query scans blocks by descending upper bound, in rounds of increasing depth. Within a round,
        a block is scored against all its active queries in a single matrix multiplication.
        """
        dtype = _choose_exact_dtype(
            self._longest * np.linalg.norm(queries, axis=1).max()
        )
        queries = queries.astype(dtype)
        upper_bounds = (
            np.maximum(np.hstack([queries, -queries]), 0) @ self._maxima.astype(dtype).T
        ).astype(np.int64)
        block_order = np.argsort(-upper_bounds, axis=1)
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.full((len(queries), k), NO_ID)
        depth = 0
        while depth < len(self._ids):
            in_round = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                in_round, block_order[:, depth : 8 * depth + 1], True, axis=1
            )
            scan_mask = (in_round & (upper_bounds >= scores[:, -1:])).T
            if not scan_mask.any():
                break
            for block in np.flatnonzero(scan_mask.any(axis=1)):
                query_rows = np.flatnonzero(
                    scan_mask[block] & (upper_bounds[:, block] >= scores[:, -1])
                )
                block_scores = (
                    queries[query_rows] @ self._vectors[block].astype(dtype).T
                ).astype(np.int64)
                self.n_scored += block_scores.size
                meets_threshold = (block_scores >= scores[query_rows, -1:]).any(axis=1)
                if meets_threshold.any():
                    query_rows = query_rows[meets_threshold]
                    block_scores = block_scores[meets_threshold]
                    block_scores[query_ids[query_rows, None] == self._ids[block]] = (
                        NO_SCORE
                    )
                    scores[query_rows], ids[query_rows] = _merge_top_k(
                        scores[query_rows],
                        ids[query_rows],
                        block_scores,
                        self._ids[block],
                    )
            depth = 8 * depth + 1
        return np.stack([np.broadcast_to(query_ids[:, None], ids.shape), ids, scores])[
            :, scores != NO_SCORE
        ]


def _assign_tiles(
    df: DataFrame,
    bucket_column: str,
    n_buckets: int,
    replica_column: str,
    n_replicas: int,
):
    """Assign each row to one bucket, replicate it for every bucket of the other side, and group by tile."""
    tiled = df.selectExpr(
        "vec_id",
        "vector",
        f"pmod(lot, {n_buckets}) AS {bucket_column}",
        f"explode(sequence(0L, {n_replicas - 1})) AS {replica_column}",
    )
    return tiled.groupBy("query_group", "segment")


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _bisect(vectors: np.ndarray, rows: np.ndarray, block_size: int) -> list[np.ndarray]:
    """Recursively bisect the rows along the line between two distant vectors until each part fits in a block."""
    if len(rows) <= block_size:
        return [rows]
    points = vectors[rows].astype(float)
    pivot_a = points[np.argmax(np.square(points - points[0]).sum(1))]
    pivot_b = points[np.argmax(np.square(points - pivot_a).sum(1))]
    rows = rows[np.argsort(points @ (pivot_b - pivot_a))]
    mid = math.ceil(len(rows) / block_size / 2) * block_size
    return _bisect(vectors, rows[:mid], block_size) + _bisect(
        vectors, rows[mid:], block_size
    )


def _choose_exact_dtype(max_score: float) -> type:
    """Choose a dtype that keeps scores exact. Floats multiply fastest, but need all sums to stay below 2^53."""
    if max_score >= 0.999 * 2**63:
        raise ValueError(
            "The vectors are too long for 64-bit scores; quantize them with a smaller scale."
        )
    return np.float64 if max_score < 2**52 else np.int64


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    all_scores = np.hstack([scores, new_scores])
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    order = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, order, axis=1), np.take_along_axis(
        all_ids, order, axis=1
    )


register_module_by_value(__name__)
