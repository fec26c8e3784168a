"""Count the shared words for every pair of overlapping stripes.

On a small corpus stripes are sparse, and a self-join on word produces only the required pairs. As
the corpus grows the stripes become dense, and that join would emit every pair once per shared word:
up to 50 billion rows for 10,000 terms and 1,000 basis words. The workload is therefore measured
first, and dense stripes use tiled matrix multiplication, which shuffles only the required pairs.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    xxhash64,
)

from quadrille.functions.similarity import COMPARED_DIGITS, comparable, set_scores
from quadrille.operators.joins import ROWS_PER_SLOT, salted_join, add_column_suffix
from quadrille.operators.ranking import top_n_per_group
from quadrille.operators.tiles import ROWS_PER_BLOCK, Chooser, Tiling, smallest_per_row
from quadrille.runtime import checkpoint, register_module_by_value, compute_task_count

register_module_by_value(__name__)

# Approximate cost model: the number of products that cost as much as shuffling and counting one
# pair, and the number of shuffled pairs that cost as much as setting up the tiles.
PRODUCTS_PER_SHUFFLED_PAIR = 64
SHUFFLED_PAIRS_PER_TILING = 1_000_000
# LSH misses a pair with cosine CLEAR_MARGIN * threshold with probability at most MISSED_SHARE.
CLEAR_MARGIN, MISSED_SHARE = 1.4, 0.02


class Workload(NamedTuple):
    """Size statistics for a pairwise comparison. A word's posting list is the stripes containing it."""

    n_stripes: int
    n_postings: int
    longest_list: int
    emitted_pairs: int

    @property
    def is_dense(self) -> bool:
        """Whether tiled matrix multiplication is cheaper than a self-join on word."""
        return (
            self.emitted_pairs
            > self.n_stripes**2 / PRODUCTS_PER_SHUFFLED_PAIR + SHUFFLED_PAIRS_PER_TILING
        )


def measure_workload(stripes_df: DataFrame) -> Workload:
    """Compute workload statistics for ``(term, stripe)`` rows in one pass, without generating pairs."""
    posting_stats_df = (
        stripes_df.select(posexplode("stripe").alias("position", "word"))
        .groupBy("word")
        .agg(
            count("*").alias("length"), expr("count_if(position = 0) AS stripes_begun")
        )
    )
    totals_df = posting_stats_df.selectExpr(
        "sum(stripes_begun)",
        "sum(length)",
        "max(length)",
        "sum(length * (length - 1) DIV 2)",
    )
    return Workload(*(total or 0 for total in totals_df.first()))


def compute_stripe_overlaps(stripes_df: DataFrame) -> DataFrame:
    """Return one row per overlapping pair ``term_a < term_b``, with its ``shared`` word count.

    The input is read more than once, so it should be saved or checkpointed. Every input column
    except ``stripe`` appears twice in the output, with the suffixes ``_a`` and ``_b``.
    """
    workload = measure_workload(stripes_df)
    if workload.is_dense:
        return _count_overlaps_by_tiles(stripes_df, workload, _select_upper_triangle)
    return _count_overlaps_by_index(stripes_df, workload, "term_a < term_b")


def find_nearest_stripes(stripes_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` nearest neighbors of each ``term_a`` by cosine similarity.

    Works like :func:`compute_stripe_overlaps`, and also returns ``rank`` and the four similarity
    scores. Ties are broken by ascending ``term_b``.
    """
    sized_df = stripes_df.withColumn("size", size("stripe").cast("long"))
    workload = measure_workload(stripes_df)
    if workload.is_dense:
        pairs_df = _count_overlaps_by_tiles(
            sized_df, workload, partial(_select_top_neighbors, n)
        )
    else:
        pairs_df = _count_overlaps_by_index(sized_df, workload, "term_a <> term_b")
    return top_n_per_group(
        pairs_df.withColumns(set_scores()),
        ["term_a"],
        [comparable("cosine").desc(), "term_b"],
        n,
    )


def _count_overlaps_by_index(
    stripes_df: DataFrame, workload: Workload, pair_filter: str
) -> DataFrame:
    """Count shared words with a self-join of the inverted index, salting long posting lists."""
    postings_df = stripes_df.withColumn("word", explode("stripe")).drop("stripe")
    left_df, right_df = (
        add_column_suffix(postings_df, suffix, keep=["word"]) for suffix in ("_a", "_b")
    )
    n_partitions = compute_task_count(
        stripes_df.sparkSession, workload.emitted_pairs, 1e5, 5e6
    )
    if workload.longest_list > ROWS_PER_SLOT:
        matches_df = salted_join(left_df, right_df, "word", "term_b", n_partitions)
    else:
        matches_df = left_df.repartition(n_partitions, "word").join(
            right_df.repartition(n_partitions, "word"), "word"
        )
    pairs_df = matches_df.filter(pair_filter).drop("word")
    return pairs_df.groupBy(pairs_df.columns).agg(count("*").alias("shared"))


def _count_overlaps_by_tiles(
    stripes_df: DataFrame, workload: Workload, select_pairs: Chooser
) -> DataFrame:
    """Count shared words as dot products of binary vectors indexed by 64-bit word hashes."""
    vectors_df = stripes_df.withColumn(
        "indices", expr("transform(stripe, word -> xxhash64(word))")
    ).drop("stripe")
    n_blocks = math.ceil(workload.n_stripes / ROWS_PER_BLOCK)
    queries_df = add_column_suffix(vectors_df, "_a", ["indices"]).withColumn(
        "block", expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    blocks_df = add_column_suffix(vectors_df, "_b", ["indices"]).withColumn(
        "block", expr(f"pmod(xxhash64(term_b), {n_blocks})")
    )
    return Tiling(workload.n_stripes, n_blocks, "term_a", "term_b").match(
        queries_df, blocks_df, select_pairs, "shared"
    )


def _select_upper_triangle(
    shared: np.ndarray, asking: pa.Table, block: pa.Table
) -> tuple[np.ndarray, ...]:
    start_indices = np.searchsorted(
        np.asarray(block["term_b"]), np.asarray(asking["term_a"]), "right"
    )
    mask = (shared > 0) & (np.arange(len(block)) >= start_indices[:, None])
    return *mask.nonzero(), shared[mask]


def _select_top_neighbors(
    n: int, shared: np.ndarray, asking: pa.Table, block: pa.Table
) -> tuple[np.ndarray, ...]:
    self_indices = np.asarray(
        pc.index_in(asking["term_a"], block["term_b"]).fill_null(-1)
    )
    shared[self_indices >= 0, self_indices[self_indices >= 0]] = 0
    cosines = shared / np.sqrt(np.outer(asking["size_a"], block["size_b"]))
    _, neighbors = smallest_per_row(
        -np.rint(cosines * 10**COMPARED_DIGITS).astype(np.int64), n
    )
    counts = np.take_along_axis(shared, neighbors, axis=1)
    return counts.nonzero()[0], neighbors[counts > 0], counts[counts > 0]


def find_lsh_candidates(
    stripes_df: DataFrame, threshold: float, seed: int = 0
) -> DataFrame:
    """Return the pairs ``term_a < term_b`` whose MinHash signatures match in at least one LSH band.

    A cosine of c implies a Jaccard similarity of at least c squared, which determines the band count.
    """
    jaccard = min(CLEAR_MARGIN * threshold, 0.9) ** 2
    n_hashes = max(1, round(math.log(0.1) / math.log(jaccard)))
    n_bands = math.ceil(math.log(MISSED_SHARE) / math.log(1 - jaccard**n_hashes))
    minhash_exprs = [
        f"array_min(transform(stripe, word -> xxhash64(word, {seed}, number, {n})))"
        for n in range(n_hashes)
    ]
    bands_df = checkpoint(
        stripes_df.withColumn(
            "number", expr(f"explode(sequence(1, {n_bands}))")
        ).selectExpr("term", f"xxhash64({', '.join(minhash_exprs)}) AS band")
    )
    matches_df = salted_join(
        add_column_suffix(bands_df, "_a", ["band"]),
        add_column_suffix(bands_df, "_b", ["band"]),
        "band",
        "term_b",
    )
    return matches_df.filter("term_a < term_b").select("term_a", "term_b").distinct()


def estimate_cosine_similarities(
    stripes_df: DataFrame, threshold: float, sketch_size: int, seed: int = 0
) -> DataFrame:
    """Return ``(term_a, term_b, estimated_cosine)`` for pairs estimated at or above ``threshold``.

    Each stripe is reduced to a bottom-k sketch: its ``sketch_size`` smallest word hashes. In a pair,
    the sketch with the smaller maximum hash is a uniform sample of its stripe for which membership
    in the other stripe is known, so the shared word count is extrapolated from it. This bounds the
    work per term regardless of stripe length; short stripes are kept in full. Only pairs from
    :func:`find_lsh_candidates` are scored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    word_hashes = transform("stripe", lambda word: xxhash64(word, lit(seed)))
    sketches_df = checkpoint(
        stripes_df.select(
            "term",
            size("stripe").cast("long").alias("size"),
            F.slice(sort_array(word_hashes), 1, sketch_size).alias("stripe"),
        ).withColumn(
            "last_hash",
            expr(f"IF(size > {sketch_size}, array_max(stripe), {2**63 - 1})"),
        )
    )
    return (
        find_lsh_candidates(stripes_df, threshold, seed)
        .join(add_column_suffix(sketches_df, "_a"), "term_a")
        .join(add_column_suffix(sketches_df, "_b"), "term_b")
        .filter(f"least(size_a, size_b) >= {threshold**2} * greatest(size_a, size_b)")
        .withColumn("shared", size(array_intersect("stripe_a", "stripe_b")))
        .withColumn(
            "sampled_size", expr("IF(last_hash_a <= last_hash_b, size_a, size_b)")
        )
        .withColumn(
            "common", expr(f"shared * greatest(sampled_size / {sketch_size}, 1)")
        )
        .selectExpr(
            "term_a",
            "term_b",
            "least(common, size_a, size_b) / sqrt(size_a * size_b) AS estimated_cosine",
        )
        .filter(col("estimated_cosine") >= threshold)
    )
