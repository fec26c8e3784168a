"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Spark partitions the candidates into cells of bounded size, such that any two matching documents share a
cell or are already known to be connected. Within a cell, a T-occurrence search
(:mod:`quadrille.llm.divide_skip`) finds the matches. No step introduces false negatives; shingles are
compared by 64-bit hashes.

1. Prefilter: a document cannot match if too many of its shingles occur in no other document. Sampling a
   fixed fraction of the hash range is enough to prune most documents this way.
2. Deduplicate identical shingle sets, and sort each set's shingles by ascending document frequency.
3. Apply prefix filtering: matching sets must share a prefix shingle. For each such shingle, one of the sets
   containing it is chosen as the pivot, and sets with the same pivot form a candidate neighborhood.
4. Search each neighborhood cell by cell. If it spans several cells, the pivot and a few other members are
   replicated to all of them, which connects a large group of near-duplicates in linear time. Only members
   left outside the neighborhood's largest component are then compared against all other members.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from quadrille.llm.arrays import lengths_to_offsets, run_start_mask, to_list_array
from quadrille.llm.components import connected_components
from quadrille.llm.divide_skip import InvertedIndex
from quadrille.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    select_keyed_texts,
    total_text_bytes,
)
from quadrille.llm.postings import create_postings, find_shared_postings
from quadrille.llm.words import WHITESPACE_TABLE, WordBatch
from quadrille.operators.joins import rebalance_for_join
from quadrille.runtime import broadcast_if_small, register_module_by_value, stage

BYTES_PER_WORD = 6
# A set's weight is its shingle count plus SET_WEIGHT, so CELL_WEIGHT bounds both shingles and sets per cell.
CELL_WEIGHT = 500_000
SET_WEIGHT = 1_000
ANCHORS = 4
FIRST_DOCUMENT = "min_by(document, struct(document.doc_id IS NULL, document))"


def find_similarity_components(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two documents match if
    the Jaccard similarity of their sets is at least ``threshold``, using exact rational arithmetic.
    ``component_id`` is the smallest id in the document's connected component.

    Null text and text without words produce an empty set and never match. Text is never truncated.
    Every row is treated as a document, even if its id is duplicated. Rows with a null id match normally, but
    ``component_id`` is null only if the component has no other id. Empty input returns no rows, and extra
    columns are ignored.
    """
    return _group_near_duplicates(docs, shingle_words, threshold).selectExpr(
        "document.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of :func:`find_similarity_components`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, and
    arbitrarily among exact duplicates. Rows without words never match, so they are all kept.
    """
    duplicates = stage(
        _group_near_duplicates(docs, shingle_words, threshold)
        .filter("linkable")
        .groupBy("document", expr("document = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    n_duplicates, n_repeated_leaders = duplicates.selectExpr(
        "count(*)", "count_if(leads)"
    ).first()
    deduplicated = join_document_results(docs, duplicates, n_duplicates, "left_anti")
    if n_repeated_leaders:
        repeated_leaders = join_document_results(
            docs, duplicates.filter("leads"), n_repeated_leaders, "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_leaders.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``document`` key, set ``size``, ``linkable`` flag and group representative (``leader``)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    profiles = stage(_prefilter_documents(docs, shingle_words, exact_threshold))
    candidates = profiles.filter("linkable")
    distinct_docs = stage(
        candidates.groupBy("digest", "size").agg(expr(f"{FIRST_DOCUMENT} AS document"))
    )
    sets = stage(
        _build_ordered_sets(docs, distinct_docs, shingle_words, exact_threshold)
    )
    clustered = sets.select("node", "digest", "document").join(
        _cluster_similar_sets(sets, exact_threshold), "node"
    )
    leaders = rebalance_for_join(
        clustered.groupBy("component").agg(expr(f"{FIRST_DOCUMENT} AS leader"))
    )
    leaders_by_digest = distinct_docs.join(
        clustered.join(leaders, "component").select("digest", "leader"),
        "digest",
        "left",
    )
    return (
        candidates.join(
            rebalance_for_join(
                leaders_by_digest.selectExpr(
                    "digest", "coalesce(leader, document) AS leader"
                )
            ),
            "digest",
        )
        .unionByName(
            profiles.filter("NOT linkable").withColumn("leader", col("document"))
        )
        .drop("digest")
    )


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    # Sample twice the maximum fraction of unshared shingles that a matching document can have.
    sample_fraction = min(1, 2 * (1 - threshold))

    def flag_candidates(units: pa.Table, postings: np.ndarray) -> pa.Table:
        sizes = units["size"].to_numpy()
        n_unshared = units["n_posted"].to_numpy() - np.bincount(
            postings["unit"], minlength=len(units)
        )
        is_candidate = (sizes > 0) & (
            sizes - n_unshared >= _ceil_multiply(sizes, threshold)
        )
        return units.select(["document", "size", "digest"]).append_column(
            "linkable", pa.array(is_candidate)
        )

    return find_shared_postings(
        select_keyed_texts(docs),
        partial(
            _build_shingle_postings, shingle_words=shingle_words, share=sample_fraction
        ),
        flag_candidates,
        f"document {DOCUMENT_KEY_TYPE}, size bigint, digest binary, linkable boolean",
        float(total_text_bytes(docs) * sample_fraction / BYTES_PER_WORD),
    )


def _build_ordered_sets(
    docs: DataFrame, distinct_docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that can still match. ``shingles`` holds only shared shingles, rarest first."""
    n_sets, n_shingles = distinct_docs.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()

    def build_sets(units: pa.Table, postings: np.ndarray) -> pa.Table:
        order = np.lexsort((postings["token"], postings["holders"], postings["unit"]))
        n_shared = np.bincount(postings["unit"], minlength=len(units))
        sets = units.select(["unit", "document", "size", "digest"]).rename_columns(
            {"unit": "node"}
        )
        sets = sets.append_column(
            "shingles", to_list_array(postings["token"][order].view(np.int64), n_shared)
        )
        return sets.filter(
            n_shared >= _ceil_multiply(units["size"].to_numpy(), threshold)
        )

    return find_shared_postings(
        select_keyed_texts(
            join_document_results(docs, distinct_docs, n_sets, "left_semi")
        ).dropDuplicates(["document"]),
        partial(_build_shingle_postings, shingle_words=shingle_words, share=1),
        build_sets,
        f"node bigint, document {DOCUMENT_KEY_TYPE}, size bigint, digest binary, shingles array<bigint>",
        n_shingles,
    )


def _build_shingle_postings(
    batch: pa.RecordBatch, shingle_words: int, share: Fraction
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return set metadata per document, and postings for shingles in the lowest ``share`` of the hash range."""
    words = WordBatch(batch["text"], WHITESPACE_TABLE)
    starts = np.flatnonzero((words.room >= shingle_words) | run_start_mask(words.rows))
    shingles, rows = (
        words.run_hashes(starts, np.minimum(words.room[starts], shingle_words)),
        words.rows[starts],
    )
    for start, stop in pairwise(np.searchsorted(rows, np.arange(len(batch) + 1))):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(rows)
    shingles, rows = shingles[is_distinct], rows[is_distinct]
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    is_sampled = shingles >> 32 < int(share * 2**32)
    units = {
        "document": batch["document"],
        "size": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ],
        "n_posted": np.bincount(rows[is_sampled], minlength=len(batch)),
    }
    return pa.record_batch(units), create_postings(
        shingles[is_sampled], rows[is_sampled]
    )


def _cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, component)`` for every set that matches at least one other set."""
    members = stage(_build_candidate_neighborhoods(sets, threshold))
    neighborhoods = stage(
        members.groupBy("pivot")
        .agg(
            count("*").alias("n_members"),
            expr(f"ceil(sum(weight) / {CELL_WEIGHT}) AS n_cells"),
        )
        .filter("n_members > 1")
    )
    n_neighborhoods, n_members, n_split_members = neighborhoods.selectExpr(
        "count(*)",
        "coalesce(sum(n_members), 0)",
        "sum(n_members) FILTER (WHERE n_cells > 1)",
    ).first()
    members = members.join(broadcast_if_small(neighborhoods, n_neighborhoods), "pivot")
    edges = stage(
        _find_component_edges(
            _assign_initial_cells(members), n_members, sets, threshold
        )
    )
    components = connected_components(edges)
    if n_split_members:
        residual_edges = stage(
            _find_component_edges(
                _assign_residual_cells(members.filter("n_cells > 1"), components),
                n_split_members,
                sets,
                threshold,
            )
        )
        if not residual_edges.isEmpty():
            components = connected_components(
                components.toDF("a", "b").union(residual_edges)
            )
    return components


def _build_candidate_neighborhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(pivot, node, weight)`` rows such that any two matching sets share a pivot.

    Uses positional filtering: two sets can only overlap from their first common shingle onward. This gives
    an upper bound (``reach``) on the size of a matching set first seen at a given prefix position. For the
    smaller set of a matching pair, ``reach`` is at least its own size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = sets.selectExpr(
        "node",
        "size",
        "bigint(size(shingles)) AS n_shared",
        f"posexplode(slice(shingles, 1, size(shingles) - (size * {numerator} - 1) DIV {denominator})) AS (skipped, shingle)",
    ).selectExpr(
        "*",
        f"(n_shared - skipped) * {numerator + denominator} DIV {numerator} - size AS reach",
    )
    pivots = (
        prefixes.filter("reach >= size")
        .groupBy("shingle")
        .agg(
            expr("min_by(node, struct(size - n_shared, node)) AS pivot"),
            F.min("size").alias("smallest"),
        )
    )
    return (
        prefixes.join(rebalance_for_join(pivots), "shingle")
        .filter("reach >= smallest")
        .selectExpr("pivot", "node", f"n_shared + {SET_WEIGHT} AS weight")
        .distinct()
    )


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each neighborhood into cells, replicating the pivot and about ``ANCHORS`` others to every cell."""
    is_anchor_expr = (
        f"node = pivot OR pmod(xxhash64(node, pivot), n_members) < {ANCHORS}"
    )
    chunks_expr = f"IF({is_anchor_expr}, sequence(0, n_cells - 1), array(pmod(xxhash64(node), n_cells)))"
    return members.selectExpr(
        "pivot",
        "node",
        "node AS component",
        f"transform({chunks_expr}, chunk -> named_struct('low', chunk, 'high', chunk, 'chunk', chunk)) AS cells",
    )


def _assign_residual_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each chunk of members outside a neighborhood's largest component with every chunk in that neighborhood."""
    members = stage(
        members.join(components, "node", "left").selectExpr(
            "pivot", "node", "weight", "coalesce(component, node) AS component"
        )
    )
    chunk_layout = (
        members.groupBy("pivot", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            expr("max_by(component, struct(weight, component)) AS largest"),
            expr(f"ceil((sum(weight) - max(weight)) / {CELL_WEIGHT}) AS n_stray"),
            expr(f"ceil(max(weight) / {CELL_WEIGHT}) AS n_settled"),
        )
        .filter("n_stray > 0")
    )
    chunk_expr = "IF(component = largest, n_stray + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_stray))"
    paired_chunks_expr = (
        "sequence(0, n_stray + IF(component = largest, 0, n_settled) - 1)"
    )
    cell_expr = "named_struct('low', least(chunk, other), 'high', greatest(chunk, other), 'chunk', chunk)"
    return (
        members.join(rebalance_for_join(chunk_layout), "pivot")
        .withColumn("chunk", expr(chunk_expr))
        .selectExpr(
            "pivot",
            "node",
            "component",
            f"transform({paired_chunks_expr}, other -> {cell_expr}) AS cells",
        )
    )


def _find_component_edges(
    members: DataFrame, n_members: int, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Search the members' assigned cells and return the edges ``(a, b)`` between components."""
    member_sets = sets.join(
        broadcast_if_small(members.select("node"), n_members), "node", "left_semi"
    )
    return (
        member_sets.join(members, "node")
        .selectExpr("pivot", "inline(cells)", "component", "size", "shingles")
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda cell: _find_cell_edges(cell, threshold), "a bigint, b bigint"
        )
    )


def _find_cell_edges(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Match sets in the cell's low chunk against its high chunk, skipping pairs that are already connected."""
    sets = cell["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    n_shared = sets.value_lengths().to_numpy()
    offsets = lengths_to_offsets(n_shared)
    sizes = cell["size"].to_numpy()
    chunks = cell["chunk"].to_numpy()
    initial_components = cell["component"].to_numpy()
    components = initial_components.copy()
    is_pending = chunks == cell["high"][0].as_py()
    index = InvertedIndex(shingles, n_shared)
    overlap_ratio = threshold / (1 + threshold)
    # Query sets with the fewest unshared shingles first: they tend to match the most, letting later searches be skipped.
    order = np.argsort(sizes - n_shared)
    for query in order[chunks[order] == cell["low"][0].as_py()]:
        is_pending[query] = False
        min_overlap = _ceil_multiply(sizes + sizes[query], overlap_ratio)
        is_candidate = (
            is_pending
            & (components != components[query])
            & (min_overlap <= np.minimum(n_shared, n_shared[query]))
        )
        if is_candidate.any() and len(
            matches := index.search(
                shingles[offsets[query] : offsets[query + 1]], is_candidate, min_overlap
            )
        ):
            merged_components = np.append(components[matches], components[query])
            components[np.isin(components, merged_components)] = merged_components.min()
    edges = np.unique(
        np.column_stack([components, initial_components])[
            components != initial_components
        ],
        axis=0,
    )
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _ceil_multiply(counts: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-counts * share.numerator // share.denominator)


register_module_by_value(__name__)
