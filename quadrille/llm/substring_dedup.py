"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compact windows (:mod:`quadrille.llm.compact_windows`) give every passage one MinHash signature per
   band. Consecutive passages with the same signature form a run, and each run emits one posting.
2. An interval join over the runs of all bands finds the passages that match in enough bands. Every segment
   containing one of their signatures is retained. Texts are split into overlapping segments of bounded
   length (identified by the ``stretch`` column), so a long document costs no more than its shared part.
3. Shingle frequencies are counted over these segments. A passage with too many unseen shingles cannot be a
   duplicate. Every other passage selects its rarest shingles as probes, enough that any source must contain one.
4. Each segment's text is verified against the first segments that contain its probes. Even a passage that
   occurs in a third of all documents therefore produces only a few pairs per document.
5. While a passage has words not yet marked for removal, its probes are matched against the other segments
   containing them, rarest first. An exhausted probe counts as unseen from then on, since no remaining source
   contains it. This resolves most passages before their high-frequency shingles have to be joined.

Steps 3 to 5 are equivalent to an all-pairs comparison of these segments. Exact duplicates are therefore always
found, and near duplicates whenever enough bands match, regardless of partial matches in other documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from quadrille.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
    expand_ranges,
    split_batches,
)
from quadrille.llm.compact_windows import compute_signature_runs
from quadrille.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    select_keyed_texts,
    merge_spans,
    unique_column_name,
    total_text_bytes,
)
from quadrille.llm.postings import create_postings, find_shared_postings
from quadrille.llm.words import WHITESPACE_TABLE, WordBatch
from quadrille.operators.joins import rebalance_for_join, union_all
from quadrille.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_or_shuffle,
    register_module_by_value,
    stage,
)
from quadrille.session import short_lived_shuffles

BYTES_PER_WORD = 6
STRETCH_STARTS = 512
LAST_RANK = 2**63 - 1
FIRST_SLOTS = 32
SLOT_GROWTH = 8
HOLDERS_PER_KEY = 32
BITMAP_ROWS = 1 << 18
SELECTION_CELLS = 1 << 20
STRETCHES_PER_SLICE = 512
SPAN = "start bigint, stop bigint"
RANGE = f"{SPAN}, start_byte bigint, stop_byte bigint"
# `known` is true if the shingle first occurs in another segment.
SHINGLE = "shingle bigint, holders bigint, offset int, known boolean"
STRETCH = f"stretch bigint, rank bigint, start bigint, n_words bigint, shingles array<struct<{SHINGLE}>>"
PENDING = f"{STRETCH}, cuts array<struct<{SPAN}>>, probes array<struct<shingle bigint, holders bigint>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for duplicate passage matching and candidate generation.

    A passage has ``min_words`` words. It duplicates a segment of another text if that segment contains as many
    of its shingles as two passages need for a Jaccard similarity of ``similarity``. It is a candidate if
    ``min_bands`` of its ``n_bands`` signatures, each of ``band_hashes`` MinHash values, occur elsewhere.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_bands: int = 8
    band_hashes: int = 2
    min_bands: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words < 1 << 15
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "A passage needs a shingle and fewer than 32,768 words, and a similarity in (0, 1]."
            )
        if not (1 <= self.min_bands <= self.n_bands and self.band_hashes >= 1):
            raise ValueError(
                "A candidate needs between one band and all, and a band needs a hash."
            )

    @property
    def n_shingles(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def n_required(self) -> int:
        """Minimum number of matching shingles for a passage to count as a duplicate."""
        return math.ceil(
            2 * self.similarity / (1 + self.similarity) * self.n_shingles - 1e-9
        )


def find_repeated_spans(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``(document, start, stop, start_byte, stop_byte)`` for maximal spans that duplicate an earlier document.

    Ranges are half-open, in words and in UTF-8 bytes. See :func:`remove_repeated_passages` for the matching rules.
    """
    text_expr = "string(substring(binary(text), int(start_byte + 1), int(stop_byte - start_byte))) AS text"
    with short_lived_shuffles(docs.sparkSession):
        segments = stage(_find_candidate_segments(docs, rule))
        n_segments, n_words = segments.selectExpr(
            "count(*)", "coalesce(sum(stop - start), 0)"
        ).first()
        joined = join_document_results(
            docs.select("doc_id", "text"), segments, n_segments, "inner"
        )
        texts = stage(
            joined.selectExpr("stretch", "doc_id", "start", "start_byte", text_expr)
        )
        matches = _find_repeated_ranges(texts, n_words, rule)
    spans = matches.join(
        _force_shuffle_join(segments.select("stretch", "document")), "stretch"
    )
    return merge_spans(
        spans,
        F.min("start_byte").alias("start_byte"),
        F.max("stop_byte").alias("stop_byte"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageDedupConfig = PassageDedupConfig(),
    *,
    spans_column: str = "removed_spans",
) -> DataFrame:
    """Remove passages from ``(doc_id, text, ...)`` rows that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A removed span has at least
    ``rule.min_words`` words, and begins and ends with a repeated shingle; all other bytes are preserved.
    ``spans_column`` lists the spans as offsets into the original text, replacing any column of that name.

    Null, empty and short texts are unchanged, a full duplicate loses all its words, and texts of any length
    are searched in full. Duplicates within a document, or among rows with the same id, are kept. A null id
    sorts last. Empty input returns no rows, and all other columns pass through.
    """
    temp_column = unique_column_name(docs, f"{spans_column}_found")
    span = struct("start", "stop", "start_byte", "stop_byte")
    doc_spans = stage(
        find_repeated_spans(docs, rule)
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias(temp_column))
    )
    n_spans = doc_spans.select(coalesce(F.sum(size(temp_column)), lit(0))).first()[0]
    spans = doc_spans[temp_column]
    text_bytes = docs["text"].cast("binary")
    retained_parts = zip_with(
        array_prepend(spans["stop_byte"], 0),
        array_append(spans["start_byte"], F.length(text_bytes).cast("bigint")),
        lambda start, stop: substring(
            text_bytes, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string"),
    )
    deduped_text = when(spans.isNull(), docs["text"]).otherwise(
        concat_ws("", retained_parts)
    )
    return (
        join_document_results(docs, doc_spans, n_spans, "left")
        .drop(doc_spans["document"])
        .withColumns({"text": deduped_text, spans_column: coalesce(spans, array())})
        .drop(temp_column)
    )


def _find_candidate_segments(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the location and id (``stretch``) of every segment containing a candidate passage's signature."""
    runs_per_word = rule.n_bands * min(1, 2 * rule.band_hashes / rule.n_shingles)
    shared_segments = stage(
        find_shared_postings(
            select_keyed_texts(docs),
            partial(_build_signature_postings, rule=rule),
            partial(_select_candidates, rule=rule),
            f"place struct<document {DOCUMENT_KEY_TYPE}, {RANGE}>, is_candidate boolean, signatures array<bigint>",
            total_text_bytes(docs) / BYTES_PER_WORD * runs_per_word,
            ranked=True,
        )
    )
    candidates = shared_segments.filter("is_candidate")
    signature = explode("signatures").alias("signature")
    candidate_signatures = _force_shuffle_join(
        rebalance_for_join(candidates.select(signature).distinct())
    )
    matched = (
        shared_segments.filter("NOT is_candidate")
        .select("place", signature)
        .join(candidate_signatures, "signature", "semi")
    )
    locations = candidates.select("place").union(matched.select("place")).distinct()
    return locations.select("place.*", monotonically_increasing_id().alias("stretch"))


def _build_signature_postings(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split texts into segments and emit one posting per run for its starting segment, which fully contains it."""
    words = WordBatch(batch["text"], WHITESPACE_TABLE)
    n_segments = -(-np.maximum(words.counts - rule.min_words + 1, 0) // STRETCH_STARTS)
    rows = lengths_to_segment_ids(n_segments)
    segment_starts = words.bounds[rows] + STRETCH_STARTS * expand_ranges(
        np.zeros_like(n_segments), n_segments
    )
    segment_stops = segment_starts + np.minimum(
        words.room[segment_starts], STRETCH_STARTS + rule.n_shingles + rule.min_words
    )
    documents = batch["document"].take(rows)
    ranks = documents.field("doc_id").fill_null(LAST_RANK).to_numpy()
    shingles = words.grams(rule.shingle_words)
    shingle_starts = words.bounds[:-1]
    shingle_stops = words.bounds[1:] - rule.shingle_words + 1
    seeds = mix64(
        np.arange(rule.n_bands * rule.band_hashes, dtype=np.uint64) + 1
    ).reshape(rule.n_bands, -1)
    bands = [
        compute_signature_runs(
            shingles, shingle_starts, shingle_stops, rule.n_shingles, band_seeds
        )
        for band_seeds in seeds
    ]
    run_starts, run_stops, signatures = map(np.concatenate, zip(*bands))
    order = np.argsort(run_starts, kind="stable")
    run_starts = run_starts[order]
    segment_indices = np.searchsorted(segment_starts, run_starts, "right") - 1
    postings = create_postings(signatures[order], segment_indices)
    postings["rank"] = ranks[segment_indices]
    postings["detail"] = (run_starts - segment_starts[segment_indices]) << 16 | (
        run_stops[order] - run_starts
    )
    return (
        pa.record_batch(
            {"document": documents, **words.locate(segment_starts, segment_stops)}
        ),
        postings,
    )


def _select_candidates(
    units: pa.Table, postings: np.ndarray, rule: PassageDedupConfig
) -> pa.Table:
    """Return the segments with shared runs, flagging as candidates those whose runs overlap in enough bands.

    A candidate lists the signatures of its overlapping runs; any other segment lists all its shared signatures.
    """
    postings = postings.take(np.argsort(postings["unit"]))
    rows = postings["unit"].astype(np.int64)
    packed_runs = postings["detail"].astype(np.int64)
    starts = rows * STRETCH_STARTS + (packed_runs >> 16)
    n_positions = len(units) * STRETCH_STARTS + 1
    stops = starts + (packed_runs & 0xFFFF)
    n_bands = np.cumsum(
        np.bincount(starts, minlength=n_positions)
        - np.bincount(stops, minlength=n_positions)
    )
    candidate_prefix_sum = lengths_to_offsets(n_bands >= rule.min_bands)
    overlaps = candidate_prefix_sum[stops] > candidate_prefix_sum[starts]
    is_candidate = np.bincount(rows[overlaps], minlength=len(units)) > 0
    is_selected = overlaps | ~is_candidate[rows]
    n_selected = np.bincount(rows[is_selected], minlength=len(units))
    columns = {
        "place": units.drop_columns("unit").to_struct_array(),
        "is_candidate": is_candidate,
        "signatures": to_list_array(
            postings["token"][is_selected].view(np.int64), n_selected
        ),
    }
    return pa.table(columns).filter(n_selected > 0)


def _find_repeated_ranges(
    texts: DataFrame, n_words: int, rule: PassageDedupConfig
) -> DataFrame:
    """Return the ranges of each segment that duplicate any segment of an earlier document."""
    segments = stage(
        find_shared_postings(
            texts.selectExpr(
                "struct(doc_id, stretch AS text_hash) AS document",
                "stretch",
                "start",
                "text",
            ),
            partial(_build_shingle_postings, rule=rule),
            partial(_summarize_segments, rule=rule),
            f"unit bigint, {STRETCH}, possible array<struct<{SPAN}>>, first_units array<bigint>",
            n_words,
            ranked=True,
        )
    )
    sources = segments.selectExpr(
        "unit AS first_unit",
        "stretch AS source",
        "rank AS source_rank",
        "shingles.shingle",
    )
    first_occurrences = segments.selectExpr(
        "stretch", "rank", "explode(array_distinct(first_units)) AS first_unit"
    )
    matches = [
        _verify_pairs(
            _join_earlier_sources(first_occurrences, sources, "first_unit"), texts, rule
        )
    ]
    unresolved = stage(_find_unresolved_segments(segments, matches[0]))
    pending = segments.join(
        _choose_join_strategy(unresolved, unresolved.count()), "stretch", "semi"
    ).withColumns(
        {
            "shingles": expr("filter(shingles, shingle -> shingle.known)"),
            "cuts": array(),
        }
    )
    max_frequency = FIRST_SLOTS
    while True:
        pending = stage(
            _add_cut_spans(pending, matches[-1]).mapInArrow(
                partial(_refine_probe_batches, rule=rule, reach=max_frequency), PENDING
            )
        )
        probes = pending.selectExpr("stretch", "rank", "inline(array_distinct(probes))")
        if not (n_probes := probes.count()):
            return union_all(matches)
        matches.append(
            _verify_pairs(
                _find_probe_sources(probes, n_probes, sources, max_frequency),
                texts,
                rule,
            )
        )
        max_frequency *= SLOT_GROWTH


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates the size of staged data from its files. Exploded arrays and repetitive texts are many times
    larger than that, and would otherwise be broadcast through the driver.
    """
    return df.hint("merge")


def _choose_join_strategy(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast this side of a join only if rows times columns is small enough. The other side is never broadcast."""
    return broadcast_or_shuffle(df, max_rows * len(df.columns))


def _join_earlier_sources(
    df: DataFrame, holders: DataFrame, *join_keys: str
) -> DataFrame:
    return df.join(_force_shuffle_join(holders), list(join_keys)).filter(
        "source_rank < rank"
    )


def _find_probe_sources(
    probes: DataFrame, n_probes: int, sources: DataFrame, reach: int
) -> DataFrame:
    """Join each probe to the earlier segments containing it, or to a sample if its frequency exceeds ``reach``.

    To avoid skew on common shingles, the join key is salted by hashing each shingle's segments into as many
    slots as its frequency.
    """
    probes = probes.withColumn(
        "slots", expr(f"IF(holders <= {reach}L, holders, {-(-reach // SLOT_GROWTH)}L)")
    )
    probe_keys = rebalance_for_join(
        probes.groupBy("shingle", "holders", "slots").agg(
            F.max("rank").alias("last_rank")
        )
    )
    shingles = sources.withColumn("shingle", explode(array_distinct("shingle")))
    if n_probes * len(probe_keys.columns) > MAX_BROADCAST_ROWS:
        shingles = _prefilter_by_bitmap(shingles, probes)
    salted_sources = (
        shingles.join(_choose_join_strategy(probe_keys, n_probes), "shingle")
        .withColumn("slot", expr("pmod(xxhash64(source), holders)"))
        .filter("slot < slots AND source_rank < last_rank")
        .selectExpr(
            "shingle", f"slot DIV {HOLDERS_PER_KEY} AS part", "source", "source_rank"
        )
    )
    salted_probes = probes.withColumn(
        "part", expr(f"explode(sequence(0L, (slots - 1) DIV {HOLDERS_PER_KEY}))")
    )
    return _join_earlier_sources(salted_probes, salted_sources, "shingle", "part")


def _prefilter_by_bitmap(df: DataFrame, probes: DataFrame) -> DataFrame:
    """Filter to probed shingles with a bounded-size bitmap to reduce shuffle. False positives are possible."""
    cell = expr(f"pmod(shiftright(shingle, 6), {BITMAP_ROWS}) AS cell")
    bit = "shiftleft(1L, int(shingle & 63))"
    bitmap = _choose_join_strategy(
        probes.groupBy(cell).agg(expr(f"bit_or({bit}) AS bits")), BITMAP_ROWS
    )
    return (
        df.select("*", cell)
        .join(bitmap, "cell")
        .filter(f"(bits & {bit}) <> 0")
        .select(df.columns)
    )


def _build_shingle_postings(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Emit a posting for every shingle in each segment, with its word offset."""
    words = WordBatch(batch["text"], WHITESPACE_TABLE)
    starts = np.flatnonzero(words.room >= rule.shingle_words)
    ranks = (
        batch["document"]
        .field("doc_id")
        .cast(pa.int64())
        .fill_null(LAST_RANK)
        .to_numpy()
    )
    rows = words.rows[starts]
    postings = create_postings(words.grams(rule.shingle_words)[starts], rows)
    postings["rank"], postings["detail"] = ranks[rows], starts - words.bounds[rows]
    columns = {
        "stretch": batch["stretch"],
        "rank": ranks,
        "start": batch["start"],
        "n_words": words.counts,
    }
    return pa.record_batch(columns), postings


def _summarize_segments(
    units: pa.Table, postings: np.ndarray, rule: PassageDedupConfig
) -> pa.Table:
    """Return each segment's shared ``shingles``, ``possible`` spans, and the ``first_units`` containing its probes.

    ``possible`` is an upper bound: it assumes one source contains every shingle first seen in another segment.
    """
    counts = units["n_words"].to_numpy()
    bounds = lengths_to_offsets(counts)
    rows = lengths_to_segment_ids(counts)
    postings = postings.take(np.argsort(bounds[postings["unit"]] + postings["detail"]))
    is_known = postings["first_unit"] != units["unit"].to_numpy()[postings["unit"]]
    known_postings = postings.compress(is_known)
    positions = bounds[known_postings["unit"]] + known_postings["detail"]
    passages, starts, stops, is_span_start = _compute_upper_bound_repeats(
        positions, counts, rule
    )
    is_probe, _ = _choose_probes(
        passages, positions, known_postings["detail"], known_postings["holders"], rule
    )
    probes, starts, stops = (
        known_postings.compress(is_probe),
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )
    shift = (units["start"].to_numpy() - bounds[:-1])[rows[starts]]
    shingles = _to_struct_array(
        shingle=postings["token"].astype(np.int64),
        holders=postings["holders"],
        offset=postings["detail"].astype(np.int32),
        known=is_known,
    )
    n_shared, n_possible, n_probes = (
        np.bincount(indices, minlength=len(units))
        for indices in (postings["unit"], rows[starts], probes["unit"])
    )
    return (
        units.select(["unit", "stretch", "rank", "start", "n_words"])
        .append_column("shingles", to_list_array(shingles, n_shared))
        .append_column(
            "possible",
            to_list_array(
                _to_struct_array(start=starts + shift, stop=stops + shift), n_possible
            ),
        )
        .append_column("first_units", to_list_array(probes["first_unit"], n_probes))
        .filter(n_shared > 0)
    )


def _refine_probe_batches(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), STRETCHES_PER_SLICE):
            yield _select_next_probes(
                batch.slice(start, STRETCHES_PER_SLICE), rule, reach
            )


def _select_next_probes(
    segments: pa.RecordBatch, rule: PassageDedupConfig, reach: int
) -> pa.RecordBatch:
    """Return the segments whose remaining ``shingles`` could still extend their ``cuts``, with their next ``probes``.

    Each passage selects its rarest probe, plus all probes with a frequency of at most ``reach``. The latter
    are then exhausted and are removed from ``shingles``.
    """
    counts = segments["n_words"].to_numpy()
    bounds = lengths_to_offsets(counts)
    (shingles, rows), (spans, span_rows) = (
        _flatten_lists(segments[name]) for name in ("shingles", "cuts")
    )
    offsets, frequencies = (
        shingles.field(name).to_numpy() for name in ("offset", "holders")
    )
    positions = bounds[rows] + offsets
    shift = (bounds[:-1] - segments["start"].to_numpy())[span_rows]
    start_counts, stop_counts = (
        np.bincount(endpoints.to_numpy() + shift, minlength=bounds[-1] + 1)
        for endpoints in spans.flatten()
    )
    uncovered_prefix_sum = lengths_to_offsets(
        np.cumsum(start_counts - stop_counts) == 0
    )
    passages, starts, stops, _ = _compute_upper_bound_repeats(positions, counts, rule)
    passages = passages[uncovered_prefix_sum[stops] > uncovered_prefix_sum[starts]]
    is_probe, is_rarest = _choose_probes(
        passages, positions, offsets, frequencies, rule
    )
    is_exhausted = is_probe & (frequencies <= reach)
    is_selected = is_exhausted | is_rarest
    n_remaining, n_selected = (
        np.bincount(rows[mask], minlength=len(counts))
        for mask in (~is_exhausted, is_selected)
    )
    probes = _to_struct_array(
        shingle=shingles.field("shingle"), holders=frequencies
    ).filter(is_selected)
    return (
        segments.select(["stretch", "rank", "start", "n_words"])
        .append_column(
            "shingles", to_list_array(shingles.filter(~is_exhausted), n_remaining)
        )
        .append_column("cuts", segments["cuts"])
        .append_column("probes", to_list_array(probes, n_selected))
        .filter(n_selected > 0)
    )


def _compute_upper_bound_repeats(
    positions: np.ndarray, counts: np.ndarray, rule: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Run :func:`_find_repeated_passages` on texts of ``counts`` words, assuming the shingles at ``positions`` match."""
    bounds = lengths_to_offsets(counts)
    rows = lengths_to_segment_ids(counts)
    is_shared = np.zeros(len(rows), bool)
    is_shared[positions] = True
    return _find_repeated_passages(
        is_shared, rows, bounds[rows + 1] - np.arange(len(rows)), rule
    )


def _choose_probes(
    passages: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    holders: np.ndarray,
    rule: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``positions``: the probes of any passage, and the rarest probe of each passage."""
    # A matching source lacks fewer than n_probes shingles. Unseen shingles sort first; ties go to evenly spaced offsets.
    n_probes = rule.n_shingles - rule.n_required + 1
    rarity_order = np.lexsort((offsets % max(1, rule.n_shingles // n_probes), holders))
    rarity_ranks = np.full(positions.max(initial=0) + rule.n_shingles, -1, np.int32)
    rarity_ranks[positions[rarity_order]] = np.arange(len(positions))
    is_probe, is_rarest = np.zeros((2, len(positions)), bool)
    chunk_size = SELECTION_CELLS // rule.n_shingles
    for start in range(0, len(passages), chunk_size):
        windows = sliding_window_view(rarity_ranks, rule.n_shingles)[
            passages[start : start + chunk_size]
        ]
        rarest = np.partition(windows, n_probes - 1)[:, :n_probes]
        is_probe[rarity_order[rarest[rarest >= 0]]] = True
        is_rarest[
            rarity_order[rarest.min(axis=1, where=rarest >= 0, initial=len(positions))]
        ] = True
    return is_probe, is_rarest


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    return lists.flatten(), lengths_to_segment_ids(lists.value_lengths().to_numpy())


def _find_unresolved_segments(units: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ids of segments with a ``possible`` span that is not yet covered by ``matches``."""
    merged = merge_spans(matches.withColumnRenamed("stretch", "document"))
    segment_spans = merged.groupBy(col("document").alias("stretch")).agg(
        expr("collect_list(struct(start, stop)) AS cuts")
    )
    uncovered_expr = "cuts IS NULL OR NOT exists(cuts, cut -> cut.start <= span.start AND span.stop <= cut.stop)"
    return (
        units.join(_force_shuffle_join(segment_spans), "stretch", "left")
        .filter(f"exists(possible, span -> {uncovered_expr})")
        .select("stretch")
    )


def _add_cut_spans(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Add newly matched spans to each segment's ``cuts``."""
    new_spans = matches.groupBy("stretch").agg(
        expr("collect_set(struct(start, stop)) AS added")
    )
    return segments.join(_force_shuffle_join(new_spans), "stretch", "left").selectExpr(
        "stretch",
        "rank",
        "start",
        "n_words",
        "shingles",
        "array_union(cuts, coalesce(added, array())) AS cuts",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Compare the texts of each candidate pair and return the segment ranges that duplicate the ``source``."""
    pairs = stage(pairs.select("stretch", "source").distinct())
    n_pairs = pairs.count()

    def select_texts(id_column: str) -> DataFrame:
        segment_ids = _choose_join_strategy(
            pairs.selectExpr(f"{id_column} AS stretch").distinct(), n_pairs
        )
        return (
            texts.join(segment_ids, "stretch", "semi")
            .drop("doc_id")
            .dropDuplicates(["stretch"])
        )

    sources = select_texts("source").selectExpr(
        "stretch AS source", "text AS source_text"
    )
    text_pairs = pairs.join(
        _force_shuffle_join(rebalance_for_join(sources)), "source"
    ).join(_force_shuffle_join(select_texts("stretch")), "stretch")
    return stage(
        text_pairs.mapInArrow(
            partial(_verify_batches, rule=rule), f"stretch bigint, {RANGE}"
        ).distinct()
    )


def _verify_batches(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of each pair, with document-relative offsets."""
    for batch in split_batches(batches):
        words = WordBatch(batch["text"], WHITESPACE_TABLE)
        is_shared = _shared_shingle_mask(
            words, WordBatch(batch["source_text"], WHITESPACE_TABLE), rule.shingle_words
        )
        _, starts, stops, is_span_start = _find_repeated_passages(
            is_shared, words.rows, words.room, rule
        )
        yield _to_document_spans(
            batch, words, starts[is_span_start], stops[np.roll(is_span_start, -1)]
        )


def _find_repeated_passages(
    is_shared: np.ndarray, rows: np.ndarray, room: np.ndarray, rule: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Find the passages that have enough shared shingles and merge into a span of at least ``rule.min_words`` words.

    Returns ``(passages, starts, stops, is_span_start)``. Each range runs from a passage's first shared shingle
    to its last. ``is_span_start`` marks the first passage of each merged span.
    """
    shared_prefix_sum = lengths_to_offsets(is_shared)
    shared_positions = np.flatnonzero(is_shared)
    passages = np.flatnonzero(room >= rule.min_words)
    low = shared_prefix_sum[passages]
    high = shared_prefix_sum[passages + rule.n_shingles]
    is_duplicate = high - low >= rule.n_required
    starts = shared_positions[low[is_duplicate]]
    stops = shared_positions[high[is_duplicate] - 1] + rule.shingle_words
    is_span_start = run_start_mask(rows[starts]) | (starts > np.roll(stops, 1))
    is_long_enough = (
        stops[np.roll(is_span_start, -1)] - starts[is_span_start] >= rule.min_words
    )[np.cumsum(is_span_start) - 1]
    return (
        passages[is_duplicate][is_long_enough],
        starts[is_long_enough],
        stops[is_long_enough],
        is_span_start[is_long_enough],
    )


def _shared_shingle_mask(
    words: WordBatch, sources: WordBatch, length: int
) -> np.ndarray:
    """Return a mask of the word positions whose shingle also occurs in the same row's source text."""
    target_hashes, source_hashes = (
        side.grams(length) + side.rows.view(np.uint64) for side in (words, sources)
    )
    is_shared = pc.is_in(
        pa.array(target_hashes), pa.array(source_hashes[sources.room >= length])
    )
    return is_shared.to_numpy(zero_copy_only=False) & (words.room >= length)


def _to_document_spans(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    segments = batch.select(["stretch", "start", "start_byte"]).take(words.rows[starts])
    word_offsets = segments["start"].to_numpy()
    byte_offsets = segments["start_byte"].to_numpy()
    span_columns = {
        name: relative_offsets
        + (byte_offsets if name.endswith("byte") else word_offsets)
        for name, relative_offsets in words.locate(starts, stops).items()
    }
    return pa.record_batch({"stretch": segments["stretch"], **span_columns})


register_module_by_value(__name__)
