"""Tests that substring deduplication removes repeated passages and preserves first occurrences and all other text."""

import random

import numpy as np
import pytest

from quadrille.llm import substring_dedup
from quadrille.llm.arrays import mix64
from quadrille.llm.compact_windows import compute_signature_runs
from quadrille.llm.substring_dedup import remove_repeated_passages
from tests.llm.passages import (
    get_removed_word_positions,
    make_near_duplicate_texts,
    find_duplicate_word_positions,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    split_words,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("n_distinct", [1, 4, 10_000])
def test_run_signatures_map_one_to_one_to_min_hashes(n_distinct):
    tokens = np.random.default_rng(0).integers(n_distinct, size=400).astype(np.uint64)
    starts = np.array([0, 150, 155, 300])
    stops = np.array([150, 153, 296, 310])
    seeds = np.array([7, 99], np.uint64)
    runs = compute_signature_runs(tokens, starts, stops, 10, seeds)
    actual = [
        (start, signature)
        for first, stop, signature in zip(*runs)
        for start in range(first, stop)
    ]
    assert [start for start, _ in actual] == [
        start for a, b in zip(starts, stops) for start in range(a, b - 9)
    ]
    pairs = {
        (signature, *(mix64(tokens[start : start + 10] + seed).min() for seed in seeds))
        for start, signature in actual
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
    )


def test_removes_expected_spans_from_handwritten_examples(spark, scattered):
    passage = make_text(50, "passage")
    short_text = make_text(49, "short")
    long_text = make_text(20_000, "long")
    source_words = make_words(140, "near")
    near_duplicate = " ".join(
        [
            *source_words[:45],
            "replaced",
            *source_words[46:94],
            "inserted",
            *source_words[94:],
        ]
    )
    unchanged_rows = [
        *((100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
        (1, f"first {passage} {short_text}"),
        (1, f"{passage} under the same id"),
        (2, long_text),
        (2, long_text),
        (3, " ".join(source_words)),
        (4, f"only {short_text} again"),
        (5, f"{make_text(60, 'own')} " * 3),
        (6, "la " * 60),
    ]
    deduped_text_by_row = {
        (10, f"Ünï 日本 {passage.upper()}\nend é"): "Ünï 日本 \nend é",
        (None, f"x {passage}"): "x ",
        (11, long_text): "",
        (
            12,
            "head "
            + " ".join(long_text.split()[9_000:10_500])
            + f" middle {passage} tail",
        ): "head  middle  tail",
        (13, f"before {near_duplicate} after"): "before  after",
        (14, "so " + "la " * 1_500 + "end"): "so  end",
    }
    result_df = remove_repeated_passages(
        with_conflicting_columns(
            make_documents_df(
                spark, [*unchanged_rows, *deduped_text_by_row, *deduped_text_by_row]
            )
        )
    )
    expected = unchanged_rows + 2 * [
        (doc_id, text) for (doc_id, _), text in deduped_text_by_row.items()
    ]
    assert_same_rows(collect_tuples(result_df.select("doc_id", "text")), expected)
    assert [
        tuple(span) for span in result_df.filter("doc_id IS NULL").first().removed_spans
    ] == [(1, 51, 2, 2 + len(passage))]
    assert_conflicting_columns_preserved(result_df)


def test_removes_all_exact_duplicates_despite_similar_earlier_text(spark, scattered):
    rng, texts = random.Random(5), []
    for n in range(60):
        passage = make_words(rng.choice([50, 51, 70]), n)
        texts += [
            passage[rng.randrange(3) :][: rng.choice([30, 44, 48])],
            passage,
            passage,
            make_words(55, "hot"),
        ]
    rows = [
        (
            n,
            " ".join(
                [
                    *make_words(rng.randrange(700), f"a{n}"),
                    *text,
                    *make_words(rng.randrange(60), f"b{n}"),
                ]
            ),
        )
        for n, text in enumerate(texts)
    ]
    spans_by_doc = dict(
        collect_tuples(
            remove_repeated_passages(make_documents_df(spark, rows[::-1])).select(
                "doc_id", "removed_spans"
            )
        )
    )
    seen = set()
    for doc_id, text in rows:
        words = split_words(text)
        passages = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        duplicate_positions = {
            i + offset
            for i, passage in enumerate(passages)
            if passage in seen
            for offset in range(50)
        }
        assert {
            i
            for span in spans_by_doc[doc_id]
            for i in range(span["start"], span["stop"])
        } == duplicate_positions
        seen.update(passages)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "no passages"]
)
def test_input_without_passages_is_unchanged(spark, rows):
    assert_same_rows(
        collect_tuples(remove_repeated_passages(make_documents_df(spark, rows))),
        [(*row, []) for row in rows],
    )


def get_removed_positions_by_family(spark, families):
    texts = [text for family in families for text in family]
    removed_positions = iter(
        get_removed_word_positions(
            remove_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
        )
    )
    return [[next(removed_positions) for _ in family] for family in families]


def test_finds_source_when_earlier_excerpts_share_all_but_one_signature(spark):
    families = [
        make_near_duplicate_texts(seed, n_excerpts=3)
        for seed in (7, 8, 13, 20, 25, 32, 41, 48)
    ]
    assert [
        positions[-1] for positions in get_removed_positions_by_family(spark, families)
    ] == [set(range(30, 90))] * len(families)


@pytest.mark.parametrize(
    "first_slots", [substring_dedup.FIRST_SLOTS, 2], ids=["one group", "growing groups"]
)
def test_near_duplicates_of_frequent_passage_match_brute_force(
    spark, monkeypatch, first_slots
):
    monkeypatch.setattr(substring_dedup, "FIRST_SLOTS", first_slots)
    families = [
        make_near_duplicate_texts(seed, n_excerpts=10, n_variants=5)
        for seed in range(2000, 2020)
    ]
    assert get_removed_positions_by_family(spark, families) == [
        find_duplicate_word_positions(family) for family in families
    ]


def test_detects_short_near_duplicates_at_threshold(spark):
    families = [
        make_near_duplicate_texts(seed, length=51) for seed in range(3000, 3200)
    ]
    n_detected = sum(
        positions == find_duplicate_word_positions(family)
        for positions, family in zip(
            get_removed_positions_by_family(spark, families), families
        )
    )
    assert n_detected >= 0.99 * len(families)


def test_search_does_not_broadcast_without_checking_row_count(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df, original_stage=substring_dedup.stage):
        if (
            "source" in df.columns
            or "stop_byte" in df.columns
            and "document" not in df.columns
        ):
            df.explain()
        return original_stage(df)

    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_ROWS", -1, raising=False)
    monkeypatch.setattr("quadrille.runtime.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(substring_dedup, "stage", explain_and_stage)
    family = make_near_duplicate_texts(2000, n_excerpts=10, n_variants=5)
    assert get_removed_positions_by_family(spark, [family]) == [
        find_duplicate_word_positions(family)
    ]
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_signatures_are_never_broadcast(spark, capsys):
    docs_df = make_documents_df(spark, list(enumerate(make_near_duplicate_texts(1))))
    substring_dedup._find_candidate_segments(
        docs_df, substring_dedup.PassageDedupConfig()
    ).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    shingles_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS shingle")
    matched_ids = {
        row.id
        for row in substring_dedup._prefilter_by_bitmap(
            shingles_df, shingles_df.filter("id < 2000")
        ).collect()
    }
    assert matched_ids >= set(range(2_000)) and len(matched_ids) < 2_050


def test_source_with_duplicate_shingles_matches_probe_once(spark):
    probes_df = spark.sql(
        "SELECT 1L AS stretch, 9L AS rank, 7L AS shingle, 2L AS holders"
    )
    sources_df = spark.sql(
        "SELECT 0L AS source, 3L AS source_rank, array_repeat(7L, 50) AS shingle"
    )
    assert collect_tuples(
        substring_dedup._find_probe_sources(probes_df, 1, sources_df, 32).select(
            "stretch", "source"
        )
    ) == [(1, 0)]
