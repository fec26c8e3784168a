"""Tests that the Jaccard similarity join finds the exact connected components, regardless of cell size."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quadrille.llm import jaccard_join, postings
from quadrille.llm.divide_skip import InvertedIndex, merge_skip
from quadrille.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_text,
    split_words,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_jaccard(rows, shingle_words, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
            if words
        }
        for words in (split_words(text) for _, text in rows)
    ]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_doc_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_doc_id)
        for (doc_id, _), shingles, min_doc_id in zip(rows, shingle_sets, min_doc_ids)
    ]


def make_corpus():
    rng = random.Random(3)
    chain_words = make_words(200, "chain")
    long_text = make_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO ",
        long_text,
        replace_random_words(long_text, 300, 1),
        "la " * 50,
        "la " * 9,
    ]
    texts += [" ".join(chain_words[n : n + 80]) for n in range(0, 100, 5)]
    texts += [" ".join(make_words(n, "edge")) for n in (19, 20, 23, 24)]
    texts += [
        replace_random_words(make_text(120, n % 3), rng.randrange(6), n)
        for n in range(150)
    ]
    texts += [
        make_text(30, "shared") + " " + make_text(rng.randrange(12), f"own-{n}")
        for n in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 70))) for _ in range(60)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, long_text),
        (None, "alone"),
        (None, None),
        (7, texts[7]),
        (7, make_text(120, 0)),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_finds_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    token_sets = [
        np.flatnonzero(rng.random(120) < np.linspace(0.02, 0.98, 120))
        for _ in range(60)
    ]
    query = np.append(token_sets[0], 500)
    candidate_mask = rng.random(60) < 0.8
    min_overlaps = rng.integers(1 + 2 * seed, 50, 60)
    matches = InvertedIndex(
        np.concatenate(token_sets), np.array([len(tokens) for tokens in token_sets])
    ).search(query, candidate_mask, min_overlaps)
    assert matches.tolist() == [
        n
        for n in range(60)
        if candidate_mask[n] and len(set(token_sets[n]) & set(query)) >= min_overlaps[n]
    ]
    counts = Counter(np.concatenate(token_sets).tolist())
    merged = merge_skip([tokens.tolist() for tokens in token_sets], 1 + 3 * seed)
    assert list(merged) == sorted(item for item in counts.items() if item[1] > 3 * seed)


@pytest.mark.parametrize(
    ("length", "threshold", "cell_weight"), [(4, 0.85, 500_000), (5, 0.8, 9_000)]
)
def test_components_match_brute_force(
    spark, scattered, monkeypatch, length, threshold, cell_weight
):
    monkeypatch.setattr(jaccard_join, "CELL_WEIGHT", cell_weight)
    components = find_similarity_components(
        with_conflicting_columns(make_documents_df(spark, make_corpus())),
        shingle_words=length,
        threshold=threshold,
    )
    assert_same_rows(
        collect_tuples(components),
        brute_force_jaccard(make_corpus(), length, threshold),
    )


def test_components_match_brute_force_with_limited_postings_fan_out(spark, monkeypatch):
    for name, value in {
        "MOST_FAN_OUT": 4,
        "BLOCK_POSTINGS": 2_000,
        "BUCKET_POSTINGS": 10_000,
    }.items():
        monkeypatch.setattr(postings, name, value)
    components = find_similarity_components(make_documents_df(spark, make_corpus()))
    assert_same_rows(
        collect_tuples(components), brute_force_jaccard(make_corpus(), 5, 0.8)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = make_text(200, 1)
    other_text = make_text(200, 2)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (3, other_text),
        (1, None),
        (2, None),
        (4, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        collect_tuples(deduplicated.select("doc_id", "text")),
        [(5, text), (3, other_text), (1, None), (2, None), (4, "")],
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert (
        collect_tuples(find_similarity_components(make_documents_df(spark, []))) == []
    )
