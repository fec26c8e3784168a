"""Test that the pruned similarity searches match a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pytest

from quadrille.operators import overlaps, set_search
from quadrille.operators.set_search import (
    MinCosine,
    MinJaccard,
    find_top_similar_pairs,
    find_similar_pairs,
)
from quadrille.runtime import create_local_df
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("scattered")


def make_random_sets(seed, n_sets, n_words, max_size):
    """Generate random word sets with a long-tailed word frequency distribution."""
    rng = Random(seed)
    words = [f"w{i}" for i in range(n_words)]
    weights = [1 / (i + 2) for i in range(n_words)]
    return {
        f"d{n:03d}": set(rng.choices(words, weights, k=rng.randint(1, max_size)))
        for n in range(n_sets)
    }


def find_overlapping_pairs(sets):
    """Return ``(a, b, shared, size_a, size_b)`` for every pair of sets with at least one word in common."""
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [pair for pair in pairs if pair[2]]


def make_doc_words_df(spark, sets):
    return create_local_df(
        spark,
        [(name, word) for name in sets for word in sets[name]],
        "doc string, word string",
    )


def make_stripes_df(spark, sets):
    return create_local_df(
        spark,
        [(name, sorted(sets[name])) for name in sets],
        "term string, stripe array<string>",
    )


@pytest.mark.parametrize(
    "requirement, holds",
    [
        (
            MinCosine(0.5),
            lambda shared, size_a, size_b: 4 * shared**2 >= size_a * size_b,
        ),
        (
            MinJaccard(0.2),
            lambda shared, size_a, size_b: 5 * shared >= size_a + size_b - shared,
        ),
        (
            MinJaccard(0.05),
            lambda shared, size_a, size_b: 20 * shared >= size_a + size_b - shared,
        ),
    ],
    ids=["cosine", "jaccard", "low_jaccard"],
)
def test_finds_all_similar_pairs(spark, monkeypatch, requirement, holds):
    monkeypatch.setattr(set_search, "MOST_ORDERED_WORDS", 70)
    sets = make_random_sets(1, 120, 150, 14) | {
        f"long{name}": words
        for name, words in make_random_sets(2, 12, 150, 250).items()
    }
    sets |= {f"copy{n}": sets["d003"] for n in range(30)} | {
        f"kin{n}": sets["d004"] | {f"own{n}"} for n in range(9)
    }
    assert any(len(words) > 70 for words in sets.values())
    pairs_df = find_similar_pairs(make_doc_words_df(spark, sets), requirement).select(
        "doc_a", "doc_b", "shared"
    )
    assert sorted(collect_tuples(pairs_df)) == [
        pair[:3] for pair in find_overlapping_pairs(sets) if holds(*pair[2:])
    ]


def test_finds_pairs_at_threshold_across_size_bands(spark):
    sizes = [
        1,
        2,
        3,
        4,
        5,
        8,
        9,
        12,
        16,
        17,
        20,
        32,
        33,
        36,
        64,
        65,
        68,
        128,
        132,
        256,
        260,
    ]
    sets = {f"d{size:03d}": {f"w{i}" for i in range(size)} for size in sizes}
    pairs_df = find_similar_pairs(
        make_doc_words_df(spark, sets), MinCosine(0.5)
    ).select("doc_a", "doc_b", "shared")
    assert sorted(collect_tuples(pairs_df)) == [
        (f"d{a:03d}", f"d{b:03d}", a) for a, b in combinations(sizes, 2) if b <= 4 * a
    ]


def test_single_shared_word_does_not_generate_candidate_pairs(spark):
    # Documents are lines in a finite plane: apart from "all", each word is in 23 documents and any two share at most one.
    sets = {
        f"d{a}-{b}": {"all", *(f"w{x}-{(a * x + b) % 23}" for x in range(7))}
        for a in range(23)
        for b in range(23)
    }
    words, docs = set_search._profile_documents(make_doc_words_df(spark, sets))
    candidates_df = set_search._meetings(
        set_search._build_postings(words, set_search._aggregate_families(docs)),
        MinCosine(0.5),
    )
    assert candidates_df.filter("family_a <> family_b").count() == 0
    assert candidates_df.count() <= 15 * len(sets)


@pytest.mark.parametrize("n_copies", [0, 40], ids=["far_apart", "many_copies"])
def test_top_similar_pairs_match_brute_force_ranking(spark, n_copies):
    sets = {
        name: words | {name} for name, words in make_random_sets(3, 40, 80, 12).items()
    }
    sets |= {f"copy{n}": sets["d001"] for n in range(n_copies)}
    ranked = sorted(
        find_overlapping_pairs(sets),
        key=lambda pair: -pair[2] / (pair[3] + pair[4] - pair[2]),
    )
    pairs_df = find_top_similar_pairs(make_doc_words_df(spark, sets), 5).select(
        "rank", "doc_a", "doc_b"
    )
    assert sorted(collect_tuples(pairs_df)) == [
        (rank, *pair[:2]) for rank, pair in enumerate(ranked[:5], start=1)
    ]


def test_sketches_approximate_cosine_similarity_of_long_stripes(spark):
    rng = Random(5)
    sets = {
        f"t{n:02d}": {
            f"w{word}" for word in range(8 * n, 8 * n + 400) if rng.random() < 0.9
        }
        for n in range(50)
    }
    exact = {
        (a, b): shared / (size_a * size_b) ** 0.5
        for a, b, shared, size_a, size_b in find_overlapping_pairs(sets)
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(
            overlaps.estimate_cosine_similarities(make_stripes_df(spark, sets), 0.5, 64)
        )
    }
    assert {pair for pair, cosine in exact.items() if cosine >= 0.7} <= estimates.keys()
    assert estimates == pytest.approx(
        {pair: exact[pair] for pair in estimates}, abs=0.2
    )


def test_lsh_prunes_most_pairs_of_dense_stripes(spark):
    rng = Random(7)
    sets = {
        f"t{n:03d}": {f"w{word}" for word in rng.sample(range(1_000), 100)}
        for n in range(150)
    }
    sets |= {f"u{n:03d}": set(sorted(sets[f"t{n:03d}"])[:75]) for n in range(20)}
    candidates = set(
        collect_tuples(overlaps.find_lsh_candidates(make_stripes_df(spark, sets), 0.5))
    )
    assert {(f"t{n:03d}", f"u{n:03d}") for n in range(20)} <= candidates
    assert len(candidates) < len(find_overlapping_pairs(sets)) / 20
