"""Synthetic documents with shared passages, and a brute-force reference for passage deduplication."""

from __future__ import annotations

import random

from tests.llm.support import split_words, make_words


def make_near_duplicate_texts(seed, length=60, n_excerpts=0, n_variants=0):
    """Build texts sharing a passage: 40-word excerpts, two-word edits, an exact copy, and a middle-word edit."""
    rng = random.Random(seed)
    passage = make_words(length, f"passage {seed}")

    def edit_passage(positions, suffix):
        return [
            f"{word}-{suffix}" if position in positions else word
            for position, word in enumerate(passage)
        ]

    variants = [passage[rng.randrange(length - 39) :][:40] for _ in range(n_excerpts)]
    variants += [
        edit_passage(rng.sample(range(length), 2), n) for n in range(n_variants)
    ]
    variants += [passage, edit_passage([length // 2], "last")]
    return [
        " ".join(
            [*make_words(30, f"a{seed} {n}"), *variant, *make_words(30, f"b{seed} {n}")]
        )
        for n, variant in enumerate(variants)
    ]


def find_duplicate_word_positions(texts):
    """Return each text's word positions that duplicate an earlier text. Intended for short texts only."""
    shingles = [list(zip(*(split_words(text)[i:] for i in range(5)))) for text in texts]
    return [
        set().union(
            *(_find_matching_positions(target, set(source)) for source in shingles[:n])
        )
        for n, target in enumerate(shingles)
    ]


def get_removed_word_positions(result):
    """Return the positions of the removed words for each document, ordered by ``doc_id``."""
    rows = result.select("doc_id", "removed_spans").collect()
    return [
        {i for span in spans for i in range(span["start"], span["stop"])}
        for _, spans in sorted(rows)
    ]


def _find_matching_positions(target_shingles, source_shingles):
    spans = []
    for window_start in range(len(target_shingles) - 45):
        matches = [
            i
            for i in range(window_start, window_start + 46)
            if target_shingles[i] in source_shingles
        ]
        if len(matches) >= 41:
            start = (
                spans.pop().start
                if spans and matches[0] <= spans[-1].stop
                else matches[0]
            )
            spans.append(range(start, matches[-1] + 5))
    return {i for span in spans if len(span) >= 50 for i in span}
