"""Tests that winnowing finds exactly the same benchmark n-grams as a brute-force scan."""

import random
import re

import pytest

from quadrille.llm import decontamination
from quadrille.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from quadrille.runtime import create_local_df
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    ngram_index = {}
    for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item) - 12, bool(item))):
            ngram_index.setdefault(item[start : start + 13], set()).add(item_id)
    for doc_id, doc in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_spans = [
            (i, i + n)
            for n in range(1, 14)
            for i in range(len(doc) - n + 1)
            if doc[i : i + n] in ngram_index
        ]
        matched_positions = {
            position for span in matched_spans for position in range(*span)
        }
        item_ids = {
            item_id
            for start, stop in matched_spans
            for item_id in ngram_index[doc[start:stop]]
        } - {None}
        yield doc_id, len(doc), len(matched_positions), sorted(item_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(doc)


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlap_matches_brute_force(spark, scattered, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
        monkeypatch.setattr("quadrille.runtime.MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    items = [(n, make_text(n, n)) for n in range(30)] + [
        (30 + n, " ".join(rng.choices("xy", k=9 + 3 * n))) for n in range(9)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (None, make_text(14, "null")),
        (20, make_text(15, "twice")),
        (42, "la " * 20),
        (43, "été"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "la " * 400,
        make_text(40_000, "long") + " " + make_text(25, 25),
    ]
    texts += [f"{make_text(n, 'pad')}, {make_text(13, 13)}" for n in (247, 248)]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(400))) for _ in range(20)]
    for _, item in items * 3:
        excerpt = (item or "").split()[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([12, 13, 14, 99])
        ]
        texts.append(
            f"{make_text(rng.randrange(3), 'a')} {'-'.join(excerpt).upper()}.{make_text(rng.randrange(3), 'b')}"
        )
    rows = [
        *enumerate(texts),
        (None, make_text(20, 20)),
        (3, make_text(20, 20)),
        (3, make_text(20, 20)),
    ]
    overlap = compute_benchmark_overlap(
        with_conflicting_columns(make_documents_df(spark, rows)),
        with_conflicting_columns(make_benchmark_df(spark, items * 2)),
    )
    assert_same_rows(
        collect_tuples(overlap.drop("spans")),
        list(brute_force_contamination(rows, items)),
    )


def test_drops_only_contaminated_rows(spark):
    item = make_text(13, 1)
    clean_rows = [
        (1, None),
        (2, f"{item} {make_text(248, 2)}"),
        (3, "same id, other text"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*clean_rows, (3, item), (None, item), (4, f"{item} {make_text(247, 2)}")],
        )
    )
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(0, item)]))
    assert_same_rows(
        collect_tuples(decontaminated.select("doc_id", "text")), clean_rows
    )
    assert_conflicting_columns_preserved(decontaminated)


def test_empty_tables(spark):
    assert (
        collect_tuples(
            compute_benchmark_overlap(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    assert collect_tuples(
        compute_benchmark_overlap(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 1, 0, [], [], False)]
