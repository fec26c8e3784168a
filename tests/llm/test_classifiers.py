"""Tests for mixed-language identification and compression-based quality scoring on synthetic text."""

import random

import numpy as np
import pytest

from quadrille.llm.language_id import (
    fit_language_model,
    fit_proportions,
    identify_languages,
)
from quadrille.llm.quality import fit_platt_scaling, fit_quality_model, score_quality
from quadrille.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SYLLABLES = {
    "aa": "ka ki ku ta ti na mi so".split(),
    "bb": "ber sch ung ein lich ta".split(),
    "cc": "ра до ми ст".split(),
}


def make_language_text(lang, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_low_quality_text(n_words, seed):
    return make_language_text("aa", n_words, seed).upper().replace(" ", "!!! $$$ ")


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (make_language_text(lang, 80, n), lang) for lang in SYLLABLES for n in range(8)
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_df(
                spark, [*rows, (None, "dd"), ("", "ee"), ("no label", None)]
            )
        )
    )


def test_em_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).dirichlet([0.6, 0.2], 300).T
    grid = np.linspace(0, 1, 1001)
    expected = grid[
        np.log(np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1]))
        .sum(axis=1)
        .argmax()
    ]
    assert fit_proportions(likelihoods, np.array([300]), np.ones((2, 1), bool))[
        0, 0
    ] == pytest.approx(expected, abs=0.01)


def test_identifies_languages_in_monolingual_and_mixed_texts(
    spark, scattered, language_model
):
    texts = [
        make_language_text(lang, n, "new")
        for lang in SYLLABLES
        for n in (4, 60, 30_000)
    ]
    aa_text = make_language_text("aa", 200, "x")
    bb_text = make_language_text("bb", 400, "y")
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate([*texts, f"{aa_text} {bb_text}"]))
    ).selectExpr("*", "'old' AS score")
    result = identify_languages(docs, language_model)
    *monolingual, mixed = result.orderBy("doc_id").collect()
    assert [[tuple(entry) for entry in row.languages] for row in monolingual] == [
        [(lang, 1)] for lang in SYLLABLES for _ in range(3)
    ]
    assert mixed.lang_pred == "bb" and [entry.lang for entry in mixed.languages] == [
        "bb",
        "aa",
    ]
    assert mixed.languages[1].share == pytest.approx(
        len(aa_text) / len(aa_text + bb_text), abs=0.03
    )
    assert 0.5 < mixed.score < monolingual[1].score <= 1
    assert_conflicting_columns_preserved(result)


def test_language_id_of_edge_cases_is_consistent_across_batches(
    spark, scattered, language_model
):
    docs = make_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "12 + 3 😀 ½"] * 3]
    )
    predictions = set(
        collect_tuples(
            identify_languages(docs, language_model).select(
                "text", "lang_pred", "score"
            )
        )
    )
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1
    for text, lang, score in predictions:
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )


def test_language_id_handles_empty_tables(spark, language_model):
    assert (
        collect_tuples(identify_languages(make_documents_df(spark, []), language_model))
        == []
    )
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_tuples(
        identify_languages(make_documents_df(spark, [(1, "ka")]), untrained_model)
    ) == [(1, "ka", "und", 0, [])]


def test_platt_scaling_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < 1 / (1 + np.exp(-30 * margins - 1))
    ) == pytest.approx((30, 1), 0.1)


def test_quality_model_fit_on_bounded_sample_separates_unseen_texts(spark, scattered):
    docs = make_documents_df(
        spark,
        [
            (
                n,
                (
                    make_language_text("aa", 150, n)
                    if n % 3
                    else make_low_quality_text(150, n)
                ),
            )
            for n in range(150)
        ]
        + [(150, None)],
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(152)] * 2 + [
        (None, 1),
        (4, None),
        (5, 0),
    ]
    model = fit_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels(spark, label_rows)),
        max_examples=90,
        max_chunks=40,
    )
    assert model == fit_quality_model(
        docs.repartition(5),
        labels(spark, label_rows[::-1]),
        max_examples=90,
        max_chunks=40,
    )
    good_texts = [make_language_text("aa", n, "new") for n in (30, 300, 50_000)]
    bad_texts = [
        make_low_quality_text(30, "new"),
        make_low_quality_text(50_000, "new"),
        make_language_text("aa", 1_000, 1) + make_low_quality_text(20_000, 1),
    ]
    scored = score_quality(
        with_conflicting_columns(
            make_documents_df(
                spark,
                [
                    (None, text)
                    for text in (good_texts + bad_texts + EDGE_CASE_TEXTS) * 2
                ],
            )
        ),
        model,
    )
    scores = dict(distinct_rows := set(collect_tuples(scored.select("text", "score"))))
    assert len(scores) == len(distinct_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        min(map(scores.get, good_texts)) > 0.7 > 0.3 > max(map(scores.get, bad_texts))
        and scores[None] == scores[""] == 0
    )
    assert_conflicting_columns_preserved(scored)


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75)],
    ids=["no labels", "one class"],
)
def test_quality_model_handles_fewer_than_two_classes(spark, marks, expected):
    docs = make_documents_df(spark, [(1, "some text"), (2, "more text")])
    model = fit_quality_model(docs, labels(spark, marks))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [expected] * 2
    )
    assert collect_tuples(score_quality(make_documents_df(spark, []), model)) == []
