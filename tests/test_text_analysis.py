"""Test the raw text analysis jobs against hand-computed results for each supported input type."""

from math import sqrt

import pytest

from quadrille.plans.synonyms.analysis import ngram_file_analysis
from quadrille.plans.synonyms.corpus import ngram_file_ingest
from quadrille.plans.synonyms.short_texts import short_text_term_cosines
from tests.support import assert_same_rows, collect_tuples, saved

STOP_WORDS = [{"word": "the"}]
NGRAM_LINES = [
    "The cat cat\t2",
    *["the dog\t3\t1\t1"] * 2,
    "dog cat\t1",
    "owl\t5",
    "ngram\tcount",
    "cut off",
]
EXPECTED_WORDS = [
    ("the", 8, 2, 1, 3, False, False, None),
    ("dog", 7, 2, 2, 2, True, False, 1),
    ("cat", 5, 2, 3, 1, True, True, 0),
    ("owl", 5, 0, 4, 4, False, False, None),
]
TEXT = "A b, the c the the d"
EXPECTED_COSINES = [
    ("text", "a", "b", 1, 2, 0, 0.0),
    ("text", "a", "c", 1, 1, 1, 1.0),
    ("text", "a", "d", 1, 0, 0, 0.0),
    ("text", "b", "c", 2, 1, 0, 0.0),
    ("text", "b", "d", 2, 0, 0, 0.0),
    ("text", "c", "d", 1, 0, 0, 0.0),
]


def test_analysis_matches_for_text_files_and_ingested_table(
    spark, deliver, tmp_path, output_dir
):
    data_dir = deliver(stop_words=STOP_WORDS)
    text_path = tmp_path / "phrases.txt"
    text_path.write_text("\n".join(NGRAM_LINES))
    ngram_file_ingest(
        spark, data_dir, ngram_files=str(text_path), output_dir=output_dir
    )
    sizes = {
        "vocabulary_size": 2,
        "basis_size": 1,
        "list_length": 1,
        "overlap_length": 2,
    }
    for source, expected_summary in [
        (str(text_path), [7, 2, 4]),
        (f"{output_dir}/ngrams", [5, 0, 4]),
    ]:
        words_df = ngram_file_analysis(
            spark, data_dir, ngram_files=source, output_dir=output_dir, **sizes
        )
        assert_same_rows(collect_tuples(words_df), EXPECTED_WORDS)
        assert saved(spark, output_dir, "corpus_summary").values.tolist() == [
            expected_summary
        ]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/stripes")) == [
        ("dog", ["cat"])
    ]
    assert list(saved(spark, output_dir, "vocabulary").word) == ["dog", "cat"]
    assert saved(spark, output_dir, "extreme_words").set_index(
        ["measure", "side"]
    ).word.to_dict() == {
        ("total", "top"): "the",
        ("total", "bottom"): "cat",
        ("neighbors", "top"): "cat",
        ("neighbors", "bottom"): "owl",
    }
    overlap = saved(spark, output_dir, "ranking_overlap")
    assert dict(zip(overlap.side, overlap.percent_overlap)) == {
        "top": 50,
        "bottom": 100,
    }


def test_computes_matrix_and_cosines_for_single_text(spark, deliver, output_dir):
    data_dir = deliver(stop_words=STOP_WORDS)
    assert_same_rows(
        collect_tuples(
            short_text_term_cosines(spark, data_dir, text=TEXT, output_dir=output_dir)
        ),
        EXPECTED_COSINES,
    )
    matrix = saved(spark, output_dir, "term_matrices")
    assert dict(zip(matrix.term, map(list, matrix.stripe))) == {
        "a": ["b"],
        "b": ["a", "c"],
        "c": ["b"],
        "d": [],
    }
    assert saved(spark, output_dir, "matrix_sizes").values.tolist() == [
        ["text", 4, 16, 12]
    ]
    recomputed_df = short_text_term_cosines(
        spark, data_dir, stripes_path=f"{output_dir}/term_matrices"
    )
    assert_same_rows(collect_tuples(recomputed_df), EXPECTED_COSINES)


def test_neighbors_without_own_stripe_become_all_zero_rows(spark, empty_dir, tmp_path):
    (tmp_path / "stripes.txt").write_text("('a', {'b', 'c'})\n('b', {'c'})")
    assert_same_rows(
        collect_tuples(
            short_text_term_cosines(
                spark, empty_dir, stripes_path=str(tmp_path / "stripes.txt")
            ).drop("doc")
        ),
        [
            ("a", "b", 2, 1, 1, 1 / sqrt(2)),
            ("a", "c", 2, 0, 0, 0.0),
            ("b", "c", 1, 0, 0, 0.0),
        ],
    )


def test_salting_large_document_preserves_all_pairs(spark, deliver, scattered):
    n = 1_100
    line = "long\t" + " ".join(f"w{i}" for i in range(n))
    cosines_df = short_text_term_cosines(
        spark, deliver(stop_words=STOP_WORDS, doc_lines=[{"line": line}])
    )
    pairs_within_four_positions = sum(n - distance for distance in range(1, 5))
    counts_df = cosines_df.selectExpr("count(*)", "count_if(cosine > 0)")
    assert collect_tuples(counts_df) == [
        (n * (n - 1) // 2, pairs_within_four_positions)
    ]


def test_text_and_stripes_path_are_mutually_exclusive(spark, empty_dir):
    with pytest.raises(ValueError, match="at most one"):
        short_text_term_cosines(spark, empty_dir, text=TEXT, stripes_path="stripes")


@pytest.mark.parametrize("job", [ngram_file_analysis, short_text_term_cosines])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []
