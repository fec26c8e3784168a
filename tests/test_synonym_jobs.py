"""The word similarity jobs: against SQL, on a worked example, and across stops and deliveries."""

import gzip
from collections import Counter

import pytest

from quadrille.jobs import JOB_GROUPS
from quadrille.plans.synonyms import (
    corpus,
    documents,
    incremental,
    raw_text,
    similarity,
    sql,
    stripes,
)
from quadrille.sources.outputs import OutputTable
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    append_parquet_files,
    assert_matches_sql,
    assert_same_rows,
    job_name,
    collect_tuples,
    run_sql,
    get_sql_by_job,
)

SQL_BY_JOB = get_sql_by_job(sql, JOB_GROUPS["word similarity"])
APPROXIMATE_JOBS = [
    corpus.neighbor_count_sample,
    corpus.approx_frequent_words,
    corpus.approx_neighbor_counts,
    similarity.approx_term_similarity,
]
ENDINGS = ["best of times", "worst of times", "age of wisdom", "age of foolishness"]
SENTENCE = " ".join(f"it was the {ending}" for ending in ENDINGS).split()
PHRASES = Counter(
    " ".join(SENTENCE[start : start + 5]) for start in range(len(SENTENCE) - 4)
)


@pytest.fixture(scope="module")
def on_sample(run_jobs, sample_dir):
    return run_jobs(sample_dir, [*SQL_BY_JOB, *APPROXIMATE_JOBS])


@pytest.fixture(scope="module")
def sentence_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sentence")
    lines = [f"{phrase}\t{count}\t1\t1" for phrase, count in PHRASES.items()]
    (data_dir / "phrases.txt").write_text(
        "\n".join(["ngram\tcount", *lines, "cut off"])
    )
    return append_parquet_files(
        data_dir,
        ngrams=[
            {"ngram": phrase, "ngram_count": count} for phrase, count in PHRASES.items()
        ],
        stop_words=[{"word": word} for word in ("it", "was", "the", "of")],
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_sample_data(on_sample, job):
    on_sample(job).assert_matches(SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_cases(run_jobs, odd_dir, job):
    run_jobs(odd_dir, SQL_BY_JOB)(job).assert_matches(SQL_BY_JOB[job])


def test_matches_sql_on_empty_corpus(run_jobs, empty_dir):
    jobs = [
        corpus.ranking_overlap,
        corpus.neighbor_count_histogram,
        similarity.similarity_workload_size,
    ]
    for job in jobs:
        run_jobs(empty_dir, jobs)(job).assert_matches(SQL_BY_JOB[job])


def test_worked_example_counts_and_stripes(run_jobs, sentence_dir):
    jobs = [
        corpus.ngram_word_summary,
        corpus.ngram_neighbor_summary,
        stripes.cooccurrence_stripes,
    ]
    totals, neighbors, term_stripes = (
        run_jobs(sentence_dir, jobs)(job).pandas() for job in jobs
    )
    assert (
        dict(zip(totals.word, totals.total)).items()
        >= {"was": 17, "times": 10, "foolishness": 1}.items()
    )
    assert (
        dict(zip(neighbors.word, neighbors.neighbors)).items()
        >= {"was": 9, "age": 7, "foolishness": 4}.items()
    )
    assert {
        term: " ".join(stripe)
        for term, stripe in zip(term_stripes.term, term_stripes.stripe)
    } == {
        "age": "foolishness times wisdom",
        "best": "times",
        "foolishness": "age",
        "times": "age best worst",
        "wisdom": "age",
        "worst": "times",
    }


def test_matrix_reads_columns_from_basis_file(spark, sentence_dir, tmp_path):
    (tmp_path / "basis.txt").write_text("['times', 'unseen', 'age']")
    matrix_df = stripes.cooccurrence_matrix(
        spark, sentence_dir, basis_file=f"{tmp_path}/basis.txt", vocabulary_size=3
    )
    assert sorted(collect_tuples(matrix_df)) == [
        (0, "times", [2]),
        (1, "age", [0]),
        (2, "wisdom", [2]),
    ]


def test_synonym_detection_from_text_files_resumes_after_failure(
    spark, sentence_dir, output_dir, monkeypatch
):
    options = {
        "ngram_files": f"{sentence_dir}/phrases.txt",
        "n_pairs": 2,
        "output_dir": output_dir,
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(similarity, "score_stripes", lambda *args: 1 / 0)
        similarity.synonym_detection(spark, sentence_dir, **options)
    pairs_df = similarity.synonym_detection(spark, sentence_dir, resume=True, **options)
    assert_same_rows(
        collect_tuples(pairs_df),
        [
            ("most", 1, "best", "worst", 1.0, 1.0, 1.0, 1.0),
            ("most", 2, "foolishness", "wisdom", 1.0, 1.0, 1.0, 1.0),
            ("least", 1, "age", "best", 3**-0.5, 1 / 3, 1.0, 0.5),
            ("least", 2, "age", "worst", 3**-0.5, 1 / 3, 1.0, 0.5),
        ],
    )
    assert OutputTable(spark, f"{output_dir}/stripes").latest().number == 1
    line_counts_df = OutputTable(spark, f"{output_dir}/line_counts").read()
    assert dict(collect_tuples(line_counts_df)) == {
        "ok": 18,
        "bad_count": 1,
        "too_few_fields": 1,
    }


def test_scoring_accepts_saved_or_exported_stripes(spark, run_jobs, odd_dir):
    get_run = run_jobs(
        odd_dir, [stripes.cooccurrence_stripes, stripes.stripe_text_roundtrip]
    )
    table_path = f"{get_run(stripes.cooccurrence_stripes).output_dir}/stripes"
    text_path = f"{get_run(stripes.stripe_text_roundtrip).output_dir}/stripe_text"
    for path in (table_path, text_path):
        scores_df = similarity.term_similarity_scores(
            spark, "unused", stripes_path=path
        )
        assert_matches_sql(scores_df, sql.TERM_SIMILARITY_SCORES, odd_dir)


def test_resume_rebuilds_when_input_files_or_sizes_change(
    spark, sentence_dir, tmp_path, output_dir
):
    def run_and_collect_terms(**sizes):
        options = {
            "ngram_files": f"{tmp_path}/phrases.txt",
            "output_dir": output_dir,
            "resume": True,
            **sizes,
        }
        return {
            row.term
            for row in stripes.cooccurrence_stripes(
                spark, sentence_dir, **options
            ).collect()
        }

    (tmp_path / "phrases.txt").write_text("red kite\t1")
    assert run_and_collect_terms() == {"red", "kite"}
    (tmp_path / "phrases.txt").write_text("blue jay\t9\njay walk\t1")
    assert run_and_collect_terms() == {"blue", "jay", "walk"}
    assert run_and_collect_terms(vocabulary_size=2) == {"blue", "jay"}


def test_text_files_and_ingested_table_match_corpus_results(
    spark, run_jobs, sentence_dir, output_dir
):
    text_path = f"{sentence_dir}/phrases.txt"
    corpus.ngram_file_ingest(
        spark, sentence_dir, ngram_files=text_path, output_dir=output_dir
    )
    jobs = [
        corpus.ngram_word_summary,
        corpus.ngram_neighbor_summary,
        stripes.cooccurrence_stripes,
    ]
    for job, path in [
        *((job, text_path) for job in jobs),
        (jobs[0], f"{output_dir}/ngrams"),
    ]:
        expected = collect_tuples(run_jobs(sentence_dir, jobs)(job).frame)
        assert_same_rows(
            collect_tuples(job(spark, sentence_dir, ngram_files=path)), expected
        )


def test_matrix_and_all_pairs_cosine_on_short_text(spark, deliver, output_dir):
    data_dir = deliver(
        posts=[{"body": "cats chase the mice"}], stop_words=[{"word": "the"}]
    )
    raw_text.window_stripes_from_text(spark, data_dir, output_dir=output_dir)
    matrix, cosines = (
        sorted(
            collect_tuples(
                job(spark, data_dir, stripes_path=f"{output_dir}/window_stripes")
            )
        )
        for job in (stripes.cooccurrence_matrix, similarity.basis_all_pairs_cosine)
    )
    assert matrix == [(0, "cats", [1]), (1, "chase", [0, 2]), (2, "mice", [1])]
    assert cosines == [
        ("cats", "chase", 0, 0),
        ("cats", "mice", 1, 1),
        ("chase", "mice", 0, 0),
    ]


def test_files_with_same_name_are_both_merged_and_not_reprocessed(
    spark, deliver, tmp_path, output_dir
):
    data_dir = deliver(ngrams=[])
    options = {"ngram_files": f"{tmp_path}/day*/part-*", "output_dir": output_dir}
    for day, total in (("day 1", 3), ("day 2", 6)):
        (tmp_path / day).mkdir()
        (tmp_path / day / "part-00000.gz").write_bytes(gzip.compress(b"kite\t3"))
        assert collect_tuples(
            incremental.word_count_merge(spark, data_dir, **options).select("total")
        ) == [(total,)]
        # Corrupted on purpose: reading this file again would fail.
        (tmp_path / day / "part-00000.gz").write_bytes(b"not a gzip file")


def test_ingest_routes_every_line_to_ngrams_or_rejected_lines(on_sample):
    run = on_sample(corpus.ngram_file_ingest)
    status_counts = Counter(run.pandas().status)
    assert len(run.saved("ngrams")) == status_counts.pop("ok")
    assert Counter(run.saved("rejected_lines").reason) == status_counts


def test_saved_lists_and_scores_preserve_sort_order(on_sample):
    run = on_sample(stripes.cooccurrence_stripes)
    vocabulary = run.saved("vocabulary")
    assert vocabulary["rank"].is_monotonic_increasing
    assert list(run.saved("basis").word) == list(vocabulary.word[-1000:])
    assert (
        list(run.saved("last_stripes").term)
        == sorted(run.pandas().term, reverse=True)[:3]
    )
    assert (
        on_sample(similarity.term_similarity_scores)
        .saved("term_scores")
        .cosine.is_monotonic_decreasing
    )


def test_lines_without_a_tab_are_counted(on_sample, sample_dir):
    counts = on_sample(documents.document_jaccard_top_pairs).saved(
        "document_line_counts"
    )
    lines = [line for (line,) in run_sql("FROM doc_lines", sample_dir)]
    assert counts.values.tolist() == [
        [len(lines), sum("\t" not in line for line in lines)]
    ]


@pytest.mark.parametrize(
    "job", [incremental.word_count_merge, incremental.stripe_merge], ids=job_name
)
def test_incremental_merge_counts_each_file_once(spark, deliver, output_dir, job):
    tables = make_edge_case_tables()
    deliver(ngrams=tables["ngrams"], stop_words=tables["stop_words"])
    for file_names in (["part-2.txt"], ["part-0.txt", "part-1.txt"], []):
        data_dir = deliver(
            ngram_lines=[
                row for row in tables["ngram_lines"] if row["file_name"] in file_names
            ]
        )
        merged_df = job(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(merged_df, SQL_BY_JOB[job], data_dir)


def test_neighbor_sample_is_exact_deterministic_and_about_one_percent(
    on_sample, sample_dir
):
    exact = dict(run_sql(sql.NEIGHBOR_COUNTS, sample_dir))
    sample = dict(on_sample(corpus.neighbor_count_sample).pandas().values)
    assert sample.items() <= exact.items()
    assert abs(len(sample) - len(exact) / 100) <= 5 * (len(exact) / 100) ** 0.5
    assert (
        dict(on_sample(corpus.ngram_neighbor_summary).saved("neighbor_sample").values)
        == sample
    )


def test_approx_neighbor_counts_are_within_tolerance(on_sample, sample_dir):
    exact = dict(run_sql(sql.NEIGHBOR_COUNTS, sample_dir))
    estimates = dict(on_sample(corpus.approx_neighbor_counts).pandas().values)
    assert estimates == pytest.approx(exact, rel=0.1)


def test_approx_frequent_words_are_within_tolerance(on_sample, sample_dir):
    exact = dict(run_sql(sql.CONTENT_WORD_TOTALS, sample_dir))
    top_words = on_sample(corpus.approx_frequent_words).pandas().sort_values("rank")
    tolerance = sum(exact.values()) / 50_000
    assert (
        list(top_words["rank"]) == list(range(1, 1001))
        and top_words.estimated_total.is_monotonic_decreasing
    )
    assert (
        top_words.estimated_total - top_words.word.map(exact)
    ).abs().max() <= tolerance
    assert (
        max(exact[word] for word in exact.keys() - set(top_words.word))
        <= top_words.word.map(exact).min() + 2 * tolerance
    )
    assert top_words.estimated_vocabulary_size.unique() == pytest.approx(
        [len(exact)], rel=0.05
    )


def test_approx_similarity_finds_highly_similar_pairs(on_sample):
    key_cols = ["term_a", "term_b"]
    exact = (
        on_sample(similarity.term_similarity_scores).pandas().set_index(key_cols).cosine
    )
    estimates = (
        on_sample(similarity.approx_term_similarity)
        .pandas()
        .set_index(key_cols)
        .estimated_cosine
    )
    assert estimates.between(0.5, 1).all()
    assert exact[exact >= 0.7].index.isin(estimates.index).mean() >= 0.9
    assert ((estimates - exact[estimates.index]).abs() <= 0.2).mean() >= 0.9
