"""Tests for the jobs and the corpus pipeline on sample tables, synthetic edge cases and empty inputs."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from quadrille.llm import jobs, sql
from quadrille.llm.tables import TABLE_SCHEMAS, read_corpus_table
from quadrille.runtime import create_local_df, stage
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import make_low_quality_text, make_language_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    collect_tuples,
    get_sql_by_job,
)

SQL_BY_JOB = get_sql_by_job(
    sql,
    [jobs.benchmark_contamination, jobs.nearest_embeddings, jobs.near_duplicate_groups],
)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def write_data_dir(spark, path, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    result = (
        jobs.document_languages(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir):
    result = (
        jobs.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.predicted == result.quality)[result.held_out].groupby(
        result.quality
    ).mean().min() > 0.9


def test_sharding_preserves_all_texts_without_python_udfs(spark, sample_dir, capsys):
    shards = jobs.document_shards(spark, sample_dir)
    docs = table(sample_dir, "documents")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert_same_rows(
        collect_tuples(shards.select("doc_id", "size", "text_crc32")), expected
    )
    shards.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_page_texts_match_article_content(spark, sample_dir):
    for page in (
        jobs.page_texts(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "pages"))
        .itertuples()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert page.n_chars == len(page.text)


def test_token_counts_flag_long_documents(spark, sample_dir):
    tokenizer_path(jobs.COUNTING_TOKENIZER)
    result = (
        jobs.document_token_counts(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert result.n_bytes.tolist() == [len(text.encode()) for text in result.text]
    assert (
        result.over_limit == (result.n_tokens > 4096)
    ).all() and result.over_limit.any()


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    clean_texts = {n: make_language_text("aa", 200, n) for n in range(40)}
    benchmark_text = make_language_text("aa", 30, "item")
    unique_text = make_language_text("aa", 150, "own")
    texts = (
        clean_texts
        | {n: make_low_quality_text(200, n) for n in range(40, 60)}
        | {60: None, 61: "", None: clean_texts[3]}
    )
    texts |= {
        70: clean_texts[0],
        71: clean_texts[1] + " kaki",
        80: unique_text + " " + " ".join(clean_texts[2].split()[:80]),
        90: benchmark_text,
    }
    data_dir = write_data_dir(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in [*texts.items(), (5, clean_texts[5])]
        ],
        labels=[(doc_id, int(doc_id < 40), None) for doc_id in range(60)],
        benchmark=[(1, benchmark_text)],
    )
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    id_diffs_by_stage = {}
    for name, apply_stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = stage(apply_stage(spark, docs, data_dir))
        assert (
            result.dtypes == docs.dtypes
            and result.select(CONFLICTING_COLUMNS).distinct().count() == 1
        )
        docs, id_diffs_by_stage[name] = (
            result,
            {row.doc_id for row in result.collect()} ^ clean_texts.keys(),
        )
    assert list(id_diffs_by_stage.values()) == [
        {None, 70, 71, 80, 90},
        {80, 90},
        {80, 90},
        {80},
    ]
    assert docs.where("n_chars <> length(text)").isEmpty()
    tokens_by_doc = {}
    for sequence in corpus_pipeline.run_pipeline(spark, data_dir).collect():
        for piece in sequence.pieces:
            token_ids = np.frombuffer(sequence.input_ids, "<u4")[piece.offset :][
                : piece.length
            ].tolist()
            tokens_by_doc.setdefault(piece.doc_id, []).extend(
                enumerate(token_ids, piece.start)
            )
    decoded = {
        doc_id: tokenizer.decode([token for _, token in sorted(indexed_tokens)[:-1]])
        for doc_id, indexed_tokens in tokens_by_doc.items()
    }
    assert decoded == clean_texts | {80: unique_text + " "}


def test_pipeline_without_documents(spark, tmp_path):
    tokenizer_path(jobs.PACKING_TOKENIZER)
    assert (
        collect_tuples(
            corpus_pipeline.run_pipeline(spark, write_data_dir(spark, tmp_path))
        )
        == []
    )
