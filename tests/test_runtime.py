"""Test the checkpoint, broadcast and collect safeguards, and the query plans that jobs produce."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from quadrille import runtime
from quadrille.operators.preparation import split_by_year
from quadrille.plans.flights.reports import diverted_delay_report
from quadrille.plans.synonyms.corpus import ngram_word_summary
from quadrille.plans.topics.features import vocabulary_report, word_bigram_counts
from quadrille.sources.tables import read_table


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.new_scratch_path(session, "label").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_cluster_session({}))


def test_broadcasts_only_within_row_limit(spark, scattered):
    def get_join_plan(max_rows):
        return get_query_plan(
            spark.range(9).join(
                runtime.broadcast_if_small(spark.range(3), max_rows), "id"
            )
        )

    assert "Broadcast" in get_join_plan(3) and "Broadcast" not in get_join_plan(
        runtime.MAX_BROADCAST_ROWS + 1
    )


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="numbers"):
        runtime.collect_bounded(spark.range(4), 3, "numbers")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    report_plan = get_query_plan(diverted_delay_report(spark, tiny_dir))
    assert "EqualTo(dep_del15,1.0)" in report_plan and "tail_num" not in report_plan
    assert "EqualTo(subset,train)" in get_query_plan(
        word_bigram_counts(spark, tiny_dir)
    )
    split_df = split_by_year(
        read_table(spark, tiny_dir, "flight_features"), "utc2h", 2017
    )
    assert "LessThan(utc2h,2019-01-01" in get_query_plan(split_df)


@pytest.mark.parametrize("job", [ngram_word_summary, vocabulary_report])
def test_summaries_avoid_global_sorts_cross_joins_and_python_udfs(spark, tiny_dir, job):
    assert not re.search(
        "rangepartitioning|Cartesian|NestedLoop|Python",
        get_query_plan(job(spark, tiny_dir)),
    )
