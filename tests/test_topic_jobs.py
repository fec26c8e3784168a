"""Test exact topic jobs against reference SQL, and fitted models by their scores on held-out posts."""

import numpy as np
import pytest

from quadrille.jobs import JOB_GROUPS
from quadrille.plans.topics import features, sql
from quadrille.sources.outputs import OutputTable
from tests.support import job_name, run_sql, get_sql_by_job

SQL_BY_JOB = get_sql_by_job(sql, JOB_GROUPS["topic classification"])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_cases(run_jobs, odd_dir, job):
    run_jobs(odd_dir, SQL_BY_JOB)(job).assert_matches(SQL_BY_JOB[job])


def test_count_vectors_match_term_counts_and_include_empty_posts(
    spark, run_jobs, odd_dir
):
    run = run_jobs(odd_dir, [features.bag_of_words])(features.bag_of_words)
    counts = run.pandas()
    vectors = OutputTable(spark, f"{run.output_dir}/count_vectors").read().collect()
    assert [(len(vectors),)] == run_sql("SELECT count(*) FROM posts", odd_dir)
    for post in vectors:
        post_counts = counts[counts.post_id == post.post_id]
        assert post.counts.size == counts.term.nunique()
        assert dict(zip(post.counts.indices, post.counts.values)) == dict(
            zip(post_counts.term_index, post_counts.occurrences)
        )
