"""Streaming jobs match the batch result regardless of micro-batch boundaries, arrival order and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from quadrille.plans.flights.predictors import FOREST_MODEL_NAME, delay_forest_scores
from quadrille.sources.outputs import IncrementalTable
from quadrille.sources.tables import read_table
from quadrille.streaming import flights, sql, topics, words
from quadrille.streaming.copies import drop_local_duplicates
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    append_parquet_files,
    assert_matches_sql,
    assert_same_rows,
    job_name,
    collect_tuples,
    get_sql_by_job,
)

SOURCE_TABLES_BY_JOB = {
    flights.stream_weather_alerts: ["flights", "weather_reports"],
    flights.stream_hourly_delays: ["flights"],
    topics.stream_topic_scoring: ["posts"],
    words.stream_word_counts: ["ngram_lines"],
}
SQL_BY_JOB = get_sql_by_job(sql, SOURCE_TABLES_BY_JOB)


@pytest.fixture(scope="module")
def after_restarts(spark, tmp_path_factory):
    """Run each job on one file, then restart it on two more. Map each job to a future of (result, data_dir)."""

    def run_with_restart(job, data_dir):
        tables = make_edge_case_tables()
        append_parquet_files(
            data_dir,
            posts=[post for post in tables["posts"] if post["subset"] == "train"],
        )
        tables["posts"] = [
            post for post in tables["posts"] if post["subset"] != "train"
        ]
        for parts in ([0], [1, 2]):
            for part in parts:
                append_parquet_files(
                    data_dir,
                    **{
                        name: tables[name][part::3]
                        for name in SOURCE_TABLES_BY_JOB[job]
                    },
                )
            result = job(
                spark, str(data_dir), files_per_batch=1, output_dir=f"{data_dir}/output"
            )
        return result, data_dir

    with ThreadPoolExecutor() as pool:
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp("feed"))
            for job in SOURCE_TABLES_BY_JOB
        }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_sample_data(run_jobs, sample_dir, job):
    run_jobs(sample_dir, SQL_BY_JOB)(job).assert_matches(SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_handles_late_and_duplicate_rows_across_restarts(after_restarts, job):
    result, data_dir = after_restarts[job].result()
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize(
    "job", [words.stream_word_counts, flights.stream_weather_alerts], ids=job_name
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, deliver, output_dir, monkeypatch, job
):
    tables = make_edge_case_tables()
    original_add = IncrementalTable.add

    def add_then_fail(table, df, **options):
        original_add(table, df, **options)
        raise OSError("stopped by the test")

    data_dir = deliver(
        **{name: tables[name][::2] for name in SOURCE_TABLES_BY_JOB[job]}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(IncrementalTable, "add", add_then_fail)
        job(spark, data_dir, output_dir=output_dir)
    deliver(**{name: tables[name][1::2] for name in SOURCE_TABLES_BY_JOB[job]})
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir), SQL_BY_JOB[job], data_dir
    )


def test_word_counts_from_initially_empty_text_directory(spark, tmp_path, output_dir):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    options = {"ngram_files": str(input_dir), "output_dir": output_dir}
    assert collect_tuples(words.stream_word_counts(spark, "unused", **options)) == []
    (input_dir / "first.txt").write_text("Red red kite\t3\t1\t1\nno count\n")
    assert sorted(
        collect_tuples(words.stream_word_counts(spark, "unused", **options))
    ) == [("kite", 1, 3), ("red", 2, 6)]


def test_late_row_adds_only_its_own_day_range_to_scan(spark):
    daily_df = spark.range(1_000).selectExpr(
        "id AS day", f"id * {flights.DAY} + {flights.DAY // 2} AS at"
    )
    scanned_df = daily_df.filter(
        flights.build_day_range_filter(
            daily_df.filter("day IN (3, 900, 901)"), flights.DAY
        )
    )
    assert sorted(row.day for row in scanned_df.collect()) == [
        2,
        3,
        4,
        899,
        900,
        901,
        902,
    ]


def test_reads_partitioned_source(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "flights").write.partitionBy("origin").parquet(
        f"{tmp_path}/flights.parquet"
    )
    assert_matches_sql(
        flights.stream_hourly_delays(spark, str(tmp_path)),
        sql.STREAM_HOURLY_DELAYS,
        tiny_dir,
    )


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        words.stream_word_counts(spark, str(tmp_path))


def test_streaming_delay_scores_match_batch_scores(
    spark, deliver, output_dir, run_jobs, sample_dir
):
    training_run = run_jobs(sample_dir, [delay_forest_scores])(delay_forest_scores)
    shutil.copytree(
        f"{training_run.output_dir}/{FOREST_MODEL_NAME}",
        f"{output_dir}/{FOREST_MODEL_NAME}",
    )
    records = make_edge_case_tables()["flight_features"]
    for part in range(2):
        data_dir = deliver(flight_features=records[part::2])
        streamed_df = flights.stream_delay_scoring(
            spark, data_dir, output_dir=output_dir
        )
    batch_df = delay_forest_scores(spark, data_dir, output_dir=output_dir, resume=True)
    assert_same_rows(
        collect_tuples(streamed_df.select("record_id", "probability", "alert")),
        collect_tuples(
            batch_df.selectExpr("record_id", "probability", "prediction = 1")
        ),
    )


def test_hot_key_is_deduplicated_within_each_partition(spark, scattered):
    records_df = spark.range(0, 300, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, -1, id) AS record_id"
    )
    deduplicated_ids = [
        record_id
        for (record_id,) in collect_tuples(
            drop_local_duplicates(records_df, "record_id")
        )
    ]
    assert sorted(deduplicated_ids) == [-1, -1, *(i for i in range(300) if i % 3)]
