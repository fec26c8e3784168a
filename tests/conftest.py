"""Shared fixtures: the Spark session, sample data directories, and per-test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from quadrille.session import build_session
from quadrille.sources.schemas import SCHEMAS
from tests.odd_rows import make_edge_case_tables
from tests.support import Run, append_parquet_files

# Limit JIT compilation: short runs on small datasets spend more time compiling code than running it.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quadrille-tests",
        "local[8]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes code that applies the session time zone to UTC timestamps.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def run_jobs(spark, tmp_path_factory):
    """``run_jobs(data_dir, jobs)`` runs jobs concurrently and returns a function mapping a job to its :class:`Run`.

    Each job runs once per session and data directory. If it fails, the error is raised in the tests that look it up.
    """
    futures = {}

    def run_all(data_dir, jobs):
        with ThreadPoolExecutor(6) as pool:
            for job in jobs:
                if (data_dir, job) not in futures:
                    output_dir = str(tmp_path_factory.mktemp(job.__name__))
                    futures[data_dir, job] = pool.submit(
                        Run, spark, job, data_dir, output_dir
                    )
        return lambda job: futures[data_dir, job].result()

    return run_all


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """``deliver(table=[row dicts], ...)`` appends a Parquet file to each table and returns the data directory."""
    return lambda **tables: append_parquet_files(tmp_path / "data", **tables)


@pytest.fixture
def configure(spark):
    """``configure({key: value})`` overrides the session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered(configure):
    """Simulate large inputs on small data: multiple shuffle partitions and multiple Arrow batches per task."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
