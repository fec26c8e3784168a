"""Helpers for running jobs and comparing their results with DuckDB and with plain Python."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.sources.outputs import OutputTable
from quadrille.sources.schemas import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
}


class Run:
    """A completed job run, with access to its result and output tables."""

    def __init__(self, spark, job, data_dir, output_dir):
        options = (
            {"output_dir": output_dir}
            if "output_dir" in (job.__kwdefaults__ or {})
            else {}
        )
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.frame = job(spark, data_dir, **options)
        self.table = self.frame.toArrow()

    def pandas(self):
        return self.table.to_pandas()

    def saved(self, table_name):
        return saved(self.spark, self.output_dir, table_name)

    def assert_matches(self, sql, tolerance=1e-9):
        _assert_matches(self.frame.dtypes, self.table, sql, self.data_dir, tolerance)


def job_name(job):
    return job.__name__


def get_sql_by_job(sql_module, jobs):
    """Map each job to its SQL statement in ``sql_module``, skipping jobs that have none."""
    return {
        job: sql
        for job in jobs
        if (sql := getattr(sql_module, job.__name__.upper(), None))
    }


def append_parquet_files(data_dir, **tables):
    """Append row dicts to each named table as one Parquet file. Missing columns are written as null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(sql, data_dir):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_tuples(df):
    """Collect a DataFrame's rows as a list of tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def saved(spark, output_dir, table_name):
    """Read a table that a job overwrote into a pandas DataFrame, preserving file order."""
    return pq.read_table(
        OutputTable(spark, f"{output_dir}/{table_name}").folder()
    ).to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir, tolerance=1e-9):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    _assert_matches(df.dtypes, df.toArrow(), sql, data_dir, tolerance)


def pairwise_auc(labels, scores):
    """Compute the area under the ROC curve by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _assert_matches(dtypes, table, sql, data_dir, tolerance):
    connection = connect_duckdb(data_dir)
    sql_result = connection.sql(sql)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in dtypes] == list(
        zip(sql_result.columns, sql_result.types)
    )
    order_by = ", ".join(
        f'"{name}"'
        for name, dtype in sorted(dtypes, key=lambda column: column[1] == "double")
    )
    actual, expected = (
        pa.table(relation.order(order_by))
        for relation in (connection.from_arrow(table), sql_result)
    )
    assert len(actual) == len(expected)
    for name, dtype in dtypes:
        if dtype == "double":
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
