"""Test that output tables stay consistent across failed writes and many incremental writes."""

import os

import pyarrow.parquet as pq
import pytest

from quadrille.runtime import create_local_df
from quadrille.sources import outputs
from quadrille.sources.files import FileSystem
from quadrille.sources.outputs import IncrementalTable, Outputs, OutputTable
from tests.support import collect_tuples


def test_failed_write_or_validation_preserves_existing_table(spark, output_dir):
    table = OutputTable(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(1, 2), check=lambda df: 1 / 0)
    assert collect_tuples(table.read()) == [(0,)]
    table.replace(spark.range(2, 3))
    assert collect_tuples(table.read()) == [(2,)]


def test_parquet_readers_see_only_latest_data_after_overwrite(spark, output_dir):
    for n_rows in (3, 2):
        Outputs(spark, output_dir).save("numbers", spark.range(n_rows))
    assert (
        spark.read.parquet(f"{output_dir}/numbers").count()
        == len(pq.read_table(f"{output_dir}/numbers"))
        == 2
    )


def test_interrupted_swap_is_rolled_forward(spark, output_dir, monkeypatch):
    def rename_then_fail(fs, source, target, original_rename=FileSystem.rename):
        original_rename(fs, source, target)
        raise OSError("stopped by the test")

    OutputTable(spark, output_dir).replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", rename_then_fail)
        OutputTable(spark, output_dir).replace(spark.range(1, 2))
    assert collect_tuples(OutputTable(spark, output_dir).read()) == [(1,)]


def test_preserves_unmanaged_and_previous_run_directories(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "WRITES_PER_MERGE", 2)
    for _ in range(2):
        IncrementalTable(spark, output_dir).add(spark.range(1))
    with pytest.raises(FileExistsError):
        OutputTable(spark, str(tmp_path)).replace(spark.range(1))
    assert (
        len(os.listdir(output_dir))
        == 2
        == IncrementalTable(spark, output_dir).read().count()
    )


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["append", "upsert"])
def test_incremental_table_compaction_preserves_rows(
    spark, output_dir, monkeypatch, keys
):
    monkeypatch.setattr(outputs, "WRITES_PER_MERGE", 2)
    table = IncrementalTable(spark, output_dir, keys)
    rows = [(batch_id % 4, batch_id) for batch_id in range(1, 8)]
    for key, batch_id in rows:
        source_df = spark.sql(f"SELECT 'file{batch_id}' AS file_name")
        table.add(
            create_local_df(spark, [(key, batch_id)], "key int, write int"),
            sources=source_df,
            tag=batch_id,
        )
        assert (len(table.folders()), table.latest().tag) == (
            batch_id.bit_count(),
            batch_id,
        )
        assert len(os.listdir(output_dir)) == batch_id.bit_count()
    assert sorted(collect_tuples(table.read())) == sorted(
        dict(rows).items() if keys else rows
    )
    assert sorted(collect_tuples(table.sources())) == [
        (f"file{batch_id}",) for _, batch_id in rows
    ]


def test_resume_rebuilds_step_when_input_changes(spark, output_dir):
    def run_downstream_step(value):
        resumed = Outputs(spark, output_dir, resume=True)
        return collect_tuples(
            resumed.step(
                "second", lambda: spark.sql(f"SELECT {value} AS value"), after="first"
            )
        )

    Outputs(spark, output_dir).save("first", spark.range(1))
    assert run_downstream_step(1) == run_downstream_step(2) == [(1,)]
    Outputs(spark, output_dir).save("first", spark.range(1))
    assert run_downstream_step(3) == [(3,)]
