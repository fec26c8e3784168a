"""Cluster-safe runtime helpers: reliable checkpoints and size-checked broadcasts and collects."""

from __future__ import annotations

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="quadrille-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/quadrille-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Row]:
    """Return a :func:`checkpoint` of ``rows`` and the given SQL aggregates computed over it."""
    rows = checkpoint(rows)
    return rows, rows.selectExpr(*agg_exprs).first()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize large data like :func:`checkpoint`, but as Parquet for column pruning and filter pushdown."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores:
        return df.repartition(num_cores)
    return df


def compute_task_count(
    spark: SparkSession, work: float, least_per_task: float, most_per_task: float
) -> int:
    """Return the task count for ``work`` units, capped at the core count unless tasks would be too large."""
    preferred_tasks = min(
        math.ceil(work / least_per_task), spark.sparkContext.defaultParallelism
    )
    return max(1, preferred_tasks, math.ceil(work / most_per_task))


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known maximum row count is small enough; otherwise add no hint."""
    return broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def broadcast_or_shuffle(rows: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast like :func:`broadcast_if_small`, but force a sort-merge join above the threshold.

    Spark could otherwise broadcast either side based on file or shuffle size, which can be far below in-memory size.
    """
    return broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows.hint("merge")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or fitted values, embedded in the query plan to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so the cluster stays busy while one of them waits."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
