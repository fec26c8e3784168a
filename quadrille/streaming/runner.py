"""Write a stream to an output table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from quadrille.session import get_local_mode_conf, set_if_unset
from quadrille.sources.outputs import UNTAGGED, IncrementalTable

FILES_PER_BATCH = 1_000
# State never expires, so store it on disk with RocksDB unless the session is configured otherwise.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the :data:`STATE_STORE_CONF` defaults. Queries started in the block keep their own copy."""
    applied_keys = set_if_unset(spark, STATE_STORE_CONF | get_local_mode_conf(spark))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def write_batch_idempotently(
    table: IncrementalTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch, unless a previous run wrote it and stopped before committing its checkpoint."""
    latest = table.latest()
    if latest is None or latest.tag < batch_id:
        table.add(batch_df, tag=batch_id)
    elif latest.tag == batch_id:
        # Stateful operators only commit their state for a batch if the batch is evaluated.
        batch_df.write.format("noop").mode("append").save()
    else:
        raise RuntimeError(
            f"{table.path} is ahead of its stream, whose checkpoint must have been lost."
        )


def write_stream_to_table(
    table: IncrementalTable,
    stream_df: DataFrame,
    poll_seconds: int | None,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch's new or updated rows, write them, and return the table's contents."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _use_rocksdb_state_store(table.spark):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch_idempotently(
                    table, transform(batch_df, batch_id), batch_id
                )
            )
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.latest():
        # No input files have arrived yet. Write an empty batch so readers can find the table and its schema.
        write_batch_idempotently(
            table,
            transform(table.spark.createDataFrame([], stream_df.schema), UNTAGGED),
            UNTAGGED,
        )
    return table.read()
