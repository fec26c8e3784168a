"""Deduplicate records in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key``, a non-null integer column, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so it would shuffle every duplicate of a
    record to a single task. Deduplicating map-side first limits that skew.
    """
    return drop_local_duplicates(stream, key).dropDuplicates([key])


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Drop records whose key already appeared in the current or previous Arrow batch, without a shuffle.

    A hot key that appears in every batch is emitted once per task, and each task retains only
    one batch's keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = np.empty(0, np.int64)
        for batch in batches:
            keys, first_indexes = np.unique(batch[key], return_index=True)
            yield batch.take(
                first_indexes[~np.isin(keys, previous_keys, assume_unique=True)]
            )
            previous_keys = keys

    return df.mapInArrow(deduplicate_batches, df.schema)
