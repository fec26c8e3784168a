"""Approximate word statistics whose shuffle size does not grow with the number of distinct pairs or words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from quadrille.runtime import register_module_by_value

register_module_by_value(__name__)

# A task compacts its buffered rows into a summary when they exceed this multiple of the number of counters.
BUFFER_FACTOR = 8


def estimate_distinct_count(column: Column | str, precision: int) -> Column:
    """Estimate the distinct count using HyperLogLog, with a standard error of about ``1 / sqrt(2 ** precision)``.

    Sketches start in list mode, so they stay small and exact for the many low-cardinality groups.
    """
    return hll_sketch_estimate(hll_sketch_agg(column, precision))


def find_heavy_hitters(occurrences: DataFrame, n_counters: int) -> DataFrame:
    """Return ``(word, estimated_total)`` for the words with the highest total weight in ``(word, weight)`` rows.

    Each task keeps a weighted Misra-Gries summary of at most ``n_counters`` words, and the summaries
    are merged by summing (Agarwal et al. 2012). Estimates never overcount, and undercount by less than
    the total weight divided by ``n_counters``; any omitted word's total is below that bound. Spark's
    built-in ``approx_top_k`` does not support weights.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > BUFFER_FACTOR * n_counters:
                buffer = _build_misra_gries_summary(buffer, n_counters)
        if buffer:
            yield from _build_misra_gries_summary(buffer, n_counters)

    summaries = occurrences.select("word", "weight").mapInArrow(
        summarize_partition, "word string, weight bigint"
    )
    return summaries.groupBy("word").agg(F.sum("weight").alias("estimated_total"))


def _build_misra_gries_summary(
    batches: list[pa.RecordBatch], n_counters: int
) -> list[pa.RecordBatch]:
    """Keep the top ``n_counters`` words by total weight, subtracting the largest evicted weight from each."""
    table = pa.Table.from_batches(batches)
    totals = table.group_by("word", use_threads=False).aggregate([("weight", "sum")])
    words = totals["word"]
    weights = totals["weight_sum"].to_numpy()
    if len(weights) > n_counters:
        order = np.argpartition(-weights, n_counters)
        words = words.take(order[:n_counters])
        weights = weights[order[:n_counters]] - weights[order[n_counters]]
    return pa.table([words, weights], schema=table.schema).to_batches()
