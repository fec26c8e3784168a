"""Point-in-time aggregates over trailing windows, per key.

A trailing operator takes *probes*, ``(*keys, at)``, and *events*, which also have value columns; ``at`` is
an integer timestamp. It returns one row per distinct probe, to be joined back on ``(*keys, at)``.
Rows with a null key or timestamp are ignored.

To avoid a range join, probes and events are unioned into one timeline per key, which is pre-aggregated
by timestamp and then partitioned into time buckets. A task therefore sees at most one bucket's
distinct timestamps for a key, even if that key is skewed enough to hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when, zeroifnull

from quadrille.functions.times import truncate_to_period

# Each bucket spans this many windows, so that few rows need to be replicated into the next bucket.
WINDOWS_PER_BUCKET = 24
# Larger values use a separate running total, as they would cause floating-point precision loss in all later sums.
LARGE_VALUE_THRESHOLD = 100_000


def compute_trailing_sums(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    spans: Mapping[str, int],
) -> DataFrame:
    """Compute sums and counts of the non-null values in ``(at - duration, at]`` for each named span.

    The output columns are ``sum_VALUE_SPAN``, ``n_VALUE_SPAN`` and ``last_VALUE_SPAN``, the timestamp
    of the latest value. Sums and counts are differences of running totals, which take linear time,
    whereas a sliding window frame would be recomputed for every row.
    """
    agg_templates = {
        "sum": f"sum({{0}}) FILTER (WHERE abs({{0}}) <= {LARGE_VALUE_THRESHOLD})",
        "outliers": f"sum({{0}}) FILTER (WHERE abs({{0}}) > {LARGE_VALUE_THRESHOLD})",
        "n": "count({0})",
    }
    agg_exprs = [
        expr(f"{sql.format(value)} AS {name}_{value}")
        for value in value_columns
        for name, sql in agg_templates.items()
    ]
    timeline = (
        build_timeline(probes, events, keys)
        .groupBy(*keys, "at")
        .agg(F.max("asked").alias("asked"), *agg_exprs)
    )
    bucketed = with_time_buckets(timeline, max(spans.values()))
    window = Window.partitionBy("bucket", *keys).orderBy("at")

    def sum_over_span(column: str, duration: int) -> Column:
        frames = (
            window.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -duration)
        )
        total_at_end, total_at_start = (
            zeroifnull(F.sum(column).over(frame)) for frame in frames
        )
        return total_at_end - total_at_start

    output_columns = {}
    for value in value_columns:
        last_event_time = expr(f"max(IF(n_{value} > 0, at, NULL))").over(window)
        for span, duration in spans.items():
            output_columns[f"sum_{value}_{span}"] = sum_over_span(
                f"sum_{value}", duration
            ) + sum_over_span(f"outliers_{value}", duration)
            output_columns[f"n_{value}_{span}"] = sum_over_span(f"n_{value}", duration)
            output_columns[f"last_{value}_{span}"] = when(
                last_event_time > col("at") - duration, last_event_time
            )
    return (
        bucketed.withColumns(output_columns)
        .filter("asked")
        .select(*keys, "at", *output_columns)
    )


def build_timeline(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union events and probes, flagging probes as ``asked`` and dropping rows with a null key or timestamp."""
    flagged_probes = probes.selectExpr(*keys, "at", "true AS asked")
    timeline = events.selectExpr("*", "false AS asked").unionByName(
        flagged_probes, allowMissingColumns=True
    )
    return timeline.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*keys, "at"))
    )


def with_time_buckets(timeline: DataFrame, reach: int) -> DataFrame:
    """Add ``bucket``. Rows within ``reach`` of a bucket's end are replicated into the next with ``asked = false``."""
    bucket_width = WINDOWS_PER_BUCKET * reach
    source_bucket, last_bucket = (
        truncate_to_period(col("at") + offset, bucket_width) for offset in (0, reach)
    )
    replicated = timeline.withColumn(
        "bucket", explode(sequence(source_bucket, last_bucket, lit(bucket_width)))
    )
    return replicated.withColumn(
        "asked", col("asked") & (col("bucket") == source_bucket)
    )
