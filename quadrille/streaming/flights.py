"""Streaming delay metrics, weather alerts and delay scores for flight feeds with duplicate and late records."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from quadrille.functions.times import (
    MICROS_PER_HOUR,
    from_epoch_micros,
    to_epoch_micros,
    truncate_to_period,
)
from quadrille.operators.joins import rebalance_for_join, union_all
from quadrille.operators.preparation import is_in_year_range
from quadrille.operators.trailing import compute_trailing_sums
from quadrille.plans.flights.features import LEAD_HOURS
from quadrille.plans.flights.inputs import LAST_TRAINING_YEAR
from quadrille.plans.flights.predictors import (
    load_or_train_forest,
    with_delay_probability,
)
from quadrille.runtime import checkpoint, collect_bounded
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import HAZARDS
from quadrille.sources.tables import stream_table
from quadrille.streaming.copies import deduplicate_stream
from quadrille.streaming.runner import (
    FILES_PER_BATCH,
    write_batch_idempotently,
    write_stream_to_table,
)

DAY = 24 * MICROS_PER_HOUR
# Upper bound on the number of distinct days in the valid timestamp range.
MAX_DAYS = 4_000_000
MAX_DAY_RANGES = 32


def stream_hourly_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert flight, cancellation and delay metrics per airport and hour into ``hourly_delays``.

    Flights are deduplicated regardless of how far apart the duplicates arrive. Late flights update their hour's row.
    """
    flights = (
        stream_table(spark, data_dir, "flights", files_per_batch)
        .filter("utc IS NOT NULL")
        .withColumn(
            "hour_start",
            from_epoch_micros(
                truncate_to_period(to_epoch_micros("utc"), MICROS_PER_HOUR)
            ),
        )
        .select(
            "flight_id", "origin", "hour_start", "cancelled", "dep_del15", "dep_delay"
        )
    )
    hourly_delays = (
        deduplicate_stream(flights, "flight_id")
        .groupBy("origin", "hour_start")
        .agg(
            expr("count(*) AS n_flights"),
            expr("count_if(cancelled = 1) AS n_cancelled"),
            expr("count_if(dep_del15 = 1) AS n_delayed"),
            expr("avg(dep_delay) AS mean_dep_delay"),
        )
    )
    table = Outputs(spark, output_dir).growing_table(
        "hourly_delays", ["origin", "hour_start"]
    )
    return write_stream_to_table(table, hourly_delays, poll_seconds)


def stream_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 2,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert flights whose origin reported a hazard before the cutoff into ``weather_alerts``.

    Either feed may lag the other by any amount. A stream-stream join would pair every flight with
    every report in its time window. Instead, both feeds are appended to ``alert_timeline``, and each
    micro-batch recomputes only the affected airports and hours.
    """
    outputs = Outputs(spark, output_dir)
    lookback_micros = lookback_hours * MICROS_PER_HOUR
    flights = stream_table(spark, data_dir, "flights", files_per_batch).select(
        "origin",
        (to_epoch_micros("utc") - LEAD_HOURS * MICROS_PER_HOUR).alias("at"),
        "flight_id",
    )
    hazards = (
        stream_table(spark, data_dir, "weather_reports", files_per_batch)
        .filter(f"1 IN ({', '.join(HAZARDS.values())})")
        .select(
            col("airport").alias("origin"),
            to_epoch_micros("observed_utc").alias("at"),
            "report_id",
        )
    )
    events = union_all([flights, hazards]).dropna(subset=["origin", "at"])
    timeline = outputs.growing_table("alert_timeline")

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = checkpoint(batch_df.distinct())
        write_batch_idempotently(
            timeline, batch_df.sortWithinPartitions("at"), batch_id
        )
        return _recompute_affected_alerts(
            batch_df,
            timeline.read().filter(
                build_day_range_filter(batch_df, 2 * lookback_micros)
            ),
            lookback_micros,
        )

    return write_stream_to_table(
        outputs.growing_table("weather_alerts", ["flight_id"]),
        events,
        poll_seconds,
        process_batch,
    )


def build_day_range_filter(batch_df: DataFrame, reach: int) -> str:
    """Build a Parquet pushdown predicate on ``at`` for the days within ``reach`` microseconds of any batch row.

    A late row adds only its own days to the scan. Above ``MAX_DAY_RANGES`` ranges, the closest ones are merged.
    """
    days_expr = f"explode(sequence(floor((at - {reach}) / {DAY}), floor((at + {reach}) / {DAY}))) AS day"
    days = sorted(
        row.day
        for row in collect_bounded(
            batch_df.selectExpr(days_expr).distinct(), MAX_DAYS, "days in a batch"
        )
    )
    gaps = nlargest(MAX_DAY_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0])
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps if gap[1] - gap[0] > 1 for day in gap),
            *days[-1:],
        ]
    )
    predicates = [
        f"at >= {first * DAY} AND at < {(last + 1) * DAY}"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return " OR ".join(predicates) or "false"


def _recompute_affected_alerts(
    batch_df: DataFrame, timeline: DataFrame, lookback_micros: int
) -> DataFrame:
    """Recompute the alerts for all flights that ``batch_df`` may affect.

    Time is bucketed into periods of one lookback. An event can affect flights in the same or the next
    period, whose reports may fall one period earlier. Rows are deduplicated across batches.
    """
    period = truncate_to_period(col("at"), lookback_micros)

    def get_affected_events(id_col: str, periods_back: int) -> DataFrame:
        periods = sequence(
            period - periods_back * lookback_micros,
            period + lookback_micros,
            lit(lookback_micros),
        )
        affected_keys = batch_df.select(
            "origin", explode(periods).alias("period")
        ).distinct()
        events = timeline.filter(f"{id_col} IS NOT NULL").withColumn("period", period)
        return events.join(
            rebalance_for_join(affected_keys), ["origin", "period"], "left_semi"
        ).distinct()

    flights = get_affected_events("flight_id", 0)
    reports = get_affected_events("report_id", 1).selectExpr(
        "origin", "at", "1 AS report"
    )
    return (
        flights.join(
            compute_trailing_sums(
                flights, reports, ["origin"], ["report"], {"recent": lookback_micros}
            ),
            ["origin", "at"],
        )
        .filter("n_report_recent > 0")
        .select(
            "flight_id",
            "origin",
            col("n_report_recent").alias("n_reports"),
            from_epoch_micros(col("last_report_recent")).alias("last_observed_utc"),
        )
    )


def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and score incoming records dated after the training years, appending them to ``delay_scores``.

    The first run trains and saves the ``delay_forest`` model; all runs score with the saved model.
    """
    outputs = Outputs(spark, output_dir, resume=True)
    forest = load_or_train_forest(spark, data_dir, outputs, last_training_year)
    records = stream_table(spark, data_dir, "flight_features", files_per_batch)
    scoring_records = records.filter(
        is_in_year_range(records, "utc2h", first=last_training_year + 1)
    )
    features = scoring_records.select(
        "record_id", "utc2h", *forest.stages[0].getInputCols()
    )
    scores = with_delay_probability(
        deduplicate_stream(features, "record_id"), forest
    ).selectExpr("record_id", "utc2h", "probability", "probability > 0.5 AS alert")
    return write_stream_to_table(
        outputs.growing_table("delay_scores"), scores, poll_seconds
    )
