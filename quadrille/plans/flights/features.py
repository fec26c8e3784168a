"""Build features for the delay models from raw flights and weather reports.

A prediction is made two hours before the scheduled departure, at the flight's *cutoff*. To prevent
data leakage, every feature uses only what was known by then: a delay becomes available at the actual
departure or arrival time, not the scheduled time.

The ``with_`` functions add columns to ``flights`` and can be chained. Lookback features are computed
over ``history``, the full deduplicated set of flights, of which ``flights`` may be any subset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, try_add

from quadrille.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_epoch_micros,
    truncate_to_period,
)
from quadrille.operators.joins import rebalance_for_join, union_all
from quadrille.operators.latest import with_latest_values
from quadrille.operators.medians import compute_rolling_medians
from quadrille.operators.trailing import compute_trailing_sums
from quadrille.plans.flights.inputs import COMPLETED_FILTER, LABEL_EXPR, read_flights
from quadrille.plans.flights.network import rank_airports
from quadrille.runtime import broadcast_if_small, checkpoint, run_in_parallel, stage
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import (
    HAZARD_FLAGS,
    HAZARD_FLAGS_2H,
    HAZARDS,
    HORIZONS,
    PAGERANKS,
    PREVIOUS_DELAYS,
    N_PREVIOUS_LEGS,
    SIDES,
)
from quadrille.sources.tables import read_table

LEAD_HOURS = 2
# Minutes from the scheduled departure until each delay is known.
MINUTES_UNTIL_KNOWN = {
    "dep_delay": "dep_delay",
    "arr_delay": "crs_elapsed_time + arr_delay",
}
TIMING_COLUMNS = ["utc", "dep_delay", "arr_delay", "crs_elapsed_time"]
MODEL_TABLE_FEATURES = [
    *HAZARD_FLAGS_2H,
    "od_median_delay_2h",
    "outbound_delay_2h",
    "inbound_delay_2h",
    "prev_dep_delay_fair_1",
    "mean_prev_dep_delay",
    *PAGERANKS,
]


def delay_known_at(delay_column: str) -> Column:
    """Return when a delay became known, in epoch microseconds and never before the scheduled departure, or null."""
    minutes_expr = MINUTES_UNTIL_KNOWN[delay_column]
    offset_micros = F.expr(
        f"try_cast(rint(IF({minutes_expr} < 0, 0, {minutes_expr}) * {MICROS_PER_MINUTE}) AS BIGINT)"
    )
    return try_add(to_epoch_micros("utc"), offset_micros)


def last_whole_hour(hours_ahead: int) -> Column:
    """Return the start of the last complete clock hour as of ``hours_ahead`` hours before departure."""
    return (
        truncate_to_period(to_epoch_micros("utc"), MICROS_PER_HOUR)
        - (hours_ahead + 1) * MICROS_PER_HOUR
    )


def _with_cutoff_time(flights: DataFrame) -> DataFrame:
    return flights.withColumn(
        "at", to_epoch_micros("utc") - LEAD_HOURS * MICROS_PER_HOUR
    )


def _join_features(
    flights: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join features on cutoff time, then ``keys``; Spark sorts fastest with a high-cardinality first key."""
    return _with_cutoff_time(flights).join(features, ["at", *keys], "left").drop("at")


def _get_delay_events(
    history: DataFrame, delay_column: str, *columns: str
) -> DataFrame:
    return (
        history.filter(f"{delay_column} IS NOT NULL")
        .withColumn("at", delay_known_at(delay_column))
        .selectExpr("at", *columns)
    )


def _build_window_spans(horizons: Sequence[int]) -> dict[str, int]:
    return {f"{hours}h": hours * MICROS_PER_HOUR for hours in horizons}


def with_previous_delays(
    flights: DataFrame,
    history: DataFrame,
    delay_columns: Sequence[str] = ("dep_delay", "arr_delay"),
) -> DataFrame:
    """Add the aircraft's last five known delays of each type, latest first, and their means."""
    prefixes = {delay: f"prev_{delay}_fair" for delay in delay_columns}
    events = union_all(
        _get_delay_events(
            history, delay, "tail_num", "flight_id", f"{delay} AS {prefix}"
        )
        for delay, prefix in prefixes.items()
    )
    flights = with_latest_values(
        _with_cutoff_time(flights),
        events,
        "tail_num",
        "flight_id",
        list(prefixes.values()),
        N_PREVIOUS_LEGS,
    )
    for delay, prefix in prefixes.items():
        lag_columns = [f"{prefix}_{lag}" for lag in range(1, N_PREVIOUS_LEGS + 1)]
        sum_expr, count_expr = (
            " + ".join(map(template.format, lag_columns))
            for template in ("coalesce({}, 0)", "int({} IS NOT NULL)")
        )
        flights = flights.withColumn(
            f"mean_prev_{delay}", F.expr(f"try_divide({sum_expr}, {count_expr})")
        )
    return flights.drop("at")


def with_route_medians(
    flights: DataFrame, history: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add the count and median of the route's departure delays over trailing windows ending at the cutoff."""
    route_keys = ["origin", "dest"]
    spans = _build_window_spans(horizons)
    probes = _with_cutoff_time(history)
    departures = _get_delay_events(history, "dep_delay", *route_keys, "dep_delay")
    return (
        _join_features(
            flights,
            compute_rolling_medians(probes, departures, route_keys, "dep_delay", spans),
            route_keys,
        )
        .withColumnsRenamed(
            {f"median_{span}": f"od_median_delay_{span}" for span in spans}
        )
        .fillna({f"n_{span}": 0 for span in spans})
    )


def with_airport_delays(
    flights: DataFrame, history: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add the origin airport's mean departure and arrival delays over trailing windows ending at the cutoff."""
    spans = _build_window_spans(horizons)
    probes = _with_cutoff_time(history)
    directions = ["outbound", "inbound"]
    departures = _get_delay_events(
        history, "dep_delay", "origin", "dep_delay AS outbound"
    )
    arrivals = _get_delay_events(
        history, "arr_delay", "dest AS origin", "arr_delay AS inbound"
    )
    sums = compute_trailing_sums(
        probes, union_all([departures, arrivals]), ["origin"], directions, spans
    )
    mean_exprs = [
        f"try_divide(sum_{direction}_{span}, n_{direction}_{span}) AS {direction}_delay_{span}"
        for direction in directions
        for span in spans
    ]
    return _join_features(
        flights, sums.selectExpr("origin", "at", *mean_exprs), ["origin"]
    )


def with_hazards(
    flights: DataFrame, weather_reports: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add the weather hazards reported at both airports in the last complete hour before each horizon.

    Reports are pre-aggregated to one row per airport and departure hour, covering all horizons. This
    requires only one join each for origin and destination, and prevents join fan-out.
    """
    flag_exprs = {
        f"{hazard}_{hours}h": f"max(IF(hours_ahead = {hours}, {column}, NULL))"
        for hours in horizons
        for hazard, column in HAZARDS.items()
    }
    departure_hour = (
        truncate_to_period(to_epoch_micros("observed_utc"), MICROS_PER_HOUR)
        + (col("hours_ahead") + 1) * MICROS_PER_HOUR
    )
    hourly_hazards = rebalance_for_join(
        weather_reports.withColumn("hours_ahead", explode(lit(list(horizons))))
        .groupBy("airport", departure_hour.alias("hour"))
        .agg(*[F.expr(f"{expr} AS {flag}") for flag, expr in flag_exprs.items()])
    )
    flights = flights.withColumn(
        "hour", truncate_to_period(to_epoch_micros("utc"), MICROS_PER_HOUR)
    )
    for side in SIDES:
        airport_hazards = hourly_hazards.selectExpr(
            f"airport AS {side}",
            "hour",
            *[f"{flag} AS {side}_{flag}" for flag in flag_exprs],
        )
        flights = flights.join(airport_hazards, ["hour", side], "left")
    return flights.drop("hour")


def previous_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft's last five departure and arrival delays as of each flight's cutoff."""
    flights = checkpoint(read_flights(spark, data_dir, "tail_num", *TIMING_COLUMNS))
    features = with_previous_delays(
        flights.select("flight_id", "tail_num", "utc"), flights
    )
    return features.select("flight_id", *PREVIOUS_DELAYS, "mean_prev_dep_delay")


def route_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route's median departure delay over the two and four hours before each flight's cutoff."""
    flights = checkpoint(
        read_flights(spark, data_dir, "origin", "dest", "utc", "dep_delay")
    )
    medians = with_route_medians(flights, flights)
    return medians.select(
        "flight_id", "n_2h", "od_median_delay_2h", "n_4h", "od_median_delay_4h"
    )


def airport_trailing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin airport's trailing mean outbound and inbound delays as of each flight's cutoff."""
    flights = checkpoint(
        read_flights(spark, data_dir, "origin", "dest", *TIMING_COLUMNS)
    )
    mean_columns = [
        f"{direction}_delay_{hours}h"
        for direction in ("outbound", "inbound")
        for hours in HORIZONS
    ]
    return with_airport_delays(flights, flights).select("flight_id", *mean_columns)


def flight_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather hazards at each flight's origin and destination two and four hours before departure."""
    flights = read_flights(spark, data_dir, "origin", "dest", "utc")
    return with_hazards(flights, read_table(spark, data_dir, "weather_reports")).select(
        "flight_id", *HAZARD_FLAGS
    )


def flight_model_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save ``flight_model_table``: completed flights with their label and weather, delay and PageRank features.

    Features are computed over all flights, including cancelled and diverted ones, and nulls are filled
    with 0. The table is only published if it contains every completed flight exactly once.
    """
    calendar_columns = ["year", "month", "day_of_week"]
    history = stage(
        read_flights(
            spark,
            data_dir,
            *SIDES,
            *TIMING_COLUMNS,
            *calendar_columns,
            "tail_num",
            LABEL_EXPR,
            f"{COMPLETED_FILTER} AS completed",
        )
    )
    completed_flights = history.filter("completed AND utc IS NOT NULL")
    labeled_flights = completed_flights.select(
        "flight_id", *SIDES, "utc", *calendar_columns, "tail_num", "label"
    )
    # PageRank takes many small steps, which would underutilize the cluster if run on their own.
    steps = [
        lambda: checkpoint(rank_airports(history)),
        lambda: with_previous_delays(labeled_flights, history, ["dep_delay"]),
    ]
    ranks, features = run_in_parallel(spark, lambda step: step(), steps)
    ranks = broadcast_if_small(ranks, ranks.count())
    features = with_hazards(
        features, read_table(spark, data_dir, "weather_reports"), [LEAD_HOURS]
    )
    for side in SIDES:
        features = features.join(
            ranks.selectExpr(f"airport AS {side}", f"pagerank AS {side}_pagerank"),
            side,
            "left",
        )
    features = with_route_medians(features, history, [LEAD_HOURS])
    features = with_airport_delays(features, history, [LEAD_HOURS])
    features = features.selectExpr(
        "flight_id",
        f"utc - INTERVAL {LEAD_HOURS} HOURS AS utc2h",
        *calendar_columns,
        "label",
        *MODEL_TABLE_FEATURES,
    )

    def validate_one_row_per_flight(output_df: DataFrame) -> None:
        n_expected = completed_flights.count()
        n_rows, n_flights = output_df.agg(
            count("*"), count_distinct("flight_id")
        ).first()
        if not n_rows == n_flights == n_expected:
            raise RuntimeError(
                f"{n_expected:,} flights became {n_rows:,} rows of {n_flights:,} flights."
            )

    return (
        Outputs(spark, output_dir)
        .table("flight_model_table")
        .replace(features.fillna(0), check=validate_one_row_per_flight)
    )
