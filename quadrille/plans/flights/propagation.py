"""Delay propagation: network-wide delay state clustering and a Bayesian network of delay events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, greatest, least, lit

from quadrille.functions.delays import DELAY_THRESHOLD
from quadrille.functions.times import (
    MICROS_PER_HOUR,
    from_epoch_micros,
    truncate_to_period,
)
from quadrille.models.belief_network import fit_belief_network
from quadrille.models.kmeans import fit_centers, nearest_center
from quadrille.models.training import cached_for_training
from quadrille.operators.joins import union_all
from quadrille.operators.ranking import top_n
from quadrille.plans.flights.features import (
    LEAD_HOURS,
    TIMING_COLUMNS,
    delay_known_at,
    last_whole_hour,
    with_airport_delays,
    with_hazards,
    with_previous_delays,
)
from quadrille.plans.flights.inputs import LAST_TRAINING_YEAR, read_flights
from quadrille.runtime import broadcast_if_small, checkpoint, run_in_parallel, stage
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import HAZARDS, HORIZONS, SIDES, STATE_YEARS
from quadrille.sources.tables import read_table

STATE_TOLERANCE_MINUTES = 0.5

# Bayesian network structure: maps each node to its parent nodes.
CAUSES = {
    "origin_hazard": [],
    "dest_hazard": [],
    "inbound_late": ["origin_hazard"],
    "outbound_late": ["origin_hazard", "inbound_late"],
    "aircraft_late": ["inbound_late"],
    "leaves_late": ["origin_hazard", "dest_hazard", "outbound_late", "aircraft_late"],
    "arrives_late": ["leaves_late", "dest_hazard"],
}
OUTCOMES = ["leaves_late", "arrives_late"]


def _build_hourly_snapshots(
    hourly_delays: DataFrame, year: int, n_airports: int
) -> DataFrame:
    """Return ``(hour, year, lateness)``, where ``lateness`` is a vector of mean departure delay by airport.

    The ``n_airports`` busiest airports of ``year`` get one element each; the rest are pooled at index 0.
    """
    departures = (
        hourly_delays.filter(col("year") == year)
        .groupBy("origin")
        .agg(F.sum("n_flights").alias("total"))
    )
    top_airports = top_n(departures, [desc("total"), "origin"], n_airports)
    vector_expr = (
        f"transform(sequence(0, {n_airports}), entry -> coalesce(minutes[entry], 0))"
    )
    return (
        hourly_delays.join(
            broadcast_if_small(top_airports, n_airports), "origin", "left"
        )
        .groupBy("hour", "year", F.expr("coalesce(rank, 0) AS entry"))
        .agg(F.expr("sum(minutes) / sum(n_flights) AS minutes"))
        .groupBy("hour", "year")
        .agg(F.expr("map_from_entries(collect_list((entry, minutes))) AS minutes"))
        .selectExpr("hour", "year", f"{vector_expr} AS lateness")
    )


def delay_state_features(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = STATE_YEARS,
    n_states: int = 5,
    n_airports: int = 30,
    longest_delay: float | None = None,
) -> DataFrame:
    """Compute the network-wide delay state two and four hours before each flight's departure.

    Each hour is represented by the mean departure delays at the busiest airports. For each of
    ``years``, k-means clusters the hours into states (following Rebollo and Balakrishnan 2014), numbered
    from 0 in order of increasing delay. ``delay_state_YEAR_Hh`` is that year's cluster nearest to the
    last complete clock hour as of H hours before departure. It is null if that hour or year had no
    departures. Each year's clusters and busiest airports are derived from that full year only, so
    they introduce no data leakage for flights in later years.

    Delays are uncapped by default. If a feed contains extreme outliers that would form their own
    clusters, set ``longest_delay`` to clip delays to that many minutes.
    """
    flights = checkpoint(read_flights(spark, data_dir, "origin", "utc", "dep_delay"))
    clipped_delay = least(greatest("dep_delay", lit(0)), lit(longest_delay))
    hourly_delays = checkpoint(
        flights.groupBy(
            "origin",
            truncate_to_period(delay_known_at("dep_delay"), MICROS_PER_HOUR).alias(
                "hour"
            ),
        )
        .agg(F.sum(clipped_delay).alias("minutes"), count("*").alias("n_flights"))
        .filter("hour IS NOT NULL")
        .withColumn("year", F.year(from_epoch_micros(col("hour"))))
    )

    def fit_and_assign_states(year: int) -> DataFrame:
        snapshots = checkpoint(_build_hourly_snapshots(hourly_delays, year, n_airports))
        train = snapshots.filter(col("year") == year)
        state = lit(None).cast("int")
        if n_hours := train.count():
            with cached_for_training(train, "hour", n_hours) as cached:
                centers = fit_centers(
                    cached, "lateness", n_states, STATE_TOLERANCE_MINUTES
                )
            state = nearest_center("lateness", centers[centers.sum(axis=1).argsort()])[
                "cluster"
            ]
        return snapshots.select(
            "hour", lit(year).alias("state_year"), state.alias("state")
        )

    states_by_year = array(
        *[F.expr(f"max(state) FILTER (WHERE state_year = {year})") for year in years]
    )
    states = checkpoint(
        union_all(run_in_parallel(spark, fit_and_assign_states, years))
        .groupBy("hour")
        .agg(states_by_year.alias("states"))
    )
    states = broadcast_if_small(states, states.count())
    for hours in HORIZONS:
        state_exprs = [
            f"states[{index}] AS delay_state_{year}_{hours}h"
            for index, year in enumerate(years)
        ]
        flights = flights.withColumn("hour", last_whole_hour(hours))
        flights = flights.join(states.selectExpr("hour", *state_exprs), "hour", "left")
    return flights.select(
        "flight_id",
        *[f"delay_state_{year}_{hours}h" for year in years for hours in HORIZONS],
    )


def delay_probability_network(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    flight_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer flight delay probabilities from weather and upstream delays with a Bayesian network.

    The network defined by :data:`CAUSES` is fitted on the training years and saved as
    ``network_probabilities``. Returns the posterior probabilities of late departure and arrival for
    every flight, or only ``flight_id``, given the evidence available at its cutoff. Missing evidence is
    marginalized out rather than imputed. Actual outcomes are also returned but not used as evidence.
    """
    history = stage(
        read_flights(spark, data_dir, "year", "tail_num", *SIDES, *TIMING_COLUMNS)
    )
    flights = with_airport_delays(
        with_previous_delays(history, history, ["dep_delay"]), history, [LEAD_HOURS]
    )
    flights = with_hazards(
        flights, read_table(spark, data_dir, "weather_reports"), [LEAD_HOURS]
    )
    delay_cols = {
        "inbound_late": "inbound_delay_2h",
        "outbound_late": "outbound_delay_2h",
        "aircraft_late": "prev_dep_delay_fair_1",
        "leaves_late": "dep_delay",
        "arrives_late": "arr_delay",
    }
    max_hazard_exprs = {
        side: f"greatest({', '.join(f'{side}_{hazard}_2h' for hazard in HAZARDS)})"
        for side in SIDES
    }
    events = checkpoint(
        flights.selectExpr(
            "flight_id",
            f"year <= {last_training_year} AS in_training",
            *[
                f"int({expr} > 0) AS {side}_hazard"
                for side, expr in max_hazard_exprs.items()
            ],
            *[
                f"int({delay_col} >= {DELAY_THRESHOLD}) AS {event}"
                for event, delay_col in delay_cols.items()
            ],
        )
    )
    network = fit_belief_network(events.filter("in_training"), CAUSES)
    Outputs(spark, output_dir).save("network_probabilities", network.describe(spark))
    events_to_score = (
        events if flight_id is None else events.filter(col("flight_id") == flight_id)
    )
    return network.with_beliefs(
        events_to_score, [event for event in CAUSES if event not in OUTCOMES], OUTCOMES
    )
