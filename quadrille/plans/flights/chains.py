"""Delay propagation across an aircraft's consecutive flights within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.functions.delays import DELAY_THRESHOLD
from quadrille.operators.runs import find_consecutive_runs
from quadrille.plans.flights.inputs import read_flights

AIRCRAFT_DAY_KEYS = ["tail_num", "fl_date"]


def aircraft_delay_chains(
    spark: SparkSession, data_dir: str, *, min_delay: float = DELAY_THRESHOLD
) -> DataFrame:
    """Return the first flight, length and propagated delay of each delay chain, per aircraft and day.

    A chain is a run of consecutive legs, ordered by scheduled time and then ID, that each depart at least
    ``min_delay`` minutes late. ``later_delay`` sums the delays after the first, and ``recovered`` indicates
    whether an on-time leg follows that day. Flights are deduplicated. Cancelled flights and those with
    a null tail number, time or delay are excluded and do not break a chain.
    """
    flights = (
        read_flights(
            spark,
            data_dir,
            *AIRCRAFT_DAY_KEYS,
            "utc",
            "origin",
            "dep_delay",
            "cancelled",
        )
        .filter(
            "cancelled = 0 AND tail_num IS NOT NULL AND utc IS NOT NULL AND dep_delay IS NOT NULL"
        )
        .drop("cancelled")
    )
    chains = find_consecutive_runs(
        flights,
        AIRCRAFT_DAY_KEYS,
        ["utc", "flight_id"],
        col("dep_delay") >= min_delay,
        "dep_delay",
    )
    return chains.selectExpr(
        "first.flight_id AS first_flight_id",
        "first.tail_num",
        "first.fl_date",
        "first.origin",
        "first.dep_delay AS first_delay",
        "length AS n_flights",
        "later_sum AS later_delay",
        "ended AS recovered",
    )
