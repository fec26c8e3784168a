"""Input readers and constants shared by the flight jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.operators.preparation import deduplicate_by_key
from quadrille.sources.schemas import (
    DELAY_STATES,
    HAZARD_FLAGS_2H,
    PAGERANKS,
    TRAILING_DELAYS,
)
from quadrille.sources.tables import read_table

# Models are trained on data through this year and tested on the following year.
LAST_TRAINING_YEAR = 2017
COMPLETED_FILTER = "cancelled = 0 AND diverted = 0"
TIMING_NOT_NULL_FILTER = "dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL"
LABEL_EXPR = "IF(dep_del15 = 1, 1, 0) AS label"

# Features available two hours before departure: calendar, weather, network and the aircraft's previous legs.
NETWORK_FEATURES = [
    "year",
    "month",
    "day_of_week",
    *HAZARD_FLAGS_2H,
    *[name for name in TRAILING_DELAYS + DELAY_STATES if name.endswith("_2h")],
    *PAGERANKS,
    "prev_dep_delay_fair_1",
    "mean_prev_dep_delay",
]


def read_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``flight_id`` and the given columns or SQL expressions, deduplicated by ``flight_id``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "flights"), "flight_id", columns
    )


def read_feature_records(
    spark: SparkSession, data_dir: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read ``record_id`` and the given columns from the feature table, deduplicated by ``record_id``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "flight_features").filter(where),
        "record_id",
        columns,
    )
