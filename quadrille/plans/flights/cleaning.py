"""Clean and validate the raw flight feed to produce analysis-ready tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import SIDES
from quadrille.sources.tables import read_table

# Columns not needed for delay analysis.
COLUMNS_TO_DROP = [
    "day_of_week",
    "op_unique_carrier",
    "tail_num",
    "origin_state_fips",
    "origin_wac",
    "dest_state_fips",
    "dest_wac",
]

# A flight is quarantined if any of these conditions is true. A condition that evaluates to null is not a violation.
REJECTION_RULES = {
    "unknown_airport": "origin_known IS NULL OR dest_known IS NULL",
    "same_airport": "origin = dest",
    "no_time": "utc IS NULL",
    "missing_delay": "cancelled = 0 AND (dep_delay IS NULL OR dep_del15 IS NULL)",
    "flag_mismatch": "(dep_delay >= 15 AND dep_del15 <> 1) OR (dep_delay < 15 AND dep_del15 <> 0)",
    "delay_outlier": "dep_delay < -120 OR dep_delay > 1440",
    "bad_duration": "crs_elapsed_time <= 0",
}


def _with_airport_attribute(
    flights: DataFrame, airports: DataFrame, attribute_expr: str, suffix: str
) -> DataFrame:
    """Add ``origin_SUFFIX`` and ``dest_SUFFIX`` from a SQL expression over ``airports``; null if unmatched."""
    for side in SIDES:
        airport_lookup = airports.selectExpr(
            "airport", f"{attribute_expr} AS {side}_{suffix}"
        )
        flights = flights.join(
            airport_lookup, col(side) == col("airport"), "left"
        ).drop("airport")
    return flights


def flight_table_trim(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Drop unneeded columns, add airport time zones and save all rows as ``trimmed_flights``."""
    flights = read_table(spark, data_dir, "flights").drop(*COLUMNS_TO_DROP)
    enriched = _with_airport_attribute(
        flights, read_table(spark, data_dir, "airports"), "time_zone", "time_zone"
    )
    return Outputs(spark, output_dir).save("trimmed_flights", enriched)


def flight_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check for missing and invalid flight data, and return one row per flight and problem.

    Saves ``quarantined_flights`` with rejection reasons, ``clean_flights`` with the remaining flights,
    ``flight_problems`` and ``problem_counts``. Duplicates are reported as the problem ``repeated`` but
    do not cause quarantine; both the clean and quarantined tables are deduplicated.
    """
    flights = read_table(spark, data_dir, "flights")
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in REJECTION_RULES.items()
    )
    validated = _with_airport_attribute(
        flights, read_table(spark, data_dir, "airports"), "true", "known"
    ).selectExpr(*flights.columns, f"concat_ws(',', {reason_exprs}) AS reasons")
    problems = (
        validated.groupBy("flight_id", "reasons")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "problem",
            expr("explode(split(reasons || IF(n_rows > 1, ',repeated', ''), ','))"),
        )
        .filter("problem <> ''")
        .select("flight_id", "problem", "n_rows")
    )
    outputs = Outputs(spark, output_dir)
    problems = outputs.save_all(
        {
            "clean_flights": validated.filter("reasons = ''")
            .drop("reasons")
            .distinct(),
            "quarantined_flights": validated.filter("reasons <> ''").distinct(),
            "flight_problems": problems,
        }
    )["flight_problems"]
    outputs.save(
        "problem_counts", problems.groupBy("problem").agg(count("*").alias("n_flights"))
    )
    return problems
