"""Exploratory reports on the raw flight feed. Rows are not deduplicated unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr, percentile_approx

from quadrille.operators.profiling import (
    aggregate_grouping_sets,
    profile_numeric_columns,
)
from quadrille.operators.ranking import top_n, with_global_index
from quadrille.plans.flights.inputs import read_flights
from quadrille.sources.outputs import Outputs
from quadrille.sources.schemas import DELAY_MEASURES
from quadrille.sources.tables import read_table

ROUTE_KEYS = ["origin", "dest"]
SERVICE_KEYS = ["op_unique_carrier", "op_carrier_fl_num", *ROUTE_KEYS]
COUNTED_MEASURES = ["dep_delay", "weather_delay", "nas_delay", "late_aircraft_delay"]


def flight_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven delay measures: min, max, mean, standard deviation and null count."""
    return profile_numeric_columns(
        read_table(spark, data_dir, "flights"), DELAY_MEASURES
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by flight count."""
    routes = (
        read_table(spark, data_dir, "flights")
        .groupBy(ROUTE_KEYS)
        .agg(count("*").alias("n_flights"))
    )
    ranked, _ = with_global_index(routes, [desc("n_flights"), *ROUTE_KEYS], "position")
    return ranked.selectExpr(*ROUTE_KEYS, "n_flights", "position + 1 AS rank")


def flight_eda_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report flight counts, delayed departures and mean delays by route, airport and calendar period.

    ``period`` is the quarter or month, aggregated across years. Saves ``flight_reports``
    partitioned by report and sorted by the grouping keys.
    """
    grouping_sets = {
        "route": ROUTE_KEYS,
        "origin_quarter": ["origin", "quarter"],
        "origin_month": ["origin", "month"],
        "route_month": [*ROUTE_KEYS, "month"],
    }
    flight_counts = {"n_flights": "1", "n_delayed": "IF(dep_del15 = 1, 1, NULL)"}
    non_null_counts = {f"n_{name}": name for name in COUNTED_MEASURES}
    means = {f"avg_{name}": name for name in DELAY_MEASURES}
    aggregated = aggregate_grouping_sets(
        read_table(spark, data_dir, "flights"),
        grouping_sets,
        flight_counts | non_null_counts,
        means,
    )
    table = aggregated.selectExpr(
        "report",
        *ROUTE_KEYS,
        "coalesce(quarter, month) AS period",
        *flight_counts,
        *means,
        *non_null_counts,
    )
    ordered = table.orderBy("report", *ROUTE_KEYS, "period")
    return Outputs(spark, output_dir).save(
        "flight_reports", ordered, partition_by=["report"]
    )


def delay_cause_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean departure delay of weather- and airspace-delayed (NAS) flights with all flights.

    A delayed departure counts toward a cause if more than one minute is attributed to it. Results
    are aggregated overall, by route, and by route and quarter.
    """
    conditions = {
        cause: f"dep_del15 = 1 AND {cause}_delay > 1" for cause in ("weather", "nas")
    }
    aggregated = aggregate_grouping_sets(
        read_table(spark, data_dir, "flights"),
        reports={
            "overall": [],
            "route": ROUTE_KEYS,
            "route_quarter": [*ROUTE_KEYS, "quarter"],
        },
        counts={
            f"n_{cause}": f"IF({condition}, 1, NULL)"
            for cause, condition in conditions.items()
        },
        means={
            f"mean_{cause}": f"IF({condition}, dep_delay, NULL)"
            for cause, condition in {"all": "true", **conditions}.items()
        },
    )
    return aggregated.select(
        "report",
        *ROUTE_KEYS,
        "quarter",
        "mean_all",
        "n_weather",
        "mean_weather",
        "n_nas",
        "mean_nas",
    )


def diverted_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delayed departures that were also diverted, by airport and month and in total."""
    diverted = read_table(spark, data_dir, "flights").filter(
        "dep_del15 = 1 AND div_distance IS NOT NULL"
    )
    return aggregate_grouping_sets(
        diverted,
        reports={"origin_month": ["origin", "month"], "total": []},
        counts={"n_diverted": "1", "n_landed_away": "IF(div_distance > 1, 1, NULL)"},
        means={"mean_elapsed": "div_actual_elapsed_time"},
    ).drop("report")


def diverted_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct delayed departures that were also diverted, with their elapsed time.

    A flight counts as diverted if its diversion distance is non-null, including 0. ``n_rows`` is its
    source row count including duplicates, and sums to the total in ``diverted_delay_report``.
    """
    diverted = read_table(spark, data_dir, "flights").filter(
        "dep_del15 = 1 AND div_distance IS NOT NULL"
    )
    group_cols = [
        "flight_id",
        "fl_date",
        *ROUTE_KEYS,
        "dep_delay",
        "div_distance",
        "div_actual_elapsed_time",
    ]
    return diverted.groupBy(group_cols).agg(count("*").alias("n_rows"))


def frequently_delayed_flights(
    spark: SparkSession, data_dir: str, *, n_services: int = 100
) -> DataFrame:
    """Return the scheduled services with the most delayed departures, after deduplicating flights."""
    services = (
        read_flights(spark, data_dir, *SERVICE_KEYS, "dep_del15")
        .filter("op_carrier_fl_num IS NOT NULL AND dep_del15 IS NOT NULL")
        .groupBy(SERVICE_KEYS)
        .agg(
            count("*").alias("n_flights"), expr("count_if(dep_del15 = 1) AS n_delayed")
        )
        .filter("n_delayed > 0")
        .withColumn("delay_rate", expr("n_delayed / n_flights"))
    )
    return top_n(services, [desc("n_delayed"), "n_flights", *SERVICE_KEYS], n_services)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 departure delays for each airport.

    Each estimate is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        read_table(spark, data_dir, "flights")
        .filter("dep_delay IS NOT NULL")
        .groupBy("origin")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .selectExpr(
            "origin",
            "n_values",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
