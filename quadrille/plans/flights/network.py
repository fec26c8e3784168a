"""Route graph analysis: airport PageRank and minimum-delay paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quadrille.operators.graph import find_shortest_paths, compute_degrees, pagerank
from quadrille.plans.flights.inputs import read_flights
from quadrille.runtime import checkpoint


def _build_route_edges(flights: DataFrame, agg_expr: str) -> DataFrame:
    """Aggregate flights into one edge per route, checkpointed so iterations do not rescan them."""
    return checkpoint(
        flights.groupBy(expr("origin AS source"), expr("dest AS target")).agg(
            expr(agg_expr)
        )
    )


def rank_airports(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute ``(airport, departures, arrivals, pagerank)`` from deduplicated flights."""
    routes = _build_route_edges(flights, "count(*) AS weight")
    return (
        compute_degrees(routes)
        .join(pagerank(routes, damping), "node")
        .selectExpr(
            "node AS airport",
            "outgoing AS departures",
            "incoming AS arrivals",
            "pagerank",
        )
    )


def airport_pagerank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank airports by PageRank over the route graph, with edges weighted by flight count."""
    return rank_airports(read_flights(spark, data_dir, "origin", "dest"), damping)


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between airports, minimizing expected delay.

    The edge cost is the route's mean arrival delay, with early arrivals clipped to 0. The direct
    route's cost is included for comparison. Flight schedules are ignored.
    """
    arrivals = read_flights(spark, data_dir, "origin", "dest", "arr_delay")
    routes = _build_route_edges(
        arrivals.filter("arr_delay IS NOT NULL AND origin <> dest"),
        "avg(greatest(arr_delay, 0)) AS cost",
    )
    return (
        find_shortest_paths(routes)
        .join(
            routes.withColumnRenamed("cost", "direct_cost"),
            ["source", "target"],
            "left",
        )
        .selectExpr(
            "source AS origin",
            "target AS dest",
            "cost AS least_cost",
            "direct_cost",
            "path",
        )
    )
