"""Tests that flight features use time as the leading sort key, since it has far higher cardinality than airport."""

import re

from quadrille.plans.flights.features import (
    with_airport_delays,
    with_hazards,
    with_route_medians,
)
from quadrille.sources.tables import read_table


def test_airport_is_never_the_leading_sort_key(spark, scattered, odd_dir, capsys):
    flights_df, reports_df = (
        read_table(spark, odd_dir, name) for name in ("flights", "weather_reports")
    )
    with_airport_delays(
        with_route_medians(with_hazards(flights_df, reports_df), flights_df), flights_df
    ).explain()
    assert set(re.findall(r"Sort \[(\w+)#", capsys.readouterr().out)) == {
        "at",
        "bucket",
        "hour",
    }
