"""Test the flight reports, features and training tables against SQL or brute-force reference implementations."""

from collections import Counter
from datetime import datetime
from itertools import pairwise, product

import pytest

from quadrille.jobs import JOB_GROUPS
from quadrille.plans.flights import (
    cleaning,
    features,
    network,
    propagation,
    reports,
    sql,
    training_tables,
)
from tests.support import (
    job_name,
    pairwise_auc,
    collect_tuples,
    run_sql,
    get_sql_by_job,
)

SQL_BY_JOB = get_sql_by_job(sql, JOB_GROUPS["flight delays"])
JOBS_WITHOUT_SQL = [network.least_delay_paths, reports.approx_delay_quantiles]


@pytest.fixture(scope="module")
def on_sample(run_jobs, sample_dir):
    return run_jobs(
        sample_dir,
        [propagation.delay_probability_network, *SQL_BY_JOB, *JOBS_WITHOUT_SQL],
    )


@pytest.fixture(scope="module")
def on_odd_rows(run_jobs, odd_dir):
    return run_jobs(odd_dir, [*SQL_BY_JOB, *JOBS_WITHOUT_SQL])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_sample_data(on_sample, job):
    on_sample(job).assert_matches(SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_cases(on_odd_rows, job):
    on_odd_rows(job).assert_matches(SQL_BY_JOB[job])


def test_totals_and_profiles_return_rows_for_empty_input(run_jobs, empty_dir):
    jobs = [
        reports.flight_delay_profile,
        reports.diverted_delay_report,
        training_tables.feature_column_profile,
    ]
    for job in jobs:
        run_jobs(empty_dir, jobs)(job).assert_matches(SQL_BY_JOB[job])


def test_validation_splits_flights_into_clean_and_quarantined(on_odd_rows, odd_dir):
    run = on_odd_rows(cleaning.flight_validation)
    problems = run.pandas()
    clean = run.saved("clean_flights")
    quarantined = run.saved("quarantined_flights")
    expected_reasons = (
        problems[problems.problem != "repeated"]
        .groupby("flight_id")
        .problem.agg(set)
        .to_dict()
    )
    assert {
        row.flight_id: set(row.reasons.split(",")) for row in quarantined.itertuples()
    } == expected_reasons
    all_ids = run_sql("SELECT DISTINCT flight_id FROM flights ORDER BY 1", odd_dir)
    assert sorted([*clean.flight_id, *quarantined.flight_id]) == [
        flight_id for (flight_id,) in all_ids
    ]
    assert dict(run.saved("problem_counts").values) == Counter(problems.problem)


def test_saved_reports_are_sorted_by_key(on_sample):
    saved = on_sample(reports.flight_eda_report).saved("flight_reports")
    assert saved.report.nunique() == 4
    for _, report in saved.groupby("report", observed=True):
        assert report.sort_values(
            ["origin", "dest", "period"]
        ).index.is_monotonic_increasing


def test_saved_training_tables_have_no_nulls(on_odd_rows):
    indexed = on_odd_rows(training_tables.indexed_feature_table).saved(
        "indexed_features"
    )
    assert "inbound_delay_4h" in indexed and indexed.drop(
        columns=["utc", "utc2h"]
    ).notna().all(axis=None)
    assert (
        on_odd_rows(features.flight_model_table)
        .saved("flight_model_table")
        .notna()
        .all(axis=None)
    )


@pytest.mark.parametrize("runs", ["on_sample", "on_odd_rows"])
def test_least_delay_paths_match_floyd_warshall(request, runs):
    run = request.getfixturevalue(runs)(network.least_delay_paths)
    direct_costs = {
        (origin, dest): cost
        for origin, dest, cost in run_sql(sql.ROUTE_COSTS, run.data_dir)
    }
    min_costs = dict(direct_costs)
    for via, origin, dest in product(
        {airport for route in direct_costs for airport in route}, repeat=3
    ):
        if origin != dest and (origin, via) in min_costs and (via, dest) in min_costs:
            min_costs[origin, dest] = min(
                min_costs.get((origin, dest), 1e18),
                min_costs[origin, via] + min_costs[via, dest],
            )
    rows = run.table.to_pylist()
    assert {
        (row["origin"], row["dest"]): row["least_cost"] for row in rows
    } == pytest.approx(min_costs)
    for row in rows:
        path = row["path"]
        assert (path[0], path[-1]) == (row["origin"], row["dest"]) and len(
            set(path)
        ) == len(path)
        assert sum(direct_costs[leg] for leg in pairwise(path)) == pytest.approx(
            row["least_cost"]
        )
        assert row["direct_cost"] == pytest.approx(
            direct_costs.get((row["origin"], row["dest"]))
        )


@pytest.mark.parametrize("runs", ["on_sample", "on_odd_rows"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(request, runs):
    run = request.getfixturevalue(runs)(reports.approx_delay_quantiles)
    delays_query = (
        "SELECT origin, list(dep_delay) FROM flights WHERE dep_delay NOTNULL GROUP BY 1"
    )
    delays = dict(run_sql(delays_query, run.data_dir))
    assert len(run.table) == len(delays)
    for origin, n, *estimates in run.pandas().values:
        assert n == len(delays[origin])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays[origin]
            assert (
                sum(delay < estimate for delay in delays[origin])
                <= (quantile + 0.001) * n + 1
            )
            assert (
                sum(delay <= estimate for delay in delays[origin])
                >= (quantile - 0.001) * n - 1
            )


def test_delay_states_distinguish_delayed_from_on_time_hours(spark, deliver):
    # Departures are 40 minutes late from 10:00 to 13:59 and on time otherwise.
    flights = [
        {
            "flight_id": hour,
            "origin": "HUB",
            "utc": datetime(2016, 5, 1, hour),
            "dep_delay": 40 * (10 <= hour < 14),
        }
        for hour in range(24)
    ]
    data_dir = deliver(
        flights=[*flights, flights[12], {"flight_id": 99, "origin": "HUB"}]
    )
    states_df = propagation.delay_state_features(
        spark, data_dir, years=[2015, 2016], n_states=2, n_airports=2
    )

    def expected_state(hour):
        return None if hour < 0 else int(10 <= hour < 14)

    expected = [
        (hour, None, None, expected_state(hour - 3), expected_state(hour - 5))
        for hour in range(24)
    ]
    assert sorted(collect_tuples(states_df)) == [
        *expected,
        (99, None, None, None, None),
    ]


def test_delay_states_ignore_future_flights_and_do_not_clip_long_delays(spark, deliver):
    def make_flights(origin, year, delays):
        return [
            {
                "flight_id": 100 * year + day,
                "origin": origin,
                "utc": datetime(year, 5, day + 1),
                "dep_delay": delay,
            }
            for day, delay in enumerate(delays)
        ]

    def collect_states(data_dir):
        states_df = propagation.delay_state_features(
            spark, data_dir, years=[2016], n_states=2, n_airports=1
        )
        return sorted(
            collect_tuples(
                states_df.where("flight_id < 100").select(
                    "flight_id", "delay_state_2016_2h"
                )
            )
        )

    target_flights = [
        {"flight_id": day, "origin": "HUB", "utc": datetime(2016, 5, day + 1, 5)}
        for day in range(4)
    ]
    before = collect_states(
        deliver(
            flights=target_flights + make_flights("HUB", 2016, [125, 175, 125, 175])
        )
    )
    assert (
        before
        == [(0, 0), (1, 1), (2, 0), (3, 1)]
        == collect_states(deliver(flights=make_flights("NEW", 2017, [900] * 20)))
    )


def test_probability_network_is_predictive_and_calibrated_on_held_out_years(
    on_sample, sample_dir
):
    run = on_sample(propagation.delay_probability_network)
    flights = run.pandas()
    assert [(len(flights),)] == run_sql(
        "SELECT count(DISTINCT flight_id) FROM flights", sample_dir
    )
    holdout = flights[~flights.in_training].dropna(subset=propagation.OUTCOMES)
    for outcome in propagation.OUTCOMES:
        assert pairwise_auc(holdout[outcome], holdout[f"p_{outcome}"]) > 0.55
        assert holdout[f"p_{outcome}"].mean() == pytest.approx(
            holdout[outcome].mean(), abs=0.05
        )
    assert len(run.saved("network_probabilities")) == sum(
        2 ** len(parents) for parents in propagation.CAUSES.values()
    )
