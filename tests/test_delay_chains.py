"""Tests for runs of consecutive delayed flights, on a hand-computed example and across partitions of a skewed key."""

import random
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quadrille.operators.runs import find_consecutive_runs
from quadrille.plans.flights.chains import aircraft_delay_chains
from quadrille.runtime import checkpoint, create_local_df
from tests.support import assert_same_rows, collect_tuples

MONDAY = date(2016, 2, 1)
TUESDAY = date(2016, 2, 2)


def make_leg(flight_id, hour, dep_delay, **overrides):
    schedule = {
        "tail_num": "N1",
        "fl_date": MONDAY,
        "utc": datetime(2016, 2, 1, hour),
        "origin": f"A{flight_id}",
    }
    return {
        "flight_id": flight_id,
        **schedule,
        "cancelled": 0,
        "dep_delay": dep_delay,
        **overrides,
    }


def test_delay_chains_match_hand_computed_example(spark, deliver):
    flights = [
        *[make_leg(1, 6, 15)] * 2,
        make_leg(2, 7, 0, cancelled=1),
        make_leg(3, 8, None),
        make_leg(4, 9, 40.5),
        make_leg(5, 10, 14),
        make_leg(6, 10, 1e17),
        make_leg(7, 11, 17),
        make_leg(8, 12, 30, fl_date=TUESDAY),
        make_leg(9, 13, 0, tail_num="n1"),
        make_leg(10, 14, 99, tail_num=None),
        make_leg(11, 15, 99, utc=None),
    ]
    assert sorted(
        collect_tuples(aircraft_delay_chains(spark, deliver(flights=flights)))
    ) == [
        (1, "N1", MONDAY, "A1", 15, 2, 40.5, True),
        (6, "N1", MONDAY, "A6", 1e17, 2, 17, False),
        (8, "N1", TUESDAY, "A8", 30, 1, 0, False),
    ]


def test_empty_input_returns_no_chains(spark, empty_dir):
    assert collect_tuples(aircraft_delay_chains(spark, empty_dir)) == []


@pytest.mark.parametrize("share_met", [0.1, 0.6, 0.99, 1])
def test_runs_span_partition_boundaries(spark, scattered, share_met):
    rng = random.Random(1)
    keys = ["a"] * 5 + ["hot"] * 280 + ["y"] + ["z"] * 14
    rows = [
        (key, position, rng.randint(1, 9) if rng.random() < share_met else None)
        for position, key in enumerate(keys)
    ]
    last_position_by_key = {key: position for key, position, _ in rows}
    matching_runs = [
        list(run)
        for (_, is_match), run in groupby(
            rows, lambda row: (row[0], row[2] is not None)
        )
        if is_match
    ]
    expected = [
        (
            run[0][1],
            len(run),
            sum(row[2] for row in run[1:]),
            run[-1][1] < last_position_by_key[run[0][0]],
        )
        for run in matching_runs
    ]
    runs_df = find_consecutive_runs(
        create_local_df(spark, rows, "name string, at long, n long"),
        ["name"],
        ["at"],
        col("n") > 0,
        "n",
    )
    assert_same_rows(
        collect_tuples(runs_df.select("first.at", "length", "later_sum", "ended")),
        expected,
    )


def test_each_task_merges_at_most_one_bounded_partition(spark, monkeypatch):
    def checkpoint_and_count(partial_runs_df):
        partial_runs_df = checkpoint(partial_runs_df)
        rows_per_task.extend(
            count
            for _, count in collect_tuples(
                partial_runs_df.groupBy(spark_partition_id()).sum("length")
            )
        )
        return partial_runs_df

    rows_per_task = []
    monkeypatch.setattr("quadrille.operators.runs.MOST_ROWS_PER_SLICE", 500)
    monkeypatch.setattr("quadrille.operators.runs.checkpoint", checkpoint_and_count)
    df = spark.range(4_000).selectExpr("'hot' AS name", "id AS at", "1 AS n")
    runs_df = find_consecutive_runs(df, ["name"], ["at"], col("n") > 0, "n")
    assert collect_tuples(
        runs_df.select("first.at", "length", "later_sum", "ended")
    ) == [(0, 4_000, 3_999, False)]
    assert len(rows_per_task) == 8 and max(rows_per_task) < 750
