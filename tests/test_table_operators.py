"""Test ranking, join, time series, graph and metric operators against brute-force results on multi-partition data."""

from collections import Counter
from fractions import Fraction
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from quadrille import runtime
from quadrille.operators import graph, joins
from quadrille.operators.joins import skew_aware_join, rebalance_for_join, salted_join
from quadrille.operators.latest import with_latest_values
from quadrille.operators.medians import compute_rolling_medians
from quadrille.operators.metrics import roc_auc, weighted_f1
from quadrille.operators.profiling import histogram
from quadrille.operators.ranking import first_fraction_condition, with_global_index
from quadrille.operators.sketches import find_heavy_hitters
from quadrille.operators.trailing import compute_trailing_sums
from quadrille.runtime import create_local_df
from tests.support import assert_same_rows, pairwise_auc, collect_tuples

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def timeline():
    """Return probes ``(key, at, id)`` and events ``(key, at, id, a, b)``; a third share one key and timestamp."""
    rng = Random(1)

    def make_row(row_id):
        key_and_time = rng.choice(["hot", "hot", "cold", "icy", None]), rng.choice(
            [None, *range(-90, 90)]
        )
        return *(key_and_time if row_id % 3 else ("hot", 5)), row_id

    events = [
        (*make_row(i), rng.choice([None, i % 7.0, 0.5]), rng.choice([None] * 9 + [i]))
        for i in range(300)
    ]
    return [make_row(i) for i in range(200)], events


def test_global_index_is_contiguous_across_partitions(spark):
    indexed_df, count = with_global_index(spark.range(50), [desc("id")], "position")
    assert count == 50 and sorted(collect_tuples(indexed_df)) == [
        (i, 49 - i) for i in range(50)
    ]


@pytest.mark.parametrize(
    "keys",
    [[5], list(range(10, 27)), [-(2**63), -7, 0, 1, 2, 2**40, 2**40 + 9, 2**63 - 1]],
)
def test_first_fraction_is_exact_regardless_of_key_spacing(spark, keys):
    df = create_local_df(spark, [(key,) for key in keys], "key bigint")
    filtered_df = df.filter(first_fraction_condition(df, "key", Fraction(3, 4)))
    assert (
        sorted(key for (key,) in collect_tuples(filtered_df))
        == keys[: 3 * len(keys) // 4]
    )


def test_salted_join_distributes_hot_key_without_dropping_rows(spark):
    left_df, right_df = (
        spark.range(60).selectExpr("IF(id < 40, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined = collect_tuples(
        salted_join(left_df, right_df, "key", "b", rows_per_slot=4).select(
            "a", "b", spark_partition_id()
        )
    )
    expected = [
        (a, b) for a in range(60) for b in range(60) if a == b or max(a, b) < 40
    ]
    assert sorted(row[:2] for row in joined) == expected
    assert max(Counter(row[2] for row in joined).values()) < 0.6 * len(joined)


def test_skew_aware_join_handles_hot_rare_unmatched_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    lookup_rows = [("hot", 90, 1), ("rare", 1, 2), ("unasked", 1, 3)]
    lookup_df = create_local_df(
        spark, lookup_rows, "key string, frequency int, fact int"
    )
    expected = [("hot", 1)] * 5 + [("rare", 2), ("unknown", None), (None, None)]
    df = create_local_df(spark, [row[:1] for row in expected], "key string")
    assert_same_rows(
        collect_tuples(
            skew_aware_join(df, lookup_df, "key", "frequency", len(lookup_rows))
        ),
        expected,
    )


def test_hot_key_is_split_when_joined_to_a_rebalanced_aggregate(spark, configure):
    partition_size_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    configure({f"spark.sql.adaptive.{name}": "1kb" for name in partition_size_keys})
    df = spark.range(9_000, numPartitions=6).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = df.join(
        rebalance_for_join(df.groupBy("key").count()), "key", "left"
    ).select("*", spark_partition_id())
    assert max(Counter(row[-1] for row in collect_tuples(joined_df)).values()) < 3_000


def test_latest_values_carry_forward_across_slices_and_batches(spark, timeline):
    probes, events = timeline

    def get_latest_values(key, as_of, col_index):
        history = [
            row[1:]
            for row in events
            if None not in (key, as_of, row[1]) and row[0] == key and row[1] <= as_of
        ]
        values = [
            row[col_index]
            for row in sorted(history, reverse=True)
            if row[col_index] is not None
        ]
        return [*values, None, None, None][:3]

    result_df = with_latest_values(
        create_local_df(spark, probes, "key string, at bigint, id bigint"),
        create_local_df(
            spark, events, "key string, at bigint, id bigint, a double, b int"
        ),
        "key",
        "id",
        ["a", "b"],
        3,
    )
    assert_same_rows(
        collect_tuples(result_df),
        [
            (
                *probe,
                *get_latest_values(*probe[:2], 2),
                *get_latest_values(*probe[:2], 3),
            )
            for probe in probes
        ],
    )


def test_trailing_aggregates_span_bucket_boundaries(spark, timeline):
    probes, events = timeline
    expected_sums, expected_medians = [], []
    for key, as_of in {probe[:2] for probe in probes if None not in probe}:
        window_rows = [
            row
            for row in events
            if row[0] == key and None not in row[:4] and as_of - 3 < row[1] <= as_of
        ]
        values = [float(row[3]) for row in window_rows]
        expected_sums.append(
            (
                key,
                as_of,
                float(sum(values)),
                len(values),
                max((row[1] for row in window_rows), default=None),
            )
        )
        expected_medians.append(
            (key, as_of, len(values), median(values) if values else None)
        )
    probes_df = create_local_df(spark, probes, "key string, at bigint, id bigint")
    events_df = create_local_df(
        spark, events, "key string, at bigint, id bigint, a double, b int"
    )
    assert_same_rows(
        collect_tuples(
            compute_trailing_sums(probes_df, events_df, ["key"], ["a"], {"short": 3})
        ),
        expected_sums,
    )
    assert_same_rows(
        collect_tuples(
            compute_rolling_medians(probes_df, events_df, ["key"], "a", {"short": 3})
        ),
        expected_medians,
    )


def test_extreme_outlier_does_not_affect_later_trailing_sums(spark):
    events_df = create_local_df(
        spark,
        [("hub", 1, -1e20), ("hub", 10, 0.25)],
        "key string, at bigint, delay double",
    )
    sums_df = compute_trailing_sums(
        events_df, events_df, ["key"], ["delay"], {"short": 3}
    )
    assert dict(collect_tuples(sums_df.select("at", "sum_delay_short"))) == {
        1: -1e20,
        10: 0.25,
    }


@pytest.fixture
def large_graph_plans(monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)


def test_pagerank_with_dangling_nodes_and_self_loops_matches_closed_form(
    spark, large_graph_plans
):
    edges = [("a", "a", 1), ("a", "b", 3), ("b", "c", 1)]
    edges_df = create_local_df(spark, edges, "source string, target string, weight int")
    transition_matrix = np.array([[1 / 4, 3 / 4, 0], [0, 0, 1], [1 / 3, 1 / 3, 1 / 3]])
    expected = np.linalg.solve(
        np.eye(3) - 0.3 * transition_matrix.T, np.full(3, 0.7 / 3)
    )
    assert dict(collect_tuples(graph.pagerank(edges_df, damping=0.3))) == pytest.approx(
        dict(zip("abc", expected))
    )


def test_shortest_paths_minimize_cost_not_hops_and_avoid_zero_cost_cycles(
    spark, large_graph_plans
):
    edges = [(node, node + 1, 1.0) for node in range(6)] + [
        (0, 6, 9.0),
        (0, 7, 0.0),
        (7, 0, 0.0),
    ]
    paths = collect_tuples(
        graph.find_shortest_paths(
            create_local_df(spark, edges, "source int, target int, cost double")
        )
    )
    assert (0, 6, 6.0, [0, 1, 2, 3, 4, 5, 6]) in paths and len(paths) == 21 + 1 + 7


def test_roc_auc_gives_ties_half_credit(spark):
    rng = Random(2)
    rows = [
        ("mixed", label, float(rng.randrange(20) + 4 * label))
        for label in rng.choices([0, 1], k=200)
    ]
    scored_df = create_local_df(
        spark, [*rows, ("one_class", 1, 0.5)], "model string, label int, score double"
    )
    _, labels, scores = zip(*rows)
    expected = [
        ("mixed", labels.count(1), labels.count(0), pairwise_auc(labels, scores)),
        ("one_class", 1, 0, None),
    ]
    assert_same_rows(collect_tuples(roc_auc(scored_df, ["model"])), expected)


def test_weighted_f1_counts_classes_that_are_never_predicted(spark):
    predictions_df = create_local_df(
        spark, ["aa", "aa", "ab", "bb", "cd"], "label string, prediction string"
    )
    assert_same_rows(
        collect_tuples(weighted_f1(predictions_df, [], "label", "prediction")),
        [(5, 3, (3 * 0.8 + 2 / 3) / 5)],
    )


def test_histogram_excludes_values_equal_to_cutoff(spark):
    df = create_local_df(
        spark, [(value,) for value in (2, 2, 5, 8, 10, 11, 99)], "x int"
    )
    assert sorted(collect_tuples(histogram(df, "x", 3, 10))) == [
        (0, 2, 4, 2, 2),
        (1, 4, 6, 1, 2),
        (2, 6, 8, 1, 2),
    ]


def test_heavy_hitters_stay_within_error_bound_with_few_counters(spark):
    rng, totals = Random(3), Counter()
    rows = [
        (f"w{int(rng.paretovariate(0.4))}", rng.randint(1, 9)) for _ in range(3_000)
    ]
    for word, weight in rows:
        totals[word] += weight
    estimates = dict(
        collect_tuples(
            find_heavy_hitters(
                create_local_df(spark, rows, "word string, weight bigint"), 20
            )
        )
    )
    assert len(estimates) < len(totals)
    assert all(
        0 <= total - estimates.get(word, 0) < totals.total() / 20
        for word, total in totals.items()
    )
