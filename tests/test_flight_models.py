"""Test row selection and performance on held-out years for the delay and duration models."""

import numpy as np
import pytest

from quadrille.operators.profiling import count_nulls
from quadrille.plans.flights import alerts, predictors, stacks
from quadrille.sources.outputs import Outputs
from tests.support import pairwise_auc, collect_tuples, run_sql

# Stacking job -> (time column, minimum macro recall of its weighted base models, minimum AUC).
STACKS = {
    stacks.delay_stack_boosted: ("utc2h", 0.63, 0.58),
    stacks.delay_stack_baseline: ("utc", 0.62, 0.6),
    stacks.delay_stack_network: ("utc2h", 0.67, 0.65),
}
SINGLE_MODELS = [
    alerts.delay_alert_tradeoff,
    predictors.delay_tree_sweep,
    predictors.delay_model_comparison,
    predictors.delay_forest_scores,
    predictors.delay_year_backtest,
    predictors.flight_duration_regression,
]
COMPLETED_FILTER = "cancelled = 0 AND diverted = 0"


@pytest.fixture(scope="module")
def on_sample(run_jobs, sample_dir):
    return run_jobs(sample_dir, [*STACKS, *SINGLE_MODELS])


def query_labels(condition, data_dir):
    base_query = (
        "SELECT DISTINCT record_id, coalesce(dep_del15, 0)::INT FROM flight_features"
    )
    return [
        list(row)
        for row in run_sql(f"{base_query} WHERE {condition} ORDER BY 1", data_dir)
    ]


def assert_valid_confusion_matrix(row, test_year, data_dir):
    test_labels = [
        label
        for _, label in query_labels(
            f"year = {test_year} AND dep_del15 NOTNULL", data_dir
        )
    ]
    assert row.n_train == len(
        query_labels(f"year < {test_year} AND dep_del15 NOTNULL", data_dir)
    )
    assert row.tp + row.fn == row.positives == test_labels.count(1)
    assert row.fp + row.tn == row.negatives == test_labels.count(0)
    assert (row.tp / row.positives + row.tn / row.negatives) / 2 >= 0.55


@pytest.mark.parametrize("job", STACKS, ids=lambda job: job.__name__)
def test_stacking_model_predicts_held_out_year(on_sample, sample_dir, job):
    (time_col, min_recall, min_auc), run = STACKS[job], on_sample(job)
    rows = run.pandas().sort_values("record_id")
    base_pred_cols = [name for name in rows if name.endswith("_pred")]
    expected = query_labels(
        f"{COMPLETED_FILTER} AND year({time_col}) = 2018", sample_dir
    )
    assert rows[["record_id", "label"]].values.tolist() == expected
    assert (rows.prediction == (rows.probability > 0.5)).all()
    assert (rows.groupby(base_pred_cols).probability.nunique() == 1).all()
    assert pairwise_auc(rows.label, rows.probability) >= min_auc
    for pred_col in set(base_pred_cols) - {"tree_pred"}:
        assert (rows[pred_col] == rows.label).groupby(
            rows.label
        ).mean().mean() >= min_recall

    class_weights = run.saved("class_weights")
    n_train = len(
        query_labels(f"{COMPLETED_FILTER} AND year({time_col}) <= 2017", sample_dir)
    )
    assert list(class_weights.n * class_weights.weight) == pytest.approx(
        [n_train / 2] * 2
    )
    for name, columns in {
        "vote_counts": ["label", *base_pred_cols],
        "prediction_counts": ["label", "prediction"],
    }.items():
        assert (
            run.saved(name).set_index(columns).n.to_dict()
            == rows.groupby(columns).size().to_dict()
        )


def test_tree_sweep_covers_both_feature_sets_at_four_depths(on_sample, sample_dir):
    run = on_sample(predictors.delay_tree_sweep)
    assert len(run.pandas().groupby(["feature_set", "max_depth"])) == 8
    for row in run.pandas().itertuples():
        assert_valid_confusion_matrix(row, 2018, sample_dir)
    split_features = run.saved("tree_rules").groupby("feature_set").input.agg(set)
    assert (
        "origin_fog_2h" in split_features["weather"]
        and "origin_fog_2h" not in split_features["no_weather"]
    )
    assert not run.saved("input_null_counts").any(axis=None)


def test_counts_nulls_per_column(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'x'), (2, NULL, NULL), (3, 0, '') AS rows(full, sparse, text)"
    )
    assert collect_tuples(count_nulls(df)) == [(0, 2, 1)]


def test_backtest_trains_on_earlier_years_only(on_sample, sample_dir):
    yearly_metrics = on_sample(predictors.delay_year_backtest).pandas()
    assert sorted(yearly_metrics.test_year) == [2016, 2017, 2018, 2019]
    for row in yearly_metrics.itertuples():
        assert_valid_confusion_matrix(row, row.test_year, sample_dir)


def test_model_comparison_reports_exact_auc_and_saves_models(
    spark, on_sample, sample_dir
):
    run = on_sample(predictors.delay_model_comparison)
    expected = query_labels(
        "year = 2018 AND (dep_time + dep_delay + arr_time + arr_delay) NOTNULL",
        sample_dir,
    )
    assert set(run.pandas().model) == {
        "random_forest",
        "logistic_regression",
        "boosted_trees",
    }
    for name, rows in run.pandas().sort_values("record_id").groupby("model"):
        assert rows[["record_id", "label"]].values.tolist() == expected
        assert rows.auc.unique() == pytest.approx(
            [pairwise_auc(rows.label, rows.score)]
        )
        assert rows.auc.min() >= 0.7
        assert Outputs(spark, run.output_dir).table(f"models/{name}").latest()


def test_saved_forest_scores_later_flights_regardless_of_outcome(
    spark, on_sample, sample_dir, deliver
):
    run = on_sample(predictors.delay_forest_scores)
    rows = run.pandas()
    assert sorted(rows.record_id) == [
        record_id for record_id, _ in query_labels("year(utc2h) >= 2018", sample_dir)
    ]
    assert pairwise_auc(rows.dep_del15, rows.probability) >= 0.75

    # These rows have no feature values and there is no training data, so only the saved model can score them.
    outcomes = [{"dep_del15": 1.0, "cancelled": 1.0}, {"dep_del15": 0.0}, {}]
    timestamp = np.datetime64("2019-01-01T00:00", "us")
    data_dir = deliver(
        flight_features=[
            {"record_id": i, "utc2h": timestamp, **row}
            for i, row in enumerate(outcomes)
        ]
    )
    scored = collect_tuples(
        predictors.delay_forest_scores(
            spark, data_dir, output_dir=run.output_dir, resume=True
        )
    )
    assert (
        len(scored) == 3 and len({probability for _, _, probability, _ in scored}) == 1
    )


def test_higher_alert_thresholds_trade_recall_for_precision(on_sample, sample_dir):
    run = on_sample(alerts.delay_alert_tradeoff)
    rows = run.pandas().set_index("threshold").sort_index()
    count_query = f"SELECT count(DISTINCT flight_id) FROM flights WHERE {COMPLETED_FILTER} AND year(utc - INTERVAL 2 HOUR) = 2018"
    [(n_test,)] = run_sql(count_query, sample_dir)
    assert (
        set(rows.tp + rows.fn + rows.fp + rows.tn) == {n_test}
        and rows.recall.is_monotonic_decreasing
    )
    assert rows.precision[0.5] > 1.5 * rows.positives[0.5] / n_test
    assert run.saved("input_importance").importance.sum() == pytest.approx(1)


def test_duration_model_outperforms_schedule_baseline(on_sample, sample_dir):
    rows = on_sample(predictors.flight_duration_regression).pandas()
    test_filter = f"{COMPLETED_FILTER} AND actual_elapsed_time > 0 AND crs_elapsed_time > 0 AND year = 2018"
    assert [(len(rows),)] == run_sql(
        f"SELECT count(DISTINCT flight_id) FROM flights WHERE {test_filter}", sample_dir
    )
    mae = (
        (rows.predicted_elapsed_time - rows.actual_elapsed_time)
        .abs()
        .mean(skipna=False)
    )
    assert mae < min(
        12, (rows.crs_elapsed_time - rows.actual_elapsed_time).abs().mean()
    )
    assert np.allclose(
        rows.expected_overrun, rows.predicted_elapsed_time - rows.crs_elapsed_time
    )


def test_models_handle_null_features_and_unseen_categories(run_jobs, odd_dir):
    score_col_by_job = {
        predictors.delay_model_comparison: "score",
        predictors.flight_duration_regression: "predicted_elapsed_time",
        stacks.delay_stack_baseline: "probability",
    }
    for job, column in score_col_by_job.items():
        values = run_jobs(odd_dir, score_col_by_job)(job).pandas()[column]
        assert len(values) and np.isfinite(values).all()
