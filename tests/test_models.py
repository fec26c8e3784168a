"""Test that models converge to their optimum when fitted across multiple partitions."""

import pickle

import numpy as np
import pytest

from quadrille.functions.text import terms
from quadrille.models import mixture, passes
from quadrille.models.belief_network import fit_belief_network
from quadrille.models.stacking import fit_stacking_model
from quadrille.models.training import build_feature_assembler, with_binary_label
from quadrille.models.trees import build_decision_tree, tree_rules
from quadrille.runtime import create_local_df
from tests.support import assert_same_rows, collect_tuples

TOPICS = np.array(["a", "b", "c"] * 30)
TERMS = [f"t{i}" for i in range(8)]
RATES = np.random.default_rng(1).uniform(0, 1, (3, len(TERMS))) ** 2
COUNTS = np.random.default_rng(2).poisson(np.tile(RATES, (30, 1)))


def compute_weights_and_gradients(classifiers, inverse_reg_strength):
    """Return a single classifier's term weights and its loss gradient scaled by ``C``, with one column per topic."""
    weights = np.array(
        [
            row
            for _, row in sorted(
                collect_tuples(classifiers.vocabulary.terms.select("term", "weights"))
            )
        ]
    )
    errors = 1 / (1 + np.exp(-COUNTS @ weights - classifiers.intercepts)) - (
        TOPICS[:, None] == classifiers.topics
    )
    assert np.allclose(errors.sum(axis=0), 0, atol=0.02)
    return weights, inverse_reg_strength * COUNTS.T @ errors


@pytest.mark.parametrize("most_received", [10, 1_000], ids=["by_range", "at_once"])
def test_aggregates_partial_sums_across_partitions(spark, monkeypatch, most_received):
    def accumulate(acc, batch, factor):
        acc += [len(batch), 0, factor * sum(batch["id"].to_pylist())]

    monkeypatch.setattr(passes, "MOST_NUMBERS_RECEIVED", most_received)
    assert list(
        passes.PartitionedDataset.of(spark.range(15, numPartitions=18)).sum(
            accumulate, 2, [3]
        )
    ) == [15, 0, 210]


def test_mixtures_recover_true_components_using_all_points(spark):
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(size=(n, 2)) @ [[1, 0.5], [0, scale]] + center
        for n, scale, center in [(300, 0.3, -9), (100, 1, 9)]
    ]
    rows = [(1, list(point)) for point in np.vstack(clusters)] + [(0, [2.0, 2.0])] * 5
    points_df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id bigint, label int, point array<double>",
    )
    empirical_covs = np.array([np.cov(cluster.T, bias=True) for cluster in clusters])
    expected = {
        "full": empirical_covs,
        "diag": empirical_covs * np.eye(2),
        "tied": [0.75 * empirical_covs[0] + 0.25 * empirical_covs[1]] * 2,
        "spherical": [np.eye(2) * cov.trace() / 2 for cov in empirical_covs],
    }
    specs = [mixture.MixtureSpec(1, 2, 2, cov_type) for cov_type in expected]
    *fits, degenerate_fit = mixture.fit_mixtures(
        points_df, "id", [*specs, mixture.MixtureSpec(0, 2, 3, "full")]
    )
    for fit, expected_covs in zip(fits, expected.values()):
        order = fit.mixture.means[:, 0].argsort()
        assert fit.n_points == 400 and np.allclose(
            fit.mixture.weights[order], [0.75, 0.25]
        )
        assert np.allclose(
            fit.mixture.means[order], [cluster.mean(axis=0) for cluster in clusters]
        )
        assert np.allclose(fit.mixture.covariances[order], expected_covs, atol=1e-5)
    assert np.allclose(degenerate_fit.mixture.means, 2) and np.isfinite(
        degenerate_fit.mean_log_density
    )


def test_stored_parameter_count_per_covariance_type():
    assert [
        mixture.MixtureSpec(1, 3, 2, cov_type).n_stored
        for cov_type in ("spherical", "tied", "diag", "full")
    ] == [8, 15, 12, 24]


def test_belief_network_marginalizes_missing_evidence(spark):
    df = create_local_df(
        spark,
        [(1, 1)] * 2 + [(0, 0)] * 5 + [(0, 1), (None, 1)],
        "cause int, effect int",
    )
    network = fit_belief_network(df, {"cause": [], "effect": ["cause"]})
    beliefs_df = network.with_beliefs(
        df.select("cause").distinct(), ["cause"], ["effect"]
    )
    assert_same_rows(
        collect_tuples(beliefs_df),
        [(1, 3 / 4), (0, 2 / 8), (None, 0.3 * 3 / 4 + 0.7 * 2 / 8)],
    )


def test_tree_rules_reproduce_model_predictions(spark, output_dir):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id % 20 AS x", "id DIV 20 AS y", "pmod(hash(id), 30) AS noise"
    )
    train_df = with_binary_label(
        build_feature_assembler(["x", "y"]).transform(
            df.selectExpr("*", "int(x + y + noise > 33) AS label")
        )
    )
    tree = build_decision_tree(5).fit(train_df)
    tree.save(output_dir)
    rules = {
        rule.node: rule for rule in tree_rules(spark, output_dir, ["x", "y"]).collect()
    }
    assert len(rules) == tree.numNodes > 15
    for row in tree.transform(train_df).collect():
        rule = rules[0]
        while rule.input:
            rule = rules[
                rule.then_node if row[rule.input] <= rule.threshold else rule.else_node
            ]
        assert rule.prediction == row.prediction


def test_out_of_fold_stacking_downweights_overfit_base_model(spark):
    noise_df = spark.range(60, numPartitions=1).selectExpr(
        "id", "pmod(hash(id), 2) AS label"
    )
    train_df = with_binary_label(build_feature_assembler(["id"]).transform(noise_df))
    coefficients = [
        fit_stacking_model(
            train_df, {"vote": build_decision_tree(8)}, "id", n_folds
        ).top.coefficients[0]
        for n_folds in (1, 2)
    ]
    assert coefficients[0] > 2 > coefficients[1]
