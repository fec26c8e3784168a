"""Test the specimen jobs against SQL and dense NumPy reference implementations on the same records."""

from types import SimpleNamespace

import numpy as np
import pytest

from quadrille.jobs import JOB_GROUPS
from quadrille.plans.specimens import clusters, records, sql
from tests.support import job_name, collect_tuples, run_sql, get_sql_by_job

JOBS = JOB_GROUPS["specimen clustering"]
SQL_BY_JOB = get_sql_by_job(sql, JOBS)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ran(run_jobs, data_dir):
    return run_jobs(data_dir, JOBS)


@pytest.fixture(scope="module")
def dense(data_dir):
    """Encode the records as a binary matrix and compute a reference PCA projection using SVD."""
    rows = run_sql(
        f"FROM ({sql.MUSHROOM_RECORD_LOAD}) WHERE subset <> 'rejected' ORDER BY line_id",
        data_dir,
    )
    _, subsets, labels, feature_lists, _ = zip(*rows)
    matrix = np.array(
        [
            np.isin(np.arange(records.N_FEATURES), features)
            for features in feature_lists
        ],
        float,
    )
    train_mask = np.array(subsets) == "train"
    centered = matrix - matrix[train_mask].mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered[train_mask], full_matrices=False)
    points = centered @ np.transpose(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    )
    variances = singular_values**2 / (train_mask.sum() - 1)
    return SimpleNamespace(
        train=train_mask, labels=np.array(labels), points=points, variances=variances
    )


def compute_log_densities(points, components):
    """Return each point's log density under a mixture whose components are rows of ``mixture_density_fits``."""
    weighted_log_densities = []
    for component in components.itertuples():
        cov = np.array(
            [[component.var_x, component.cov_xy], [component.cov_xy, component.var_y]]
        )
        offsets = points - [component.mean_x, component.mean_y]
        mahalanobis_sq = (offsets @ np.linalg.inv(cov) * offsets).sum(axis=1)
        weighted_log_densities.append(
            np.log(component.weight / (2 * np.pi * np.linalg.det(cov) ** 0.5))
            - mahalanobis_sq / 2
        )
    return np.logaddexp.reduce(weighted_log_densities)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql(ran, job):
    ran(job).assert_matches(SQL_BY_JOB[job])


def test_malformed_lines_are_quarantined_with_raw_text(ran, data_dir):
    run = ran(records.mushroom_record_load)
    rows = run.pandas()
    lines = dict(run_sql("FROM mushroom_lines", data_dir))
    rejected_ids = rows.line_id[rows.subset == "rejected"]
    assert dict(run.saved("rejected_records").values) == {
        line_id: lines[line_id] for line_id in rejected_ids
    }
    assert (
        run.saved("record_counts").set_index("subset").n_records.to_dict()
        == rows.subset.value_counts().to_dict()
    )


def test_explained_variance_matches_the_singular_values(ran, dense):
    rows = ran(records.pca_explained_variance).pandas().sort_values("k")
    expected = np.pad(dense.variances, (0, records.N_FEATURES - len(dense.variances)))
    assert np.allclose(rows.variance, expected) and np.allclose(
        rows.cumulative_variance, expected.cumsum()
    )
    assert (
        np.allclose(rows.fraction, expected / expected.sum())
        and rows.cumulative_fraction.iloc[-1] == 1
    )


def test_projection_matches_the_singular_vectors(ran, dense):
    rows = ran(records.pca_projection).pandas().sort_values("line_id")
    assert np.allclose(rows[["pc1", "pc2"]], dense.points)
    assert list(rows.subset == "train") == list(dense.train) and list(
        rows.label
    ) == list(dense.labels)


def test_kmeans_reaches_local_optima_and_reports_correct_cluster_stats(ran, dense):
    rows = (
        ran(clusters.kmeans_cluster_profile)
        .pandas()
        .sort_values(["center_x", "center_y"])
    )
    points = dense.points[dense.train]
    labels = dense.labels[dense.train]
    assert len(rows) == 21 and set(rows.n_train) == {len(points)}
    for k, model in rows.groupby("k"):
        assert list(model.cluster) == list(range(k))
        distances = np.linalg.norm(
            points[:, None] - model[["center_x", "center_y"]].values, axis=2
        )
        for row in model.itertuples():
            member_mask = distances.argmin(axis=1) == row.cluster
            member_distances = distances[member_mask, row.cluster]
            assert (
                np.linalg.norm(
                    points[member_mask].mean(axis=0) - [row.center_x, row.center_y]
                )
                <= 0.02
            )
            assert (row.members, row.poisonous) == (
                member_mask.sum(),
                labels[member_mask].sum(),
            )
            assert (row.radius, row.squared_error) == pytest.approx(
                (member_distances.max(), member_distances @ member_distances), abs=1e-6
            )
    sse_by_k = rows.groupby("k").squared_error.sum()
    assert sse_by_k[6] < sse_by_k[1] / 2


def test_density_fits_match_covariance_type_and_reported_density(ran, dense):
    run = ran(clusters.mixture_density_fits)
    rows = run.pandas().sort_values("component")
    grid = run.saved("density_grid").groupby(["components", "covariance"])
    points = dense.points[dense.train & (dense.labels == 1)]
    single_component_fits = rows[rows.components == 1].set_index("covariance")
    assert len(rows) == 40 and set(rows.n_fitted) == {len(points)}
    expected_cov = np.cov(points.T, bias=True) + 1e-6 * np.eye(2)
    assert list(
        single_component_fits.loc["full", ["var_x", "cov_xy", "var_y"]]
    ) == pytest.approx(expected_cov[np.triu_indices(2)])
    for (k, cov_type), model in rows.groupby(["components", "covariance"]):
        assert (
            model.mean_x.is_monotonic_increasing
            and model.weight.sum() == pytest.approx(1)
        )
        assert np.allclose(
            model.weight @ model[["mean_x", "mean_y"]], points.mean(axis=0)
        )
        assert np.allclose(
            model.mean_log_density, compute_log_densities(points, model).mean()
        )
        assert (
            model.mean_log_density.min()
            >= single_component_fits.mean_log_density[cov_type] - 1e-6
        )
        assert cov_type in ("tied", "full") or not model.cov_xy.any()
        assert cov_type != "spherical" or (model.var_x == model.var_y).all()
        assert (
            cov_type != "tied"
            or len(model.drop_duplicates(["var_x", "var_y", "cov_xy"])) == 1
        )
        cells = grid.get_group((k, cov_type))
        assert len(cells) == 2500 and (cells.x.min(), cells.y.max()) == pytest.approx(
            (-4, 4)
        )
        assert np.allclose(
            cells.negative_log_density,
            -compute_log_densities(cells[["x", "y"]].values, model),
        )


def test_additional_em_iterations_do_not_improve_density_fits(ran, dense):
    points = dense.points[dense.train & (dense.labels == 1)]
    for (_, cov_type), model in (
        ran(clusters.mixture_density_fits)
        .pandas()
        .groupby(["components", "covariance"])
    ):
        for _ in range(100):
            log_joint = np.array(
                [
                    compute_log_densities(points, model.iloc[[i]])
                    for i in range(len(model))
                ]
            )
            responsibilities = (
                np.exp(log_joint - np.logaddexp.reduce(log_joint)) + 1e-300
            )
            weights = responsibilities.mean(axis=1)
            means = responsibilities @ points / responsibilities.sum(axis=1)[:, None]
            covs = np.array(
                [
                    np.cov(points.T, aweights=point_weights, bias=True)
                    for point_weights in responsibilities
                ]
            )
            if cov_type == "tied":
                covs[:] = np.tensordot(weights, covs, 1)
            elif cov_type != "full":
                covs = np.eye(2) * (
                    covs
                    if cov_type == "diag"
                    else covs.trace(0, 1, 2)[:, None, None] / 2
                )
            model = model.assign(
                weight=weights,
                mean_x=means[:, 0],
                mean_y=means[:, 1],
                cov_xy=covs[:, 0, 1],
            )
            model = model.assign(var_x=covs[:, 0, 0] + 1e-6, var_y=covs[:, 1, 1] + 1e-6)
        assert (
            compute_log_densities(points, model).mean() - model.mean_log_density.max()
            < 0.001
        )


def test_mixture_classifier_predicts_class_with_higher_density(ran, dense):
    run = ran(clusters.mixture_classifier)
    rows = run.pandas().sort_values("line_id")
    assert (
        list(rows.label) == list(dense.labels[~dense.train])
        and np.isfinite(rows.values).all()
    )
    assert (
        rows.prediction == (rows.log_density_poisonous >= rows.log_density_edible)
    ).all()
    assert list(run.saved("test_scores").accuracy) == pytest.approx(
        [(rows.prediction == rows.label).mean()]
    )


def test_budget_search_fits_only_models_within_parameter_limit(ran):
    rows = (
        ran(clusters.mixture_budget_search)
        .pandas()
        .set_index(["dimensions", "components", "covariance"])
    )
    assert len(rows) == 100 and (rows.accuracy.notna() == (rows.parameters <= 50)).all()
    assert [
        rows.parameters[3, 2, cov_type]
        for cov_type in ("spherical", "tied", "diag", "full")
    ] == [18, 26, 26, 38]
    assert list(rows.accuracy[rows.best]) == [rows.accuracy.max()]


def test_mixtures_classify_held_out_specimens(run_jobs, sample_dir):
    get_run = run_jobs(
        sample_dir, [clusters.mixture_classifier, clusters.mixture_budget_search]
    )
    assert get_run(clusters.mixture_classifier).saved("test_scores").accuracy[0] >= 0.85
    assert get_run(clusters.mixture_budget_search).pandas().accuracy.max() >= 0.88


def test_single_training_record_has_no_variance(run_jobs, deliver):
    data_dir = deliver(
        mushroom_lines=[
            {"line_id": 1, "line": "1 4:1"},
            {"line_id": 2, "line": "0 5:1"},
        ]
    )
    get_run = run_jobs(
        data_dir, [records.pca_explained_variance, records.mushroom_feature_covariance]
    )
    assert len(get_run(records.pca_explained_variance).table) == 0
    get_run(records.mushroom_feature_covariance).assert_matches(
        sql.MUSHROOM_FEATURE_COVARIANCE
    )


def test_records_from_text_files_are_split_in_file_order(spark, tmp_path):
    (tmp_path / "b.data").write_text("0 2:1\n" * 5 + "1 3:1 0:1\n")
    (tmp_path / "a.data").write_text("0 1:1\n" * 2)
    (tmp_path / "names.txt").write_text("0\tcap=flat\tq\n3\tcap=bell\tq\n")
    files = {"record_files": f"{tmp_path}/*.data", "name_file": f"{tmp_path}/names.txt"}
    rows = sorted(
        collect_tuples(
            records.mushroom_record_load(spark, "unused", n_features=4, **files)
        )
    )
    assert [row[1:4] for row in rows[:-1]] == [("train", 0, [1])] * 2 + [
        ("train", 0, [2])
    ] * 5
    assert rows[-1][1:] == ("test", 1, [0, 3], ["cap=flat", "cap=bell"])
