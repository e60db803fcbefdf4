"""Test that fitted models satisfy the optimality conditions of their objectives."""

import random

import numpy as np
import pytest

from tabrisk.errors import ClassCountError, ConvergenceError
from tabrisk.operators import logistic, newton, profiling, sparse_logistic, tuning
from tabrisk.plans import fitting, sampling, serving
from tabrisk.sellers import FEATURES
from tabrisk.sources.bundles import BundleStore
from tabrisk.sources.releases import read_output
from tests import brute_force, odd_tables
from tests.support import read_table_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("seed", range(30))
def test_solver_handles_separable_duplicate_and_constant_columns(seed):
    rng = np.random.default_rng(seed)
    n = rng.choice([3, 40, 400])
    sample_weight = rng.choice([1, 10**4, 10**8])
    flags = rng.random((n, 3)) < 0.25
    x = np.column_stack(
        [
            flags,
            flags[:, 0],
            np.zeros(n),
            np.ones(n),
            rng.normal(size=n),
            rng.integers(rng.choice([3, 3000]), size=n),
        ]
    )
    y = flags.any(axis=1) ^ (rng.random(n) < rng.choice([0, 0.01, 0.3]))
    design_matrix = np.column_stack([x, np.ones(n)])
    positive_counts = sample_weight * y[:, None]

    results = newton.minimise(
        lambda trials: newton.loss_sums(
            design_matrix, positive_counts, sample_weight - positive_counts, trials
        ),
        tuning.GRID,
        design_matrix.shape[1],
    )
    for (c, penalty), result in zip(tuning.GRID, results):
        min_objective = brute_force.objective(
            x, y, result.weights, c * sample_weight, penalty
        )
        assert result.objective == pytest.approx(min_objective, rel=1e-8)
        for perturbation in (
            np.vstack([np.eye(9), -np.eye(9), rng.normal(size=(20, 9)), result.weights])
            * 1e-3
        ):
            assert brute_force.objective(
                x, y, result.weights + perturbation, c * sample_weight, penalty
            ) >= min_objective * (1 - 1e-9)


@pytest.mark.parametrize(
    ("job", "c", "kind"),
    [(fitting.fit_logistic_l2, 1, "l2"), (fitting.fit_logistic_l1, 0.1, "l1")],
)
def test_fitted_weights_are_optimal(spark, data_dir, job, c, kind):
    cases = brute_force.load_encoded_cases(data_dir)
    rows = job(spark, data_dir).collect()
    assert [row.term for row in rows] == [*FEATURES.names, "intercept"]
    objective_args = (
        cases.x,
        cases.labels == "Bajo",
        np.array([row.weight for row in rows]),
        c,
        kind,
    )
    assert brute_force.optimality_gap(*objective_args) < 1e-3
    assert rows[0].objective == pytest.approx(
        brute_force.objective(*objective_args), rel=1e-9
    )


def test_strong_l1_penalty_sets_weights_to_exactly_zero(spark, odd_dir):
    assert (
        sum(
            row.weight == 0
            for row in fitting.fit_logistic_l1(spark, odd_dir, c=0.02).collect()
        )
        >= 4
    )


def test_two_stage_aggregation_matches_single_stage(spark, odd_dir, monkeypatch):
    expected = [row.weight for row in fitting.fit_logistic_l2(spark, odd_dir).collect()]
    monkeypatch.setattr(logistic, "FAN_IN", 2)
    assert [
        row.weight for row in fitting.fit_logistic_l2(spark, odd_dir).collect()
    ] == pytest.approx(expected)


def test_rejects_single_class_training_data(spark, odd_dir, tmp_path):
    data_dir = odd_tables.write(
        tmp_path,
        reviewed_cases=[
            row | {"nivel": "Bajo"}
            for row in read_table_rows(odd_dir, "reviewed_cases")[:9]
        ],
    )
    with pytest.raises(ClassCountError, match="'Alto': 0, 'Bajo': 9"):
        fitting.fit_logistic_l2(spark, data_dir)


def test_grid_search_scores_candidates_and_saves_refitted_best_model(
    spark, data_dir, tmp_path
):
    cases = brute_force.load_encoded_cases(data_dir)
    x, y = cases.x, cases.labels == "Bajo"
    folds = cases.in_order(sampling.stratified_folds(spark, data_dir).collect(), "fold")
    rows = sorted(fitting.grid_search_cv(spark, data_dir, tmp_path).collect())
    assert [(row.c, row.penalty) for row in rows] == [
        (c, penalty) for c in (0.1, 1, 10, 100) for penalty in ("l1", "l2")
    ]
    for row in rows:
        fit = brute_force.fit_l1 if row.penalty == "l1" else brute_force.fit_l2
        scores = [
            brute_force.weighted_f1(
                y[holdout],
                brute_force.probability(
                    x[holdout], fit(x[~holdout], y[~holdout], row.c)
                )
                > 0.5,
            )
            for holdout in (folds == fold for fold in range(5))
        ]
        assert row.mean_f1 == pytest.approx(np.mean(scores), abs=1e-12)
    (best,) = (row for row in rows if row.is_best)
    assert best == max(rows, key=lambda row: row.mean_f1)
    assert read_output(spark, tmp_path, "fold_scores").count() == 40

    bundle = BundleStore(spark, str(tmp_path)).load("tuned")
    weights = np.array([*bundle.weights, bundle.intercept])
    assert brute_force.optimality_gap(x, y, weights, best.c, best.penalty) < 1e-3 * max(
        best.c, 1
    )
    probabilities = cases.in_order(
        [
            row
            for row in serving.score_cases(spark, data_dir, bundle).collect()
            if row.case_id in set(cases.ids)
        ],
        "p_bajo",
    )
    assert probabilities == pytest.approx(brute_force.probability(x, weights), abs=1e-9)


@pytest.mark.parametrize(
    ("job", "solver"),
    [(fitting.grid_search_cv, newton), (fitting.fit_one_hot_model, sparse_logistic)],
)
def test_convergence_failure_writes_no_output(
    spark, odd_dir, tmp_path, monkeypatch, job, solver
):
    monkeypatch.setattr(solver, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        job(spark, odd_dir, tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("n_products", [0, 600])
def test_one_hot_model_is_optimal_at_low_and_high_cardinality(
    spark, tmp_path, monkeypatch, n_products
):
    monkeypatch.setattr(profiling, "HEAD_SIZE", 100)
    rows = odd_tables.make_case_rows(random.Random(1), 1200)
    for i, row in enumerate(rows[: 2 * n_products]):
        row["producto_que_vende"] = f"P{i // 2}"
    data_dir = odd_tables.write(tmp_path / "data", reviewed_cases=rows)
    cases = brute_force.load_encoded_cases(data_dir)
    x = np.hstack(
        [
            (
                column[:, None] == np.unique(column)
                if name in FEATURES.categories
                else column[:, None]
            )
            for name, column in zip(FEATURES.names, cases.x.T)
        ]
    )
    rows = fitting.fit_one_hot_model(spark, data_dir, tmp_path).collect()
    assert cases.in_order(rows, "p_bajo") == pytest.approx(
        brute_force.probability(x, brute_force.fit_l2(x, cases.labels == "Bajo")),
        abs=1e-6,
    )
    assert (
        read_output(spark, tmp_path, "weights").count() == x.shape[1] + 1 > n_products
    )


@pytest.mark.parametrize("task_rows", [40, logistic.TASK_ROWS])
def test_per_municipality_models_are_optimal(
    spark, data_dir, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(logistic, "TASK_ROWS", task_rows)
    cases = brute_force.load_encoded_cases(data_dir)
    rows = fitting.fit_per_municipality(spark, data_dir, tmp_path).collect()
    skipped = read_output(spark, tmp_path, "skipped").collect()
    assert sorted(row.municipio_id for row in rows + skipped) == sorted(
        set(cases.towns)
    )
    assert all(min(row.n_alto, row.n_bajo) < 2 for row in skipped)
    for row in rows:
        mask = cases.towns == row.municipio_id
        y = cases.labels[mask] == "Bajo"
        objective_args = (
            cases.x[mask],
            y,
            np.array([*row.weights, row.intercept]),
            1,
            "l2",
        )
        assert row.n_cases == mask.sum() and min(y.sum(), (~y).sum()) >= 2
        assert brute_force.optimality_gap(*objective_args) < 1e-3
        assert row.objective == pytest.approx(
            brute_force.objective(*objective_args), rel=1e-9
        )
