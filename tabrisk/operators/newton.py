"""Newton solver for penalised logistic regression, fitting many small dense models at once.

A model's objective is its penalty, which also applies to the intercept, plus ``c`` times the total logistic
loss. The solver only needs sums of the loss, gradient and Hessian over the data, which Spark aggregates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tabrisk.errors import ConvergenceError

MAX_PASSES = 200
_ROWS_AT_ONCE = 1024
# On nearly separable classes, steps keep reducing the objective more than the quadratic model predicts.
# When the ratio of actual to predicted reduction exceeds _TIMID, the next step is scaled by _STRETCH.
_TIMID = 1.15
_STRETCH = 1.8


class Penalty(NamedTuple):
    """Regularisation settings. ``kind`` is 'l1' or 'l2'; a larger ``c`` means a weaker penalty."""

    c: float
    kind: str

    def of(self, weights: np.ndarray) -> float:
        return np.abs(weights).sum() if self.kind == "l1" else weights @ weights / 2


def loss_sums(
    x: np.ndarray, positives: np.ndarray, negatives: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per model containing the loss, gradient and flattened Hessian.

    ``weights`` has one row per model. ``positives`` and ``negatives`` have one column per model, holding the
    count of each row of ``x`` in that class. Models with NaN weights are skipped and get a row of zeros.
    """
    is_active = ~np.isnan(weights[:, 0])
    sums = np.zeros((len(weights), 1 + x.shape[1] + x.shape[1] ** 2))
    if is_active.any():
        class_counts = (
            np.broadcast_to(counts, (len(x), len(weights)))[:, is_active]
            for counts in (positives, negatives)
        )
        sums[is_active] = _compute_loss_sums(x, *class_counts, weights[is_active])
    return sums


def _compute_loss_sums(
    x: np.ndarray, positives: np.ndarray, negatives: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    n_models, width = weights.shape
    loss = np.zeros((n_models, 1))
    gradient = np.zeros((n_models, width))
    hessian = np.zeros((n_models, width, width))
    for start in range(0, len(x), _ROWS_AT_ONCE):
        rows, pos, neg = (
            array[start : start + _ROWS_AT_ONCE] for array in (x, positives, negatives)
        )
        margin = rows @ weights.T
        # Work with the odds of the less likely class to avoid overflow and catastrophic cancellation.
        abs_margin, total = np.abs(margin), pos + neg
        odds = np.exp(-abs_margin)
        observed = np.where(margin > 0, neg, pos)
        expected = total * odds / (1 + odds)
        loss[:, 0] += (total * np.log1p(odds) + observed * abs_margin).sum(axis=0)
        gradient += (
            np.where(margin > 0, observed - expected, expected - observed).T @ rows
        )
        curvature = (expected / (1 + odds)).T
        for i in range(width):
            hessian[:, i, i:] += curvature @ (rows[:, i:] * rows[:, i : i + 1])
    hessian += np.triu(hessian, 1).transpose(0, 2, 1)
    return np.hstack([loss, gradient, hessian.reshape(n_models, -1)])


def _lasso_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the step that exactly minimises the quadratic model plus the L1 penalty, using feature-sign search.

    With the signs of the weights fixed, the problem is a linear system. A weight that would change sign is set
    to 0 instead, and a zero weight joins the active set if its gradient magnitude exceeds the penalty. (Lee et al.,
    "Efficient sparse coding algorithms", NIPS 2006.)
    """
    # A small ridge term breaks ties between duplicate columns, which the L1 penalty alone does not.
    hessian = hessian + np.diag(1e-10 * hessian.diagonal() + 1e-12)
    solution, signs = weights.copy(), np.sign(weights)
    for _ in range(10 * len(weights)):
        active = signs != 0
        step = np.zeros_like(solution)
        model_gradient = gradient + hessian @ (solution - weights) + signs
        step[active] = -np.linalg.solve(
            hessian[np.ix_(active, active)], model_gradient[active]
        )
        if (zero_crossings := np.flatnonzero(signs * (solution + step) < 0)).size:
            first_crossing = zero_crossings[
                np.argmin(-solution[zero_crossings] / step[zero_crossings])
            ]
            solution -= step * solution[first_crossing] / step[first_crossing]
            solution[first_crossing] = signs[first_crossing] = 0
            continue
        solution += step
        model_gradient = np.where(active, 0, gradient + hessian @ (solution - weights))
        steepest = np.argmax(np.abs(model_gradient))
        if abs(model_gradient[steepest]) <= 1 + 1e-9:
            break
        signs[steepest] = -np.sign(model_gradient[steepest])
    return solution - weights


class NewtonSolver:
    """Newton's method for a single model, backtracking whenever a step fails to lower the objective."""

    def __init__(self, penalty: Penalty, width: int):
        self.penalty = penalty
        self.weights = self.trial = np.zeros(width)
        self.objective = self._expected_gain = np.inf
        self.done = False

    def update(self, sums: np.ndarray) -> None:
        """Run one iteration using the loss sums evaluated at ``trial``, and set the next trial weights."""
        penalty, width = self.penalty, len(self.weights)
        loss, gradient, hessian = np.split(penalty.c * sums, [1, 1 + width])
        hessian = hessian.reshape(width, width)
        objective = loss[0] + penalty.of(self.trial)
        if not objective <= self.objective * (1 + 1e-13):
            self.trial = self.weights + (self.trial - self.weights) / 3
            return

        should_extend_step = self.objective - objective > _TIMID * self._expected_gain
        self.weights, self.objective = self.trial, objective
        if penalty.kind == "l1":
            step = _lasso_step(self.weights, gradient, hessian)
        else:
            step = -np.linalg.solve(hessian + np.eye(width), gradient + self.weights)
        self.trial = self.weights + step
        gain = (
            penalty.of(self.weights)
            - penalty.of(self.trial)
            - gradient @ step
            - step @ hessian @ step / 2
        )
        # Newton's method converges quadratically, so a step this small needs no further pass.
        if gain <= 1e-15 * objective or (
            gain <= 1e-7 * objective and np.abs(step).max() <= 1e-3
        ):
            self.weights, self.objective, self.done = self.trial, objective - gain, True
        elif should_extend_step:
            self.trial = self.weights + _STRETCH * step
        self._expected_gain = gain

    def result(self) -> tuple[tuple[float, ...], float, float]:
        """Return the feature weights, intercept and objective value."""
        *weights, intercept = self.weights.tolist()
        return tuple(weights), intercept, float(self.objective)


def minimise(
    loss_sums_fn: Callable[[np.ndarray], np.ndarray],
    penalties: Sequence[Penalty],
    width: int,
) -> list[NewtonSolver]:
    """Fit one model per penalty, raising ``ConvergenceError`` if any fails to converge.

    Each call to ``loss_sums_fn`` is one pass shared by all models. It receives NaN weights for converged models.
    """
    solvers = [NewtonSolver(penalty, width) for penalty in penalties]
    nan_weights = np.full(width, np.nan)
    for _ in range(MAX_PASSES):
        trials = np.array(
            [nan_weights if solver.done else solver.trial for solver in solvers]
        )
        for solver, sums in zip(solvers, loss_sums_fn(trials)):
            if not solver.done:
                solver.update(sums)
        if all(solver.done for solver in solvers):
            return solvers
    raise ConvergenceError(MAX_PASSES)


def fit_in_memory(
    x: np.ndarray, positives: np.ndarray, negatives: np.ndarray, penalty: Penalty
) -> tuple[tuple[float, ...], float]:
    """Fit a model to in-memory rows with per-row class counts, and return its weights and intercept."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    (solver,) = minimise(
        lambda weights: loss_sums(
            design_matrix, positives[:, None], negatives[:, None], weights
        ),
        [penalty],
        design_matrix.shape[1],
    )
    return solver.result()[:2]
