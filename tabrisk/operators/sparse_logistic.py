"""L2-regularised logistic regression on any number of sparse indicator features.

The full Hessian grows quadratically with the number of features. Each pass computes it exactly for the dense features
and the most frequent indicators, and only its diagonal for the rest. L-BFGS uses this as a preconditioner and
approximates the remainder, so the fit needs few passes and reaches the same optimum regardless of dimensionality.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabrisk.errors import ConvergenceError
from tabrisk.operators.logistic import packed, aggregate_blocks

MAX_PASSES = 500
COUPLED_INDICATORS = 128
_MEMORY = 20
_LAST_STEP = 1e-8


class _ObjectiveState(NamedTuple):
    """The objective and its derivatives. ``hessian`` covers the ``coupled`` weights; ``diagonal`` covers all."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    diagonal: np.ndarray
    coupled: np.ndarray
    hessian: np.ndarray


def _compute_block_sums(
    rows: np.ndarray, n_dense: int, weights: np.ndarray, coupled: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient, Hessian diagonal and coupled Hessian of a block as one flat array.

    Each row holds two class counts, the dense features and the indices of its active indicators.
    """
    (positives, negatives), dense = rows[:, :2].T, rows[:, 2 : 2 + n_dense]
    indices = n_dense + rows[:, 2 + n_dense :].astype(np.int64)
    margin = dense @ weights[:n_dense] + weights[indices].sum(axis=1)
    positive_loss = np.logaddexp(0, -margin)
    negative_loss = np.logaddexp(0, margin)
    residual = negatives * np.exp(-positive_loss) - positives * np.exp(-negative_loss)
    curvature = (positives + negatives) * np.exp(-positive_loss - negative_loss)

    gradient = np.bincount(
        indices.ravel(), residual.repeat(indices.shape[1]), len(weights)
    )
    diagonal = np.bincount(
        indices.ravel(), curvature.repeat(indices.shape[1]), len(weights)
    )
    gradient[:n_dense] = residual @ dense
    design_matrix = np.hstack(
        [dense, (indices[:, :, None] == coupled[n_dense:]).any(axis=1)]
    )
    loss = positives @ positive_loss + negatives @ negative_loss
    return np.concatenate(
        [
            [loss],
            gradient,
            diagonal,
            ((design_matrix.T * curvature) @ design_matrix).ravel(),
        ]
    )


def _evaluate_objective(
    blocks: DataFrame,
    n_columns: int,
    n_dense: int,
    c: float,
    weights: np.ndarray,
    coupled: np.ndarray,
) -> _ObjectiveState:
    broadcast_weights = blocks.sparkSession.sparkContext.broadcast(weights)
    n_weights = len(weights)

    def evaluate_block(_: int, values: np.ndarray) -> np.ndarray:
        return _compute_block_sums(
            values.reshape(-1, n_columns), n_dense, broadcast_weights.value, coupled
        )

    (sums,) = c * aggregate_blocks(
        blocks, evaluate_block, (1, 1 + 2 * n_weights + len(coupled) ** 2)
    )
    broadcast_weights.destroy()
    (loss,), gradient, diagonal, hessian = np.split(
        sums, [1, 1 + n_weights, 1 + 2 * n_weights]
    )
    hessian = hessian.reshape(len(coupled), -1) + np.eye(len(coupled))
    return _ObjectiveState(
        weights,
        loss + weights @ weights / 2,
        gradient + weights,
        diagonal + 1,
        coupled,
        hessian,
    )


def _lbfgs_direction(
    point: _ObjectiveState, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over past (step, gradient change) pairs."""
    q, alphas = -point.gradient, []
    for past_step, grad_delta in reversed(history):
        alphas.append(past_step @ q / (past_step @ grad_delta))
        q -= alphas[-1] * grad_delta
    step = q / point.diagonal
    step[point.coupled] = np.linalg.solve(point.hessian, q[point.coupled])
    for past_step, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (past_step @ grad_delta)
        ) * past_step
    return step


def _minimise(
    evaluate: Callable[[np.ndarray], _ObjectiveState], start: np.ndarray
) -> np.ndarray:
    point = evaluate(start)
    history = deque(maxlen=_MEMORY)
    step = _lbfgs_direction(point, history)
    for _ in range(MAX_PASSES):
        trial = evaluate(point.weights + step)
        if not trial.objective <= point.objective * (1 + 1e-12):
            step /= 3
            continue
        # Curvature varies over a long step, so only short steps give a useful estimate for the next iteration.
        if (
            np.abs(step).max() < 0.5
            and step @ (grad_delta := trial.gradient - point.gradient) > 0
        ):
            history.append((step, grad_delta))
        point = trial
        step = _lbfgs_direction(trial, history)
        if np.abs(step).max() <= _LAST_STEP:
            return point.weights + step
    raise ConvergenceError(MAX_PASSES)


def fit(
    patterns_df: DataFrame,
    dense_exprs: Sequence[str],
    slots: Sequence[str],
    n_slots: int,
    c: float = 1.0,
) -> np.ndarray:
    """Fit on rows with ``positives`` and ``negatives`` counts, and return the dense weights, then the indicator weights.

    Each expression in ``slots`` gives the index, below ``n_slots``, of an indicator that is 1 in the row.
    Raises ``ConvergenceError`` if the fit does not converge.
    """
    columns = ["positives", "negatives", *dense_exprs, *slots]
    initial_weights = np.zeros(len(dense_exprs) + n_slots)
    dense_indices = np.arange(len(dense_exprs))
    with packed(
        patterns_df.selectExpr(
            "0 AS sample", *(f"{sql} AS _{i}" for i, sql in enumerate(columns))
        )
    ) as blocks:
        evaluate = partial(
            _evaluate_objective, blocks, len(columns), len(dense_exprs), c
        )
        frequent_slots = np.argsort(
            -evaluate(initial_weights, dense_indices).diagonal[len(dense_exprs) :],
            kind="stable",
        )[:COUPLED_INDICATORS]
        return _minimise(
            partial(
                evaluate,
                coupled=np.append(dense_indices, len(dense_exprs) + frequent_slots),
            ),
            initial_weights,
        )
