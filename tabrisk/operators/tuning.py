"""Grid search over regularisation penalties, scored by cross-validated, support-weighted F1."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tabrisk.frames import computed_once, create_local_df
from tabrisk.functions.literals import quoted
from tabrisk.operators import logistic
from tabrisk.operators.logistic import FittedModel, ModelSpec
from tabrisk.operators.metrics import ConfusionMatrix
from tabrisk.operators.newton import Penalty
from tabrisk.operators.scoring import prediction
from tabrisk.operators.splitting import N_FOLDS
from tabrisk.rules import TARGET, Target

GRID = tuple(Penalty(c, kind) for c in (0.1, 1.0, 10.0, 100.0) for kind in ("l1", "l2"))


@dataclass(frozen=True)
class Candidate:
    """A penalty, its F1 score on each validation fold, and its model refitted on all rows."""

    penalty: Penalty
    fold_f1: Sequence[float]
    refit: FittedModel

    @property
    def mean_f1(self) -> float:
        return math.fsum(self.fold_f1) / len(self.fold_f1)


@dataclass(frozen=True)
class Search:
    candidates: tuple[Candidate, ...]

    @property
    def best(self) -> Candidate:
        """The candidate with the highest mean F1, or the first of them if tied."""
        return max(self.candidates, key=lambda candidate: candidate.mean_f1)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        mean_scores, fold_scores = [], []
        for candidate_id, candidate in enumerate(self.candidates, 1):
            mean_scores.append(
                (
                    candidate_id,
                    *candidate.penalty,
                    candidate.mean_f1,
                    candidate is self.best,
                )
            )
            fold_scores += [
                (candidate_id, *candidate.penalty, fold, f1)
                for fold, f1 in enumerate(candidate.fold_f1)
            ]
        base_schema = "candidate INT, c DOUBLE, penalty STRING"
        return {
            "candidates": create_local_df(
                spark, mean_scores, f"{base_schema}, mean_f1 DOUBLE, is_best BOOLEAN"
            ),
            "fold_scores": create_local_df(
                spark, fold_scores, f"{base_schema}, fold INT, f1 DOUBLE"
            ),
        }


def _score_validation_folds(
    rows: DataFrame,
    features: Sequence[str],
    fold_models: Sequence[Sequence[FittedModel]],
    target: Target,
    weight: str = "1",
) -> list[list[float]]:
    """Compute each candidate's F1 score on each fold in a single scan. Empty folds score 0."""
    models_df = create_local_df(
        rows.sparkSession,
        [
            (fold, i, model.weights, model.intercept)
            for fold, models in enumerate(fold_models)
            for i, model in enumerate(models)
        ],
        "fold INT, candidate INT, weights ARRAY<DOUBLE>, intercept DOUBLE",
    )
    margin_sql = " + ".join(
        [
            "intercept",
            *(f"weights[{i}] * {quoted(name)}" for i, name in enumerate(features)),
        ]
    )
    confusion = ConfusionMatrix(target.levels, target.column)
    prediction_col = prediction(margin_sql, target).alias("prediction")
    scores_df = (
        rows.join(broadcast(models_df), "fold")
        .select(
            "candidate",
            "fold",
            quoted(target.column),
            prediction_col,
            expr(weight).alias("n"),
        )
        .transform(computed_once)
        .groupBy("candidate", "fold")
        .agg(*confusion.counts("n"))
        .selectExpr("candidate", "fold", confusion.weighted("f1"))
    )
    scores = [[0.0] * len(fold_models) for _ in fold_models[0]]
    for candidate, fold, f1 in scores_df.collect():
        scores[candidate][fold] = f1 or 0.0
    return scores


def grid_search(
    rows: DataFrame,
    features: Sequence[str],
    grid: Sequence[Penalty] = GRID,
    folds: int = N_FOLDS,
    weight: str = "1",
    target: Target = TARGET,
) -> Search:
    """Cross-validate the grid on rows with a ``fold`` column. The refits share the same passes over the data."""
    train_filters = [*(f"fold != {held_out}" for held_out in range(folds)), "true"]
    specs = [
        ModelSpec(penalty, target.is_positive, train_filter)
        for train_filter in train_filters
        for penalty in grid
    ]
    *fold_models, refits = batched(
        logistic.fit(rows, features, specs, weight), len(grid)
    )
    return Search(
        tuple(
            map(
                Candidate,
                grid,
                _score_validation_folds(rows, features, fold_models, target, weight),
                refits,
            )
        )
    )


def grid_search_on_samples(
    fitting: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    grid: Sequence[Penalty] = GRID,
    folds: int = N_FOLDS,
    target: Target = TARGET,
) -> Search:
    """Cross-validate the grid with a separate training sample for each fold.

    The ``sample`` column of ``fitting`` holds the index of the held-out fold, or ``folds`` for the refit rows.
    """
    specs = [ModelSpec(penalty, target.is_positive) for penalty in grid]
    *fold_models, refits = logistic.fit_samples(fitting, features, specs, folds + 1)
    return Search(
        tuple(
            map(
                Candidate,
                grid,
                _score_validation_folds(validation, features, fold_models, target),
                refits,
            )
        )
    )
