"""An interpretable quality classifier made of a short list of weighted rules (Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics, and the path to each node becomes a candidate rule.
L1-regularized logistic regression selects and weights a few rules, which are compiled into one Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, when

from tabrisk.frames import named
from tabrisk.functions.arithmetic import linear_combination, sigmoid
from tabrisk.functions.literals import literal
from tabrisk.llm.rows import bounded_sample, get_valid_labels
from tabrisk.llm.statistics import RATIO_EXPRESSIONS, compute_text_counts
from tabrisk.operators.newton import Penalty, fit_in_memory
from tabrisk.sources.storage import checkpoint_to_storage

FEATURES = {
    **RATIO_EXPRESSIONS,
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class RuleEnsembleConfig:
    """Training settings. At most ``max_examples`` labelled documents are used, and a larger ``c`` keeps more rules."""

    max_examples: int = 20_000
    trees: int = 30
    depth: int = 3
    learning_rate: float = 0.3
    c: float = 1.0
    seed: int = 0


class Condition(NamedTuple):
    feature: int
    is_above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] > self.threshold) == self.is_above

    def sql(self) -> str:
        return f"{list(FEATURES)[self.feature]} {'>' if self.is_above else '<='} {literal(self.threshold)}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all(
        [np.ones(len(x), bool), *(condition.holds(x) for condition in rule)], axis=0
    )


def _find_best_split(
    x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and midpoint threshold with the largest second-order gain, or None if no split helps."""
    if len(x) < 2:
        return None
    order = np.argsort(x, axis=0)
    sorted_values = np.take_along_axis(x, order, axis=0)
    left_gradient = gradient[order].cumsum(axis=0)
    left_hessian = hessian[order].cumsum(axis=0)
    score = left_gradient**2 / (left_hessian + 1) + (
        left_gradient[-1] - left_gradient
    ) ** 2 / (left_hessian[-1] - left_hessian + 1)
    gain = np.where(sorted_values[:-1] < sorted_values[1:], score[:-1] - score[-1], 0)
    split_index, feature = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (
            int(feature),
            float(sorted_values[split_index : split_index + 2, feature].mean()),
        )
        if gain.max() > 1e-3
        else None
    )


def _grow_tree(
    x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> Iterator[tuple[Rule, float]]:
    """Grow one tree and yield each leaf's path and value (its Newton step)."""
    split = _find_best_split(x, gradient, hessian) if depth else None
    if split is None:
        yield (), -gradient.sum() / (hessian.sum() + 1)
        return
    for is_above in (False, True):
        condition = Condition(split[0], is_above, split[1])
        mask = condition.holds(x)
        for path, leaf_value in _grow_tree(
            x[mask], gradient[mask], hessian[mask], depth - 1
        ):
            yield (condition, *path), leaf_value


def generate_candidate_rules(
    x: np.ndarray, y: np.ndarray, training: RuleEnsembleConfig
) -> list[Rule]:
    """Return the paths to all nodes of the boosted trees, keeping the shortest for each distinct split of the data."""
    rng = np.random.default_rng(training.seed)
    margins = np.zeros(len(y))
    paths = []
    for tree_index in range(training.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        # The first tree uses all the data. Later trees subsample half of the rows and features to diversify the rules.
        sample_rate = 0.5 if tree_index else 1
        row_mask = rng.random(len(y)) < sample_rate
        feature_mask = rng.random(x.shape[1]) < sample_rate
        gradient = (probabilities - y)[row_mask]
        hessian = (probabilities * (1 - probabilities))[row_mask]
        for path, leaf_value in _grow_tree(
            x[row_mask] * feature_mask, gradient, hessian, training.depth
        ):
            margins += training.learning_rate * leaf_value * _evaluate_rule(path, x)
            paths += [path[:length] for length in range(1, len(path) + 1)]
    rules_by_split = {}
    for path in sorted(paths, key=len):
        matches = _evaluate_rule(path, x)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), path)
    return list(rules_by_split.values())


class RuleEnsemble(NamedTuple):
    """A logistic model whose rules are SQL predicates over ``FEATURES``.

    The log-odds of label 1 equal ``intercept`` plus the ``weights`` of the matching rules.
    """

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        training: RuleEnsembleConfig = RuleEnsembleConfig(),
    ) -> "RuleEnsemble":
        labelled_df = features.distinct().join(get_valid_labels(labels), "doc_id")
        sample = bounded_sample(
            checkpoint_to_storage(labelled_df),
            training.max_examples,
            training.seed,
            "doc_id",
            *FEATURES,
        ).toArrow()
        if not len(sample):
            return cls({}, 0.0)
        x = np.column_stack([sample[name].to_numpy() for name in FEATURES])
        y = sample["label"].to_numpy()
        rules = generate_candidate_rules(x, y, training)
        rule_matrix = (
            np.array([_evaluate_rule(rule, x) for rule in rules], bool)
            .reshape(len(rules), len(y))
            .T
        )
        # Collapse examples that match the same rules into one row with per-class counts.
        _, unique_indices, group_ids = np.unique(
            np.packbits(rule_matrix, axis=1),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        class_counts = np.bincount(group_ids, y), np.bincount(group_ids, 1 - y)
        weights, intercept = fit_in_memory(
            rule_matrix[unique_indices], *class_counts, Penalty(training.c, "l1")
        )
        predicates = (
            " AND ".join(condition.sql() for condition in rule) for rule in rules
        )
        return cls(
            {sql: weight for sql, weight in zip(predicates, weights) if weight},
            intercept,
        )

    def margin(self) -> Column:
        return linear_combination(
            [f"int({rule})" for rule in self.weights],
            list(self.weights.values()),
            self.intercept,
        )

    def fired(self) -> Column:
        """Return an array of the rules that a row matches, to explain its score."""
        rules = (when(expr(rule), rule) for rule in self.weights)
        return array_compact(array(*rules).cast("array<string>"))


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``FEATURES`` of its full text. All are 0 for a null or empty text."""
    counts_df = documents.select(
        "doc_id", compute_text_counts("text").alias("counts")
    ).select("doc_id", "counts.*")
    return counts_df.select("doc_id", *named(**FEATURES))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    training: RuleEnsembleConfig = RuleEnsembleConfig(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 is good) and return each row's ``score`` and matching ``rules``.

    The score is the probability of label 1 and depends only on the text, so null ids and duplicate rows are scored
    normally. A null text is treated as empty. Without valid labels, every score is 0.5.
    """
    features_df = checkpoint_to_storage(extract_text_features(documents))
    model = RuleEnsemble.fit(features_df, labels, training)
    scored_df = features_df.withColumn("margin", model.margin())
    return scored_df.select(
        "doc_id", sigmoid("margin").alias("score"), model.fired().alias("rules")
    )
