"""Stratified train/test splits and cross-validation folds with exact quotas.

Ranking the rows of a class would require a sort, but only the keys at the quota boundaries are needed.
These are found by counting, and each row is then assigned by comparing its key with them, so no rows are shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.errors import ClassCountError
from tabrisk.frames import named, sums, union_all
from tabrisk.functions.arithmetic import random_key
from tabrisk.functions.literals import literal
from tabrisk.operators.profiling import (
    Histogram,
    compute_class_histograms,
    compute_order_statistics,
)
from tabrisk.rules import LEVEL_COLUMN, LEVELS, SEED

TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 5


def validate_class_counts(
    counts: Mapping[str, int], levels: Sequence[str] = LEVELS, minimum: int = 1
) -> None:
    """Raise ``ClassCountError`` with the class counts if any level has fewer than ``minimum`` rows."""
    level_counts = {level: counts.get(level, 0) for level in levels}
    if min(level_counts.values()) < minimum:
        raise ClassCountError(level_counts, minimum)


def class_counts(stages: Mapping[str, DataFrame], weight: str = "1") -> DataFrame:
    """Return the class counts at each stage of a job as a single (stage, level, n) DataFrame."""
    stage_dfs = (
        df.selectExpr(f"{literal(name)} AS stage", LEVEL_COLUMN, f"{weight} AS n")
        for name, df in stages.items()
    )
    return union_all(stage_dfs).groupBy("stage", LEVEL_COLUMN).agg(*sums("n"))


def allocate_training_quotas(
    counts: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Allocate training rows to classes proportionally, using the largest remainder method."""
    total = sum(counts.values())
    n_train = total - math.ceil(total * test_fraction)
    quotas = {level: n * n_train // total for level, n in counts.items()}
    levels_by_remainder = sorted(
        counts, key=lambda level: -(counts[level] * n_train % total)
    )
    for level in levels_by_remainder[: n_train - sum(quotas.values())]:
        quotas[level] += 1
    return quotas


def allocate_fold_quotas(counts: Mapping[str, int], folds: int) -> dict[str, list[int]]:
    """Return each class's row count per fold, allocating round-robin and continuing from one class to the next."""
    offsets = accumulate(counts.values(), initial=0)
    return {
        level: [len(range((fold - offset) % folds, n, folds)) for fold in range(folds)]
        for (level, n), offset in zip(counts.items(), offsets)
    }


def _part(
    histograms: Mapping[str, Histogram], quotas: Mapping[str, Sequence[int]]
) -> Column:
    """Return each row's zero-based quota index, where each class fills its quotas in order of its unique keys."""
    boundary_ranks = [
        [rank for rank in accumulate(quotas[level]) if rank < hist.n]
        for level, hist in histograms.items()
    ]
    branches = []
    for hist, boundary_keys in zip(
        histograms.values(),
        compute_order_statistics(list(histograms.values()), boundary_ranks),
    ):
        index_sql = " + ".join(
            f"int({hist.column} >= {literal(key)})" for key in boundary_keys
        )
        branches.append(f"WHEN {hist.scope} THEN {index_sql or 0}")
    return expr(f"CASE {' '.join(branches)} END" if branches else "0")


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows with a ``split`` ('train' or 'test') and a ``fold`` (training rows only), plus class counts per fold."""

    rows: DataFrame
    fold_counts: dict[str, list[int]]

    @property
    def train_counts(self) -> dict[str, int]:
        return {level: sum(counts) for level, counts in self.fold_counts.items()}

    def counts_without(self, fold: int) -> dict[str, int]:
        """Return the class counts of the training rows, excluding the given fold."""
        return {
            level: sum(n for i, n in enumerate(counts) if i != fold)
            for level, counts in self.fold_counts.items()
        }

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def random_split(
    df: DataFrame,
    id_columns: Sequence[str],
    folds: int = 1,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    label_column: str = LEVEL_COLUMN,
    levels: Sequence[str] = LEVELS,
) -> TrainTestSplit:
    """Create a stratified random train/test split. The random keys depend only on ``seed`` and ``id_columns``."""
    keyed_df = df.withColumn("_draw", random_key(seed, "split", *id_columns))
    histograms = compute_class_histograms(keyed_df, "_draw", label_column, is_hash=True)
    counts = {level: hist.n for level, hist in histograms.items()}
    validate_class_counts(counts, levels, minimum=2)
    fold_counts = allocate_fold_quotas(
        allocate_training_quotas(counts, test_fraction), folds
    )
    split_df = keyed_df.withColumn("_part", _part(histograms, fold_counts)).select(
        *df.columns,
        *named(
            split=f"if(_part < {folds}, 'train', 'test')",
            fold=f"if(_part < {folds}, _part, NULL)",
        ),
    )
    return TrainTestSplit(split_df, fold_counts)


def assign_ordered_folds(
    df: DataFrame,
    key_column: str,
    folds: int = N_FOLDS,
    label_column: str = LEVEL_COLUMN,
) -> DataFrame:
    """Add a ``fold`` column without shuffling: each class fills the folds sequentially, by ascending unique key."""
    histograms = compute_class_histograms(df, key_column, label_column)
    levels_by_min_key = sorted(
        histograms, key=lambda level: histograms[level].bins[0].low
    )
    return df.withColumn(
        "fold",
        _part(
            histograms,
            allocate_fold_quotas(
                {level: histograms[level].n for level in levels_by_min_key}, folds
            ),
        ),
    )
