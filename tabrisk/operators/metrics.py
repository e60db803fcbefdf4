"""Classification metrics derived from one row of confusion matrix counts, which any ``groupBy`` can produce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.frames import create_local_df
from tabrisk.functions.literals import literal, to_safe_identifier, quoted, stack_rows
from tabrisk.rules import LEVEL_COLUMN, LEVELS

METRIC_NAMES = ("precision", "recall", "f1")


def _coalesce_zero_sql(ratio_sql: str) -> str:
    return f"coalesce({ratio_sql}, 0D)"


@dataclass(frozen=True)
class ConfusionMatrix:
    """Builds counts of true versus predicted levels, in columns such as ``alto_as_bajo``, and metric SQL over them.

    A per-level metric is 0 where it would be 0/0. Overall metrics are null only when there are no rows.
    """

    levels: Sequence[str] = LEVELS
    truth: str = LEVEL_COLUMN
    prediction: str = "prediction"

    @staticmethod
    def cell(truth: str, prediction: str) -> str:
        return f"{to_safe_identifier(truth)}_as_{to_safe_identifier(prediction)}"

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [
            (truth, prediction) for truth in self.levels for prediction in self.levels
        ]

    @property
    def cells(self) -> list[str]:
        return [self.cell(*pair) for pair in self.pairs]

    def counts(self, weight: str = "1") -> list[Column]:
        """Return aggregate expressions for the cell counts, weighting each row by ``weight``."""
        conditions = (
            f"{quoted(self.truth)} = {literal(a)} AND {self.prediction} = {literal(b)}"
            for a, b in self.pairs
        )
        return [
            expr(f"coalesce(sum(if({cond}, {weight}, 0)), 0) AS {cell}")
            for cond, cell in zip(conditions, self.cells)
        ]

    def sums(self) -> list[Column]:
        """Return aggregate expressions that sum precomputed cell counts."""
        return [expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in self.cells]

    def tally(self, df: DataFrame, weight: str = "1") -> DataFrame:
        """Eagerly aggregate ``df`` into a single row of counts that can be reused across reports."""
        counts_df = df.agg(*self.counts(weight))
        return create_local_df(df.sparkSession, counts_df.collect(), counts_df.schema)

    @property
    def total(self) -> str:
        return f"({' + '.join(self.cells)})"

    def support(self, level: str) -> str:
        return f"({' + '.join(self.cell(level, other) for other in self.levels)})"

    def measure(self, metric: str, level: str) -> str:
        true_positives = self.cell(level, level)
        support = self.support(level)
        predicted = f"({' + '.join(self.cell(other, level) for other in self.levels)})"
        denominator = {
            "precision": predicted,
            "recall": support,
            "f1": f"({predicted} + {support}) / 2",
        }[metric]
        return f"({true_positives} / greatest({denominator}, 1))"

    def weighted(self, metric: str) -> str:
        terms = " + ".join(
            f"{self.support(level)} * {self.measure(metric, level)}"
            for level in self.levels
        )
        return f"try_divide({terms}, {self.total})"

    def macro(self, metric: str) -> str:
        return f"({' + '.join(self.measure(metric, level) for level in self.levels)}) / {len(self.levels)}"

    @property
    def accuracy(self) -> str:
        return f"try_divide({' + '.join(self.cell(level, level) for level in self.levels)}, {self.total})"

    def matrix(self, counts_df: DataFrame) -> DataFrame:
        """Unpivot the counts to one row per pair of levels, including pairs that never occur."""
        rows = [(literal(a), literal(b), self.cell(a, b)) for a, b in self.pairs]
        return counts_df.select(
            stack_rows(rows, [quoted(self.truth), self.prediction, "n"])
        )

    def report(self, counts_df: DataFrame) -> DataFrame:
        """Return precision, recall, F1 and support per level, then accuracy and the macro and weighted averages."""
        rows = [
            (
                literal(level),
                *(self.measure(metric, level) for metric in METRIC_NAMES),
                self.support(level),
            )
            for level in self.levels
        ]
        rows += [
            (
                "'accuracy'",
                "NULL",
                "NULL",
                _coalesce_zero_sql(self.accuracy),
                self.total,
            ),
            ("'macro avg'", *map(self.macro, METRIC_NAMES), self.total),
            (
                "'weighted avg'",
                *(_coalesce_zero_sql(self.weighted(metric)) for metric in METRIC_NAMES),
                self.total,
            ),
        ]
        return counts_df.select(stack_rows(rows, ["label", *METRIC_NAMES, "support"]))


CONFUSION_MATRIX = ConfusionMatrix()
