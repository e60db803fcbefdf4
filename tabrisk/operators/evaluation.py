"""Evaluation metrics and report tables for a binary classifier."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from tabrisk.frames import sums
from tabrisk.functions.literals import literal, stack_rows
from tabrisk.operators import curves, densities
from tabrisk.operators.metrics import METRIC_NAMES, ConfusionMatrix
from tabrisk.operators.profiling import Histogram, compute_class_histograms
from tabrisk.rules import TARGET, Target
from tabrisk.session import run_concurrently
from tabrisk.sources.releases import Release

REPORT_TABLES = (
    "metrics",
    "confusion_matrix",
    "class_report",
    "roc_curve",
    "probability_histogram",
    "probability_density",
)


def measure_groups(
    scored: DataFrame,
    by: Sequence[str],
    counted: Sequence[str] = (),
    target: Target = TARGET,
) -> DataFrame:
    """Compute the confusion counts, exact ``auc`` and number of true values in each ``counted`` column, per group."""
    confusion = ConfusionMatrix(target.levels, target.column)
    extra_aggs = [
        *confusion.counts(),
        *(count_if(name).alias(name) for name in counted),
    ]
    thresholds_df = curves.compute_threshold_counts(
        scored, target.score, target.is_positive, by, extra_aggs
    )
    return thresholds_df.groupBy(*by).agg(
        *confusion.sums(), curves.auc(), *sums(*counted)
    )


class Evaluation:
    """Builds report tables from rows with a true label, a prediction and a probability, weighted by ``weight``."""

    def __init__(self, scored: DataFrame, weight: str = "1", target: Target = TARGET):
        self._scored = scored
        self._weight = weight
        self._target = target
        self._confusion = ConfusionMatrix(target.levels, target.column)
        self._spark = scored.sparkSession

    @cached_property
    def _counts(self) -> DataFrame:
        return self._confusion.tally(self._scored, self._weight)

    @cached_property
    def _steps(self) -> DataFrame:
        confusion_aggs = self._confusion.counts(self._weight)
        target = self._target
        return curves.compute_threshold_counts(
            self._scored,
            target.score,
            target.is_positive,
            also=confusion_aggs,
            weight=self._weight,
        )

    @cached_property
    def _values(self) -> dict[str, Histogram]:
        return compute_class_histograms(
            self._scored, self._target.score, self._target.column, self._weight
        )

    def metrics(self) -> DataFrame:
        weighted_metrics = (
            (literal(name), self._confusion.weighted(name)) for name in METRIC_NAMES
        )
        metric_rows = [
            ("'accuracy'", self._confusion.accuracy),
            *weighted_metrics,
            ("'auc'", "auc"),
        ]
        return self._steps.agg(*self._confusion.sums(), curves.auc()).select(
            stack_rows(metric_rows, ["metric", "value"])
        )

    def confusion_matrix(self) -> DataFrame:
        return self._confusion.matrix(self._counts)

    def class_report(self) -> DataFrame:
        return self._confusion.report(self._counts)

    def roc_curve(self) -> DataFrame:
        counts_df, thresholds_df = run_concurrently(
            self._spark, lambda: self._counts, lambda: self._steps
        )
        n_negatives, n_positives = counts_df.selectExpr(
            *map(self._confusion.support, self._target.levels)
        ).head()
        return curves.compute_roc_points(
            thresholds_df, self._target.score, n_positives, n_negatives
        )

    def probability_histogram(self, empty_bins: bool = False) -> DataFrame:
        score_col = self._target.score
        label_col = self._target.column
        return densities.density_histogram(
            self._scored, score_col, label_col, self._values, empty_bins, self._weight
        )

    def probability_density(self) -> DataFrame:
        score_col = self._target.score
        label_col = self._target.column
        return densities.kernel_density(
            self._scored, score_col, label_col, self._values, self._weight
        )

    def write_to(self, release: Release) -> None:
        """Write every report table to ``release``, named after the method that builds it."""

        def write_report(name: str) -> None:
            release.write(**{name: getattr(self, name)()})

        run_concurrently(
            self._spark, lambda: self._counts, lambda: self._steps, lambda: self._values
        )
        run_concurrently(
            self._spark, *(partial(write_report, name) for name in REPORT_TABLES)
        )
