"""ROC curve and AUC computation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from tabrisk.frames import create_local_df, named
from tabrisk.functions.literals import literal
from tabrisk.operators.ordering import with_running_totals

# Together these bound the rank error for each class's scores to 0.0005, and therefore the AUC error to 0.001.
_SKETCH_POINTS = 2000
_SKETCH_ACCURACY = 4000


def compute_threshold_counts(
    scored_df: DataFrame,
    score_col: str,
    is_positive: str,
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
    weight: str = "1",
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, with running totals by descending score.

    Equal scores are aggregated first, so ties cause neither bias nor data skew. ``also`` lists extra aggregates.
    """
    count_exprs = named(
        positives=f"sum(if({is_positive}, {weight}, 0))",
        negatives=f"sum(if({is_positive}, 0, {weight}))",
    )
    counts_df = scored_df.groupBy(*group_cols, score_col).agg(*count_exprs, *also)
    return with_running_totals(
        counts_df, group_cols, [desc(score_col)], ["positives", "negatives"]
    )


def auc() -> Column:
    """Return an aggregate over threshold counts that computes the exact ROC AUC, or null if a class is absent."""
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def compute_roc_points(
    thresholds_df: DataFrame, score_col: str, n_positives: int, n_negatives: int
) -> DataFrame:
    """Return the origin and one ROC point per threshold, dropping intermediate points between two equal steps."""
    is_first = "running_positives = positives AND running_negatives = negatives"
    step_changes = "NOT (positives <=> next_positives AND negatives <=> next_negatives)"
    corners_df = thresholds_df.filter(f"{is_first} OR {step_changes}")
    points_df = corners_df.select(
        *named(tp="running_positives", fp="running_negatives", threshold=score_col)
    )
    origin_df = create_local_df(
        thresholds_df.sparkSession,
        [(0, 0, None)],
        "tp BIGINT, fp BIGINT, threshold DOUBLE",
    )
    rate_exprs = named(
        tpr=f"try_divide(tp, {n_positives})", fpr=f"try_divide(fp, {n_negatives})"
    )
    return origin_df.unionByName(points_df).select("*", *rate_exprs)


def approximate_roc(
    scored_df: DataFrame, score_col: str, is_positive: str, n_steps: int = 100
) -> DataFrame:
    """Approximate the ROC curve at evenly spaced false positive rates. The result is empty if a class is absent.

    A single scan computes evenly spaced approximate quantiles of each class's scores, and the curve is built from them.
    """
    probabilities = literal((np.arange(_SKETCH_POINTS) + 0.5) / _SKETCH_POINTS)
    sketch = expr(
        f"percentile_approx({score_col}, {probabilities}, {_SKETCH_ACCURACY})"
    )
    quantiles = dict(scored_df.groupBy(expr(is_positive)).agg(sketch).collect())
    curve = []
    if len(quantiles) == 2:
        positives = quantiles[True]
        negatives_desc = quantiles[False][::-1]
        tpr_exclusive = (
            1 - np.searchsorted(positives, negatives_desc, "right") / _SKETCH_POINTS
        )
        tpr_inclusive = (
            1 - np.searchsorted(positives, negatives_desc, "left") / _SKETCH_POINTS
        )
        roc_auc = (tpr_exclusive + tpr_inclusive).mean() / 2
        tprs = [*tpr_exclusive, 1.0]
        curve = [
            (step, step / n_steps, tprs[step * _SKETCH_POINTS // n_steps], roc_auc)
            for step in range(n_steps + 1)
        ]
    return create_local_df(
        scored_df.sparkSession, curve, "step INT, fpr DOUBLE, tpr DOUBLE, auc DOUBLE"
    )
