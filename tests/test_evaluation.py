"""Tests for the model evaluation tables, using synthetic scores."""

import random

import pytest

from tabrisk.errors import BinCountError
from tabrisk.frames import create_local_df
from tabrisk.operators.evaluation import REPORT_TABLES, Evaluation
from tests.support import assert_same_rows


def _scored(spark, rows):
    df = create_local_df(spark, rows, "nivel STRING, p_bajo DOUBLE, n BIGINT")
    return df.selectExpr("*", "if(p_bajo > 0.5, 'Bajo', 'Alto') AS prediction")


def test_metrics_and_roc_curve_match_hand_computed_values(spark):
    rows = [
        ("Bajo", 0.9, 1),
        ("Bajo", 0.8, 1),
        ("Bajo", 0.7, 1),
        ("Alto", 0.6, 1),
        ("Bajo", 0.6, 1),
        ("Alto", 0.2, 1),
    ]
    evaluation = Evaluation(_scored(spark, rows))
    assert dict(evaluation.metrics().collect()) == pytest.approx(
        {
            "accuracy": 5 / 6,
            "precision": 13 / 15,
            "recall": 5 / 6,
            "f1": 22 / 27,
            "auc": 7.5 / 8,
        }
    )
    expected_roc_points = [
        (0, 0, None),
        (1, 0, 0.9),
        (3, 0, 0.7),
        (4, 1, 0.6),
        (4, 2, 0.2),
    ]
    assert_same_rows(
        evaluation.roc_curve().select("tp", "fp", "threshold").collect(),
        expected_roc_points,
    )


def test_single_class_with_constant_score(spark):
    evaluation = Evaluation(_scored(spark, [("Bajo", 0.1, 3)]), weight="n")
    assert dict(evaluation.metrics().collect()) == {
        "accuracy": 0,
        "precision": 0,
        "recall": 0,
        "f1": 0,
        "auc": None,
    }
    assert_same_rows(
        evaluation.roc_curve().collect(),
        [(0, 0, None, 0.0, None), (3, 0, 0.1, 1.0, None)],
    )
    assert_same_rows(
        evaluation.probability_histogram().collect(), [("Bajo", 0, -0.4, 0.6, 3, 1.0)]
    )
    assert evaluation.probability_density().isEmpty()


def test_histogram_of_concentrated_scores_returns_only_non_empty_bins(spark):
    rows = [("Alto", 1e-13 * i, 1) for i in range(50)] + [("Alto", 0.9, 1)]
    bins = sorted(Evaluation(_scored(spark, rows)).probability_histogram().collect())
    assert (
        bins[-1].bin > 10**11
        and bins[-1].bin_hi == 0.9
        and sum(row.n for row in bins) == 51
    )
    with pytest.raises(BinCountError):
        Evaluation(_scored(spark, rows)).probability_histogram(empty_bins=True)


def test_histogram_treats_iqr_below_score_precision_as_zero(spark):
    rows = [("Alto", 1e-30 * i, 1) for i in range(63)] + [("Alto", 0.7, 1)]
    histogram_df = Evaluation(_scored(spark, rows)).probability_histogram()
    assert sorted(histogram_df.select("bin", "n").collect()) == [(0, 63), (6, 1)]


@pytest.mark.parametrize("table", REPORT_TABLES)
def test_weighted_rows_match_repeated_rows(spark, table):
    rng = random.Random(1)
    weighted_rows = [
        (
            rng.choice(["Alto", "Bajo"]),
            rng.randrange(480, 520) / 1000,
            rng.choice([1, 2, 9]),
        )
        for _ in range(60)
    ]
    repeated_rows = [row for row in weighted_rows for _ in range(row[-1])]
    evaluations = (
        Evaluation(_scored(spark, weighted_rows), weight="n"),
        Evaluation(_scored(spark, repeated_rows)),
    )
    assert_same_rows(
        *(getattr(evaluation, table)().collect() for evaluation in evaluations)
    )
