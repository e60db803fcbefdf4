"""Test that physical plans avoid unnecessary shuffles, prune columns and push down limits."""

import re

import pytest

from tabrisk.plans import browsing, ingestion, preparation, reports, sampling, serving


def _capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        serving.score_cases,
        serving.score_survey,
        preparation.label_three_levels,
        preparation.one_hot_survey,
        preparation.treat_age_outliers,
        sampling.stratified_folds,
        ingestion.detect_file_dialects,
        browsing.search_survey,
    ],
)
def test_row_wise_plans_have_no_shuffle_join_or_python_udf(
    spark, small_dir, capsys, job
):
    assert not re.search(
        r"Exchange|Join|Python|Arrow|Pandas",
        _capture_plan(job(spark, small_dir), capsys),
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (preparation.treat_age_outliers, {"record_id", "edad"}),
        (reports.registrations_by_month, {"municipio_id", "mes_de_radicacion"}),
        (sampling.stratified_folds, {"case_id", "nivel"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, capsys, job, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", _capture_plan(job(spark, small_dir), capsys)
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "job", [reports.top_products_by_municipality, serving.priority_requests]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", _capture_plan(job(spark, small_dir), capsys)
    )
