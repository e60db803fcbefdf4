"""Test that every job with a DuckDB reference query returns the same result as that query."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from tabrisk.cli import discover_all_jobs
from tabrisk.errors import ClassCountError
from tabrisk.operators import lookup, profiling, search, selection
from tabrisk.session import run_concurrently
from tests.support import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    """Return the job's reference SQL, if any, e.g. ``reports_sql.DESCRIBE_AGE`` for ``reports.describe_age``."""
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


JOBS = {
    name: (job, sql)
    for name, job in discover_all_jobs().items()
    if (sql := _get_reference_sql(job))
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, medium_dir, odd_dir, empty_dir, name):
    job, sql = JOBS[name]

    def check_dataset(data_dir):
        if data_dir == empty_dir and name in ("encode_survey", "decode_survey"):
            with pytest.raises(ClassCountError):
                job(spark, data_dir)
        else:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)

    run_concurrently(
        spark,
        *(
            partial(check_dataset, data_dir)
            for data_dir in (medium_dir, odd_dir, empty_dir)
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
@pytest.mark.parametrize(
    "name",
    [
        "encode_survey",
        "decode_survey",
        "fit_encoders",
        "prepare_survey_dataset",
        "one_hot_survey",
        "cleaning_audit",
        "vulnerability_profiles",
        "label_per_municipality",
        "saved_search_pages",
    ],
)
def test_job_matches_reference_sql_above_size_thresholds(
    spark, odd_dir, monkeypatch, name, broadcast_bytes
):
    monkeypatch.setattr(profiling, "HEAD_SIZE", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "SMALLEST_PIECE", 2)
    monkeypatch.setattr(selection, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(search, "SHALLOW_ROWS", 10)
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
