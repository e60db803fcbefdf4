"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, crashes and restarts."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tabrisk.sources.tables import stream_table
from tabrisk.streaming import (
    deliveries,
    requests,
    requests_sql,
    runner,
    tallies,
    tallies_sql,
)
from tests import brute_force, odd_tables
from tests.support import assert_matches_sql, assert_same_rows, read_table_rows


@pytest.fixture
def run_in_three_deliveries(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job after each third of a table is appended. The second run crashes after writing its micro-batch."""

    def crashing_batch_by_batch(stream_df, out_dir, process_batch, **options):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return runner.batch_by_batch(stream_df, out_dir, process_then_crash, **options)

    def run(module, job, table):
        rows = read_table_rows(odd_dir, table)
        data_dir = odd_tables.write(
            tmp_path / "data",
            model_bundles=read_table_rows(odd_dir, "model_bundles"),
            **{table: rows[::3]},
        )
        assert job(spark, data_dir, tmp_path / "out").count()
        odd_tables.write(tmp_path / "data", **{table: rows[1::3]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(module, "batch_by_batch", crashing_batch_by_batch)
            job(spark, data_dir, tmp_path / "out")
        odd_tables.write(tmp_path / "data", **{table: rows[2::3]})
        return job(spark, data_dir, tmp_path / "out")

    return run


@pytest.mark.parametrize(
    ("module", "job", "table", "sql"),
    [
        (
            requests,
            requests.score_requests_stream,
            "form_requests",
            requests_sql.SCORE_REQUESTS_STREAM,
        ),
        (
            requests,
            requests.monitor_requests_stream,
            "form_requests",
            requests_sql.MONITOR_REQUESTS_STREAM,
        ),
        (
            tallies,
            tallies.survey_levels_stream,
            "survey_records",
            tallies_sql.SURVEY_LEVELS_STREAM,
        ),
        (
            tallies,
            tallies.evaluate_cases_stream,
            "reviewed_cases",
            tallies_sql.EVALUATE_CASES_STREAM,
        ),
    ],
    ids=["scoring", "monitoring", "levels", "accuracy"],
)
def test_restarted_stream_processes_rows_exactly_once(
    run_in_three_deliveries, odd_dir, module, job, table, sql
):
    assert_matches_sql(run_in_three_deliveries(module, job, table), sql, odd_dir)


def test_each_delivered_file_is_ingested_once(
    spark, run_in_three_deliveries, odd_dir, tmp_path
):
    summary_df = run_in_three_deliveries(
        deliveries, deliveries.ingest_files_stream, "survey_files"
    )
    stats_by_town = defaultdict(list)
    for row, file in brute_force.read_files(odd_dir):
        file_stats = (
            1,
            file.status == "skipped",
            file.status not in ("ok", "skipped"),
            len(file.records),
            row["delivered_at"],
        )
        stats_by_town[row["municipio_id"]].append(file_stats)
    columns_by_town = {town: list(zip(*stats)) for town, stats in stats_by_town.items()}
    assert_same_rows(
        summary_df.collect(),
        [
            (town, *map(sum, cols[:4]), max(cols[4]))
            for town, cols in columns_by_town.items()
        ],
    )
    assert_same_rows(
        deliveries.read_ingested_records(spark, tmp_path / "out").collect(),
        brute_force.ingested_rows(odd_dir),
    )
    assert {
        row.batch_id for row in spark.read.parquet(f"{tmp_path}/out/records").collect()
    } == {0, 1, 2}


def test_monitor_preserves_days_absent_from_a_batch(spark, odd_dir, tmp_path):
    rows = sorted(
        read_table_rows(odd_dir, "form_requests"),
        key=lambda row: row["submitted_at"],
        reverse=True,
    )
    data_dir = odd_tables.write(
        tmp_path / "data", model_bundles=read_table_rows(odd_dir, "model_bundles")
    )
    for batch in (rows[:200], rows[200:]):
        odd_tables.write(tmp_path / "data", form_requests=batch)
        daily_df = requests.monitor_requests_stream(spark, data_dir, tmp_path / "out")
    assert_matches_sql(daily_df, requests_sql.MONITOR_REQUESTS_STREAM, odd_dir)


def test_running_stream_relabels_earlier_rows_when_medians_change(spark, tmp_path):
    def append_records(town, *ages):
        odd_tables.write(
            tmp_path / "data",
            survey_records=[
                {"municipio_id": town, "genero": "F", "edad": age} for age in ages
            ],
        )

    def await_level_counts():
        query.processAllAvailable()
        return sorted(
            runner.read_latest_result(spark, tmp_path / "out", "levels", "").collect()
        )

    append_records(1, "30", "31", "70", None)
    query = tallies.build_level_count_writer(
        stream_table(spark, tmp_path / "data", "survey_records"), str(tmp_path / "out")
    ).start()
    try:
        assert await_level_counts() == [(1, 4, 1, 0.0)]
        append_records(2, "80", "81", "82")
        assert await_level_counts() == [(1, 4, 0, 1.0), (2, 3, 0, 1.0)]
    finally:
        query.stop()
