"""Test helpers for reading tables without Spark and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        value for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect a block's stage metrics: ``stages``, ``bytes_read``, ``bytes_shuffled``, ``rows_shuffled`` and ``rows_written``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                stages=int(stage.numCompleteTasks() > 0),
                bytes_read=stage.inputBytes(),
                bytes_shuffled=stage.shuffleWriteBytes(),
                rows_shuffled=stage.shuffleWriteRecords(),
                rows_written=stage.outputRecords(),
            )
