"""Test the scored request log: shuffle volume, file layout and edge cases."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tabrisk.frames import create_local_df
from tabrisk.operators import lookup
from tabrisk.operators.encoding import TableEncoder, encoders_to_table
from tabrisk.plans.inputs import load_bundle
from tabrisk.plans.serving import RequestLog
from tabrisk.sellers import FEATURES
from tabrisk.sources.dated_log import DatePartitionedLog
from tabrisk.sources.tables import SCHEMAS
from tests.support import assert_same_rows, work_done

# All form requests in this module are synthetic test data.
_OTHER_FIELDS = (
    "1 AS municipio_id",
    "'MASCULINO' AS genero",
    "'COLOMBIANA' AS nacionalidad",
    "'ROPA' AS producto_que_vende",
    *(f"string(NULL) AS {flag}" for flag in FEATURES.flags),
)


@pytest.fixture
def bundle(spark, odd_dir):
    return load_bundle(spark, odd_dir, "current")


@pytest.fixture
def requests(spark):
    """Return unsorted, valid form requests spanning three days."""
    submitted_at = (
        "make_timestamp_ntz(2025, 3, int(1 + id % 3), 0, 0, 0) AS submitted_at"
    )
    fields = (
        "id * 7919 % 3000 AS request_id",
        submitted_at,
        "string(id) AS edad",
        *_OTHER_FIELDS,
    )
    return spark.range(3000).selectExpr(*fields)


def test_scoring_does_not_increase_shuffle_size(spark, requests, bundle, tmp_path):
    baseline_log = DatePartitionedLog(
        spark,
        f"{tmp_path}/bare",
        f"{SCHEMAS['form_requests']}, day DATE",
        key="request_id",
        day="day",
    )
    with work_done(spark) as baseline_metrics:
        baseline_log.add(requests.selectExpr("*", "date(submitted_at) AS day"))
    with work_done(spark) as scoring_metrics:
        RequestLog(spark, str(tmp_path)).take(requests, bundle)
    assert scoring_metrics["rows_written"] == 3000
    assert scoring_metrics["bytes_shuffled"] < 1.05 * baseline_metrics["bytes_shuffled"]


def test_small_daily_partition_is_one_sorted_file_with_either_encoder(
    spark, requests, bundle, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    inline_encoders = bundle.encoding.encoders
    table_encoder = TableEncoder(
        encoders_to_table(spark, {"genero": inline_encoders["genero"]}).drop("field")
    )
    table_bundle = replace(
        bundle,
        encoding=replace(
            bundle.encoding, encoders={**inline_encoders, "genero": table_encoder}
        ),
    )
    logged_rows = []
    for name, model in {"listed": bundle, "joined": table_bundle}.items():
        log = RequestLog(spark, str(tmp_path / name))
        log.take(requests, model)
        logged_rows.append(log.scored.read().collect())
        ids_per_file = [
            pq.read_table(path)["request_id"].to_pylist()
            for path in tmp_path.glob(f"{name}/scored/*/*.parquet")
        ]
        assert len(ids_per_file) == 3 and all(
            ids == sorted(ids) for ids in ids_per_file
        )
    assert_same_rows(*logged_rows)


def test_null_and_duplicate_ids_are_logged_once_under_earliest_date(
    spark, bundle, tmp_path
):
    day_1 = datetime(2025, 3, 1)
    day_2 = datetime(2025, 3, 2)
    rows = [(1, day_1, "30")] * 2 + [
        (2, day_2, "30"),
        (2, day_1, "30"),
        (None, day_2, "30"),
        (None, day_1, "30"),
    ]
    rows += [(3, None, "30"), (4, day_1, None), (5, day_1, ""), (5, day_1, "")]
    requests_df = create_local_df(
        spark, rows, "request_id INT, submitted_at TIMESTAMP_NTZ, edad STRING"
    )
    log = RequestLog(spark, str(tmp_path))
    for batch_df in (
        requests_df.limit(0),
        requests_df,
        requests_df.filter("request_id IS NOT NULL"),
    ):
        log.take(batch_df.selectExpr("*", *_OTHER_FIELDS), bundle)
    day = date(2025, 3, 1)
    assert_same_rows(
        [row[:2] for row in log.results().collect()],
        [(1, day), (2, day), (None, day), (3, None)],
    )
    rejected_df = log.rejected.read().select("request_id", "reason")
    assert_same_rows(rejected_df.collect(), [(4, "missing_edad"), (5, "bad_edad")])
