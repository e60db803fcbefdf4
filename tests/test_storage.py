"""Tests for idempotency and failure recovery in releases, logs and the bundle store."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from tabrisk.errors import BundleNotFoundError, TabriskError, UnusableBundleError
from tabrisk.frames import create_local_df
from tabrisk.operators import profiling
from tabrisk.operators.encoding import TableEncoder
from tabrisk.plans import monitoring, monitoring_sql, serving, serving_sql
from tabrisk.plans.inputs import load_encoded_cases, load_bundle
from tabrisk.sources.bundles import BundleStore
from tabrisk.sources.dated_log import DatePartitionedLog
from tabrisk.sources.keyed_table import KeyedTable
from tabrisk.sources.releases import new_release, read_output
from tabrisk.sources.storage import resolve_output_dir, get_shared_dir
from tests.support import assert_matches_sql, assert_same_rows, run_sql, work_done


def test_readers_see_the_last_complete_release(spark, tmp_path):
    for size in (3, 5):
        with new_release(spark, tmp_path) as release:
            release.write(numbers=spark.range(size))
    with pytest.raises(InterruptedError), new_release(spark, tmp_path) as release:
        release.write(numbers=spark.range(7))
        raise InterruptedError
    assert read_output(spark, tmp_path, "numbers").count() == 5


def test_output_defaults_to_the_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_dir(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_a_configured_shared_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(TabriskError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)


def test_log_deduplicates_keys_after_an_interrupted_write(spark, tmp_path):
    log = DatePartitionedLog(
        spark, str(tmp_path), "id BIGINT, note STRING, day DATE", key="id", day="day"
    )
    first_batch = [(1, "first", date(2025, 1, 1)), (2, "first", None)]
    second_batch = [
        (1, "second", date(2025, 1, 1)),
        (2, "second", None),
        (3, "second", date(2025, 1, 2)),
    ]
    log.add(create_local_df(spark, first_batch * 2, log.schema))
    # Simulate the files left by a write that is killed after a task commit but before the job commit.
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202501020000_0001_m_000000"
    )
    create_local_df(spark, second_batch[2:], log.schema).write.partitionBy(
        "day"
    ).parquet(str(orphaned_task_dir))
    log.add(create_local_df(spark, second_batch, log.schema))
    assert_same_rows(log.read().collect(), first_batch + second_batch[2:])


def test_small_late_batch_does_not_shuffle_the_existing_log(spark, tmp_path):
    log = DatePartitionedLog(
        spark, str(tmp_path), "id BIGINT, day DATE", key="id", day="day"
    )
    column_exprs = ("id", "date_add(DATE '2025-03-01', int(id % 7)) AS day")
    log.add(spark.range(0, 100_000, 2).selectExpr(*column_exprs))
    with work_done(spark) as metrics:
        log.add(spark.range(0, 100_000, 2501).selectExpr(*column_exprs))
    assert metrics["rows_written"] == 20 and metrics["rows_shuffled"] < 300
    assert log.read().count() == log.read().distinct().count() == 50_020


def test_merge_writes_only_the_incoming_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=("town", "n"), version=("version",))
    table.merge(
        spark.range(20_000).selectExpr("id % 900 AS town", "id AS n", "2 AS version")
    )
    batch_df = spark.range(0, 20_100, 67).selectExpr(
        "id % 900 AS town", "id AS n", "int(1 + 2 * (id % 2)) AS version"
    )
    with work_done(spark) as metrics:
        table.merge(batch_df.union(batch_df))
    assert metrics["rows_written"] == 300 and metrics["bytes_read"] == 0

    for _ in range(2):
        assert dict(table.read().groupBy("version").count().collect()) == {
            2: 20_000 - 149,
            3: 150,
        }
        table.compact()


def test_scoring_rerun_does_not_duplicate_logged_or_rejected_requests(
    spark, odd_dir, tmp_path
):
    serving.score_requests(spark, odd_dir, tmp_path)
    assert_matches_sql(
        serving.score_requests(spark, odd_dir, tmp_path, bundle="flat"),
        serving_sql.SCORE_REQUESTS,
        odd_dir,
    )
    rejected_df = (
        serving.RequestLog(spark, str(tmp_path))
        .rejected.read()
        .select("request_id", "reason")
    )
    assert_same_rows(
        rejected_df.collect(),
        [
            (row[0], row[3])
            for row in run_sql(serving_sql.REJECTED_REQUESTS, odd_dir)[1]
        ],
    )


def test_prediction_log_merge_is_idempotent(spark, odd_dir, tmp_path):
    monitoring.merge_into_prediction_log(spark, odd_dir, tmp_path, periods=3)
    rerun_df = monitoring.merge_into_prediction_log(
        spark, odd_dir, tmp_path, bundle="flat"
    )
    assert_matches_sql(rerun_df, monitoring_sql.MERGE_INTO_PREDICTION_LOG, odd_dir)


@pytest.mark.parametrize(
    ("name", "error"),
    [("nobody", BundleNotFoundError), ("few_weights", UnusableBundleError)],
)
def test_scoring_raises_before_writing_without_a_usable_bundle(
    spark, odd_dir, tmp_path, name, error
):
    with pytest.raises(error):
        serving.score_requests(spark, odd_dir, tmp_path, bundle=name)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["plain", "../../escape", "", "Ñ *{a,b}" * 50])
def test_bundle_round_trips_under_any_name(spark, odd_dir, tmp_path, name):
    store = BundleStore(spark, str(tmp_path / "store"))
    bundle = load_bundle(spark, odd_dir, "current")
    store.save(name, replace(bundle, intercept=9.0))
    store.save(name, bundle)
    assert store.load(name) == bundle
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
    with pytest.raises(BundleNotFoundError, match="other"):
        store.serve("other")


def test_table_and_list_encoder_bundles_score_identically(
    spark, odd_dir, tmp_path, monkeypatch
):
    list_bundle = replace(
        load_bundle(spark, odd_dir, "current"),
        encoding=load_encoded_cases(spark, odd_dir).encoding,
    )
    monkeypatch.setattr(profiling, "HEAD_SIZE", 3)
    store = BundleStore(spark, str(tmp_path))
    store.save(
        "wide",
        replace(list_bundle, encoding=load_encoded_cases(spark, odd_dir).encoding),
    )
    table_bundle = store.load("wide")
    assert isinstance(table_bundle.encoding.encoders["genero"], TableEncoder)
    assert_same_rows(
        *(
            serving.score_cases(spark, odd_dir, bundle).collect()
            for bundle in (table_bundle, list_bundle)
        )
    )
