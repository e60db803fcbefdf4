"""Streaming scoring and monitoring of form requests.

Duplicate requests can arrive arbitrarily late, so a watermark could never safely evict deduplication state.
These streams keep no Spark state and instead deduplicate against the date partitions of the log they write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tabrisk.frames import named, sums
from tabrisk.operators import forms, scoring
from tabrisk.operators.scoring import ModelBundle
from tabrisk.plans.inputs import load_bundle
from tabrisk.plans.serving import RequestLog
from tabrisk.rules import HIGH, LOW
from tabrisk.sellers import FEATURES
from tabrisk.sources.bundles import SERVED_BUNDLE_NAME
from tabrisk.sources.dated_log import DatePartitionedLog
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir
from tabrisk.sources.tables import stream_table
from tabrisk.streaming.runner import (
    batch_by_batch,
    get_batch_dir,
    run_available_now,
    read_previous_result,
    read_latest_result,
)

_OUTCOMES = "request_id BIGINT, prediction STRING, was_unknown BOOLEAN, batch_id BIGINT, request_date DATE"
_DAYS = (
    "request_date DATE, n_requests BIGINT, n_rejected BIGINT, n_alto BIGINT, n_bajo BIGINT, "
    "n_unknown BIGINT, alto_share DOUBLE, unknown_share DOUBLE"
)


def build_request_scoring_writer(
    requests_df: DataFrame, bundle: ModelBundle, out_dir: str
) -> DataStreamWriter:
    """Build a writer that appends each request exactly once to the ``RequestLog`` in ``out_dir``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        RequestLog(batch_df.sparkSession, out_dir).take(batch_df, bundle)

    return batch_by_batch(requests_df, out_dir, process_batch)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Score the form requests received since the last run and return the full log."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_available_now(
        build_request_scoring_writer(
            stream_table(spark, data_dir, "form_requests"),
            load_bundle(spark, data_dir, bundle),
            out_dir,
        )
    )
    return RequestLog(spark, out_dir).results()


def _update_daily_stats(days: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    count_exprs = {
        "n_requests": "1",
        "n_rejected": "int(prediction IS NULL)",
        "n_alto": f"int(prediction <=> '{HIGH}')",
        "n_bajo": f"int(prediction <=> '{LOW}')",
        "n_unknown": "int(was_unknown IS TRUE)",
    }
    combined_df = days.select("request_date", *count_exprs).unionByName(
        outcomes_df.select("request_date", *named(**count_exprs))
    )
    share_columns = named(
        **{
            f"{name}_share": f"try_divide(n_{name}, n_alto + n_bajo)"
            for name in ("alto", "unknown")
        }
    )
    return (
        combined_df.groupBy("request_date")
        .agg(*sums(*count_exprs))
        .select("*", *share_columns)
    )


def _predict_outcomes(requests_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return the prediction for each request, or null if the request is rejected."""
    return scoring.score(
        forms.with_rejection_reason(requests_df, FEATURES),
        bundle,
        forms.inputs(FEATURES),
    ).selectExpr(
        "request_id",
        "if(reason IS NULL, prediction, NULL) AS prediction",
        "if(reason IS NULL, was_unknown, NULL) AS was_unknown",
        "to_date(submitted_at) AS request_date",
    )


def build_request_monitoring_writer(
    requests_df: DataFrame, bundle: ModelBundle, out_dir: str
) -> DataStreamWriter:
    """Build a writer that updates the ``days`` table with the requests first seen in each micro-batch.

    The log stores the ID of each request's first batch, so a replayed batch identifies the same requests as new.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        outcomes_df = _predict_outcomes(batch_df, bundle).withColumn(
            "batch_id", lit(batch_id)
        )
        outcome_log = DatePartitionedLog(
            spark,
            f"{out_dir}/outcomes",
            _OUTCOMES,
            key="request_id",
            day="request_date",
        )
        outcome_log.add(outcomes_df)
        new_outcomes_df = outcome_log.read_around(outcomes_df).filter(
            col("batch_id") == batch_id
        )
        with new_release(spark, get_batch_dir(out_dir, batch_id)) as release:
            release.write(
                days=_update_daily_stats(
                    read_previous_result(spark, out_dir, batch_id, "days", _DAYS),
                    new_outcomes_df,
                )
            )

    return batch_by_batch(requests_df, out_dir, process_batch)


def monitor_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Update and return the daily request volume, rejection count, class distribution and unknown-category rate."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_available_now(
        build_request_monitoring_writer(
            stream_table(spark, data_dir, "form_requests"),
            load_bundle(spark, data_dir, bundle),
            out_dir,
        )
    )
    return read_latest_result(spark, out_dir, "days", _DAYS)
