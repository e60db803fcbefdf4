"""Streaming aggregations per municipality. The state store holds only counts, never input rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabrisk.frames import build_schema_ddl, count_rows, named
from tabrisk.functions.literals import literal, is_in, stack_rows
from tabrisk.operators import cleaning, labelling, scoring
from tabrisk.operators.metrics import CONFUSION_MATRIX
from tabrisk.operators.profiling import compute_histogram
from tabrisk.operators.scoring import ModelBundle
from tabrisk.plans.inputs import load_bundle
from tabrisk.rules import LEVEL_COLUMN, LEVELS
from tabrisk.sellers import LEVEL_INPUT_COLUMNS, RULES
from tabrisk.sources.bundles import SERVED_BUNDLE_NAME
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir
from tabrisk.sources.tables import stream_table
from tabrisk.streaming.runner import (
    batch_by_batch,
    get_batch_dir,
    run_available_now,
    read_latest_result,
)

_LEVELS = "municipio_id BIGINT, n BIGINT, n_alto BIGINT, median_score DOUBLE"
_ACCURACY = f"municipio_id BIGINT, {build_schema_ddl('BIGINT', CONFUSION_MATRIX.cells)}, accuracy DOUBLE, weighted_f1 DOUBLE"
_LEVEL_RULES = RULES.restricted_to(LEVEL_INPUT_COLUMNS)


def _aggregate_levels(counts: DataFrame) -> DataFrame:
    age_counts_df = counts.filter("is_age")
    score_counts_df = counts.filter("NOT is_age")
    score_sql = labelling.resolve_score_sql(
        _LEVEL_RULES, compute_histogram(age_counts_df, "edad", weight="n").median()
    )
    threshold = literal(
        compute_histogram(score_counts_df, score_sql, weight="n").median()
    )
    aggregates = named(
        n="sum(n)",
        n_alto=f"sum(if({score_sql} > {threshold}, n, 0))",
        median_score=f"double({threshold})",
    )
    return score_counts_df.groupBy("municipio_id").agg(*aggregates)


def build_level_count_writer(records_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that maintains the ``levels`` table.

    New records shift the medians, which can change the level of existing records. The state therefore holds counts
    by age and by each municipality's candidate scores, and every batch recomputes the levels from those counts.
    """
    group_keys = ("is_age", "edad", "municipio_id", "score", "raised_score")
    age_row = ("true", "edad", "NULL", "NULL", "NULL")
    score_row = ("false", "NULL", "municipio_id", "score", "raised_score")
    counts = (
        cleaning.parse_answers(records_df, _LEVEL_RULES)
        .transform(labelling.with_possible_scores, _LEVEL_RULES)
        .select(stack_rows([age_row, score_row], group_keys))
        .transform(count_rows, *group_keys)
    )

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        with new_release(
            state_df.sparkSession, get_batch_dir(out_dir, batch_id)
        ) as release:
            release.write(counts=state_df)
            release.write(levels=_aggregate_levels(release.read("counts")))

    return batch_by_batch(counts, out_dir, process_batch, mode="complete")


def survey_levels_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process new survey records and return the updated count of vulnerable sellers per municipality."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_available_now(
        build_level_count_writer(
            stream_table(spark, data_dir, "survey_records"), out_dir
        )
    )
    return read_latest_result(spark, out_dir, "levels", _LEVELS)


def build_case_evaluation_writer(
    cases_df: DataFrame, bundle: ModelBundle, out_dir: str
) -> DataStreamWriter:
    """Build a writer that maintains the ``accuracy`` table: the confusion matrix and metrics per municipality."""
    counts = (
        scoring.score(cases_df.filter(is_in(LEVEL_COLUMN, LEVELS)), bundle)
        .groupBy("municipio_id")
        .agg(*CONFUSION_MATRIX.counts())
    )

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        with new_release(
            state_df.sparkSession, get_batch_dir(out_dir, batch_id)
        ) as release:
            metric_columns = named(
                accuracy=CONFUSION_MATRIX.accuracy,
                weighted_f1=CONFUSION_MATRIX.weighted("f1"),
            )
            release.write(accuracy=state_df.select("*", *metric_columns))

    return batch_by_batch(counts, out_dir, process_batch, mode="complete")


def evaluate_cases_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Process newly reviewed cases and return the updated model accuracy per municipality."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_available_now(
        build_case_evaluation_writer(
            stream_table(spark, data_dir, "reviewed_cases"),
            load_bundle(spark, data_dir, bundle),
            out_dir,
        )
    )
    return read_latest_result(spark, out_dir, "accuracy", _ACCURACY)
