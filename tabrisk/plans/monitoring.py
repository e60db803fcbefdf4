"""Jobs that maintain the prediction log and monitor it and the requests for drift that calls for retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, to_date, trunc

from tabrisk.frames import computed_once, count_rows, named
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, map_values, stack_rows
from tabrisk.operators import cleaning, forms, scoring
from tabrisk.operators.scoring import ModelBundle
from tabrisk.plans.inputs import (
    prepare_aggregated_survey,
    split_into_periods,
    load_bundle,
    load_valid_requests,
)
from tabrisk.rules import DISPLAY_CLASSES, HIGH, LEVEL_COLUMN, LOW
from tabrisk.sellers import FEATURES, RULES
from tabrisk.sources.bundles import SERVED_BUNDLE_NAME
from tabrisk.sources.dated_log import DatePartitionedLog
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir, checkpoint_to_storage
from tabrisk.sources.tables import SCHEMAS, read_table

# Retired models logged either the level or its display class.
_LOG_LABEL_TO_LEVEL = {
    label.upper(): level
    for level, display_class in DISPLAY_CLASSES.items()
    for label in (level, display_class)
}


def _with_logged_level(entries: DataFrame) -> DataFrame:
    normalized_df = entries.withColumns(
        {
            LEVEL_COLUMN: cells.standard("nivel_vulnerabilidad"),
            "log_date": to_date("logged_at"),
        }
    )
    return normalized_df.withColumn(
        LEVEL_COLUMN, map_values(LEVEL_COLUMN, _LOG_LABEL_TO_LEVEL)
    )


def load_prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and normalize the legacy log and drop exact duplicates. Writes ``log``, partitioned by date."""
    raw_df = read_table(spark, data_dir, "prediction_log")
    parsed_df = (
        count_rows(raw_df, *raw_df.columns, into="copies")
        .transform(_with_logged_level)
        .transform(cleaning.fold, RULES.categories)
        .withColumns({flag: cells.yes(flag) for flag in FEATURES.flags})
        .withColumns(
            {
                "edad": cells.number("edad"),
                "display_class": scoring.display_class(LEVEL_COLUMN),
            }
        )
        .select(
            "logged_at",
            *FEATURES.names,
            LEVEL_COLUMN,
            "display_class",
            "copies",
            "log_date",
        )
    )
    with new_release(spark, out_dir) as release:
        release.write_partitioned(
            "log", parsed_df.hint("rebalance", "log_date"), "log_date"
        )
    return release.read("log").drop("log_date")


def _rescore_legacy_log(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle
) -> DataFrame:
    legacy_df = read_table(spark, data_dir, "prediction_log")
    inputs = scoring.parse_text_inputs(FEATURES, legacy_df.columns)
    return scoring.score(legacy_df, load_bundle(spark, data_dir, bundle), inputs)


def rescore_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Rescore the legacy log and cross-tabulate logged and new predictions. Writes both per record as ``rescored``."""
    rescored_df = (
        computed_once(_rescore_legacy_log(spark, data_dir, bundle).drop("margin"))
        .transform(_with_logged_level)
        .fillna({LEVEL_COLUMN: "none"})
        .withColumnRenamed(LEVEL_COLUMN, "logged_nivel")
    )
    with new_release(spark, out_dir) as release:
        release.write(rescored=rescored_df)
    agg_exprs = named(
        n="count(*)", n_unknown="count_if(was_unknown)", mean_p_alto="avg(p_alto)"
    )
    return (
        release.read("rescored").groupBy("logged_nivel", "prediction").agg(*agg_exprs)
    )


def monitor_prediction_log(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Compute the legacy log's daily class distribution and share of entries with categories unknown to the model."""
    agg_exprs = named(
        n="count(*)",
        n_alto=f"count_if({LEVEL_COLUMN} = '{HIGH}')",
        n_bajo=f"count_if({LEVEL_COLUMN} = '{LOW}')",
        alto_share=f"try_divide(count_if({LEVEL_COLUMN} = '{HIGH}'), count({LEVEL_COLUMN}))",
        n_unknown="count_if(was_unknown)",
        unknown_share="count_if(was_unknown) / count(*)",
    )
    return (
        _with_logged_level(_rescore_legacy_log(spark, data_dir, bundle))
        .groupBy("log_date")
        .agg(*agg_exprs)
    )


def get_unified_log(spark: SparkSession, out_dir: str) -> DatePartitionedLog:
    """Return the log in ``out_dir`` that stores legacy entries and scored form requests with their raw inputs."""
    legacy_schema = SCHEMAS["prediction_log"]
    schema = f"entry_id STRING, source STRING, {legacy_schema}, {LEVEL_COLUMN} STRING, p_bajo DOUBLE, log_date DATE"
    return DatePartitionedLog(
        spark, f"{out_dir}/log", schema, key="entry_id", day="log_date"
    )


def merge_legacy_entries(log: DatePartitionedLog, legacy_df: DataFrame) -> None:
    """Merge legacy entries into the log. They have no natural key, so a hash of all columns is the surrogate key."""
    # Cast the timestamp to a string to preserve microsecond precision.
    hash_columns = (
        "string(logged_at)" if name == "logged_at" else name
        for name in legacy_df.columns
    )
    entry_id = (
        f"concat('legacy:', sha2(to_json(array({', '.join(hash_columns)})), 256))"
    )
    log.add(
        _with_logged_level(
            legacy_df.select("*", *named(entry_id=entry_id, source="'legacy'"))
        )
    )


def merge_requests(
    log: DatePartitionedLog, requests_df: DataFrame, bundle: ModelBundle
) -> None:
    """Score the valid requests in a batch and insert those that are not already in the log."""
    scored_df = scoring.score(
        forms.filter_valid_forms(requests_df, FEATURES), bundle, forms.inputs(FEATURES)
    )
    entry_columns = named(
        entry_id="concat('form:', request_id)",
        source="'form'",
        logged_at="submitted_at",
        nivel="prediction",
        log_date="to_date(submitted_at)",
    )
    log.add(scored_df.select(*entry_columns, *FEATURES.names, "p_bajo"))


def merge_into_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
    periods: int = 2,
) -> DataFrame:
    """Backfill the unified log with legacy entries, merge in scored requests period by period, and return counts."""
    model = load_bundle(spark, data_dir, bundle)
    log = get_unified_log(spark, resolve_output_dir(spark, out_dir))
    merge_legacy_entries(log, read_table(spark, data_dir, "prediction_log"))
    for batch_df in split_into_periods(
        read_table(spark, data_dir, "form_requests"), "submitted_at", periods
    ):
        merge_requests(log, batch_df, model)
    return count_rows(log.read(), "source", "log_date", LEVEL_COLUMN)


def _value_counts(counts_df: DataFrame, into: str, *group_columns: str) -> DataFrame:
    """Count the values of each cleaned field, weighting rows by ``n``. Ages are bucketed by decade."""
    unpivot_expr = stack_rows(
        [(literal(name), f"string({name})") for name in RULES.columns],
        ["field", "value"],
    )
    return (
        counts_df.withColumn("edad", expr("floor(edad / 10)"))
        .select(*group_columns, "n", unpivot_expr)
        .groupBy(*group_columns, "field", "value")
        .agg(F.sum("n").alias(into))
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between applicants and surveyed sellers per month and field, to decide when to retrain.

    The metric is the total variation distance. Both distributions sum to 1, so it equals the sum of the
    positive differences between each value's share of the requests and its share of the sellers.
    """
    preprocessor = prepare_aggregated_survey(spark, data_dir, *RULES.columns)
    sellers_df = preprocessor.imputed
    n_sellers = preprocessor.profile.total
    applicants_df = (
        forms.folded(
            load_valid_requests(spark, data_dir).withColumns(forms.inputs(FEATURES)),
            RULES,
        )
        .select(
            "request_id",
            trunc("submitted_at", "month").alias("month_start"),
            *RULES.columns,
        )
        .distinct()
        .transform(count_rows, "month_start", *RULES.columns)
    )
    request_counts_df = checkpoint_to_storage(
        _value_counts(applicants_df, "n_asking", "month_start")
    )
    # Small enough to broadcast: one row per calendar month and field.
    totals_df = broadcast(
        request_counts_df.groupBy("month_start", "field").agg(
            F.sum("n_asking").alias("n_requests")
        )
    )
    excess_share = (
        f"greatest(n_asking / n_requests - coalesce(n_surveyed, 0) / {n_sellers}, 0)"
    )
    distance = f"least(sum({excess_share}), 1)" if n_sellers else "double(NULL)"
    return (
        request_counts_df.join(
            _value_counts(sellers_df, "n_surveyed").hint("merge"),
            ["field", "value"],
            "left",
        )
        .join(totals_df, ["month_start", "field"], "left")
        .groupBy("month_start", "field", "n_requests")
        .agg(*named(distance=distance))
    )
