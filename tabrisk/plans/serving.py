"""Jobs that score form requests, tables and files with a saved model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, to_date, trunc

from tabrisk.frames import computed_once, count_rows, named
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, is_in, stack_rows
from tabrisk.operators import forms, scoring
from tabrisk.operators.encoding import TableEncoder, encoders_to_table
from tabrisk.operators.ordering import top_per_group
from tabrisk.operators.scoring import ModelBundle
from tabrisk.plans.inputs import (
    load_bundle,
    prepare_survey,
    load_scored_requests,
    load_valid_requests,
)
from tabrisk.rules import DISPLAY_CLASSES, HIGH, LEVEL_COLUMN
from tabrisk.sellers import FEATURES, FILE_LAYOUT, RULES
from tabrisk.session import run_concurrently
from tabrisk.sources.bundles import SERVED_BUNDLE_NAME
from tabrisk.sources.dated_log import DatePartitionedLog
from tabrisk.sources.deliveries import IngestionResult
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir
from tabrisk.sources.tables import SCHEMAS, read_table

_RESULT_COLUMNS = (
    "scored_date",
    "prediction",
    "display_class",
    "p_alto",
    "p_bajo",
    "was_unknown",
)
_ENCODED_COLUMN_TYPES = {
    "genero": "INT",
    "edad": "DOUBLE",
    "nacionalidad": "INT",
    "producto_que_vende": "INT",
}


def _with_predictions(requests_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add the encoded feature and prediction columns to valid requests."""
    encoded_df = scoring.with_encoded_features(
        requests_df, bundle, forms.inputs(FEATURES)
    )
    return (
        scoring.with_verdict(encoded_df, bundle.margin())
        .withColumnsRenamed(
            {
                scoring.VALUE_PREFIX + name: f"encoded_{name}"
                for name in _ENCODED_COLUMN_TYPES
            }
        )
        .withColumn("display_class", scoring.display_class("prediction"))
    )


@dataclass(frozen=True)
class RequestLog:
    """Deduplicated request log: ``scored`` (with results) is partitioned by day and ``rejected`` by month.

    Raw fields are stored as submitted, and ``encoded_<field>`` holds the corresponding model input.
    """

    spark: SparkSession
    folder: str

    @property
    def scored(self) -> DatePartitionedLog:
        results_ddl = "prediction STRING, display_class STRING, p_alto DOUBLE, p_bajo DOUBLE, was_unknown BOOLEAN"
        encoded_ddl = ", ".join(
            f"encoded_{name} {sql_type}"
            for name, sql_type in _ENCODED_COLUMN_TYPES.items()
        )
        schema = f"{SCHEMAS['form_requests']}, {encoded_ddl}, margin DOUBLE, {results_ddl}, scored_date DATE"
        return DatePartitionedLog(
            self.spark,
            f"{self.folder}/scored",
            schema,
            key="request_id",
            day="scored_date",
        )

    @property
    def rejected(self) -> DatePartitionedLog:
        schema = f"{SCHEMAS['form_requests']}, reason STRING, month DATE"
        return DatePartitionedLog(
            self.spark, f"{self.folder}/rejected", schema, key="request_id", day="month"
        )

    def take(self, requests_df: DataFrame, bundle: ModelBundle) -> None:
        """Validate and score a batch of requests, and append those not already in the log."""
        checked_df = forms.with_rejection_reason(requests_df, FEATURES)
        valid_df = checked_df.filter("reason IS NULL").withColumn(
            "scored_date", to_date("submitted_at")
        )
        rejected_df = checked_df.filter("reason IS NOT NULL").withColumn(
            "month", trunc("submitted_at", "month")
        )
        if any(
            isinstance(encoder, TableEncoder)
            for encoder in bundle.encoding.encoders.values()
        ):
            # Joining an encoder's lookup table may shuffle, so score before the log partitions the rows by day.
            append_scored = partial(
                self.scored.add, _with_predictions(valid_df, bundle)
            )
        else:
            append_scored = partial(
                self.scored.add,
                valid_df,
                derive=lambda new_df: _with_predictions(new_df, bundle),
            )
        run_concurrently(
            self.spark, append_scored, lambda: self.rejected.add(rejected_df)
        )

    def results(self) -> DataFrame:
        return self.scored.read().select("request_id", *_RESULT_COLUMNS)

    def explained_results(self) -> DataFrame:
        """Return the results with the margin and encoded features. Features the model did not use are null."""
        encoded_exprs = (f"encoded_{name} AS {name}" for name in _ENCODED_COLUMN_TYPES)
        prediction_cols = (
            "was_unknown",
            "margin",
            "p_alto",
            "p_bajo",
            "prediction",
            "display_class",
        )
        return self.scored.read().selectExpr(
            "request_id", "scored_date", *encoded_exprs, *prediction_cols
        )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Validate and score form requests, append them to the ``RequestLog`` in ``out_dir``, and return its results."""
    request_log = RequestLog(spark, resolve_output_dir(spark, out_dir))
    request_log.take(
        read_table(spark, data_dir, "form_requests"),
        load_bundle(spark, data_dir, bundle),
    )
    return request_log.results()


def rejected_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the requests that fail validation, with the reason. Writes the full rows as ``rejected``."""
    requests_df = read_table(spark, data_dir, "form_requests")
    rejected_df = forms.with_rejection_reason(requests_df, FEATURES).filter(
        "reason IS NOT NULL"
    )
    with new_release(spark, out_dir) as release:
        release.write(
            rejected=count_rows(rejected_df, *rejected_df.columns, into="deliveries")
        )
    return release.read("rejected").select(
        "request_id", "submitted_at", "edad", "reason", "deliveries"
    )


def score_cases(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Batch-score all reviewed cases, regardless of their label."""
    scored_df = scoring.score(
        read_table(spark, data_dir, "reviewed_cases"),
        load_bundle(spark, data_dir, bundle),
    )
    return scored_df.select("case_id", "prediction", "p_alto", "p_bajo", "was_unknown")


def score_survey(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Score the cleaned survey with a saved model, and return each prediction with the rule-based label."""
    model = load_bundle(spark, data_dir, bundle)
    scored_df = scoring.score(
        computed_once(prepare_survey(spark, data_dir, *RULES.columns).labelled()), model
    )
    return scored_df.select(
        "record_id", LEVEL_COLUMN, "prediction", "p_alto", "p_bajo", "was_unknown"
    )


def score_survey_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Ingest and score the survey files, whose schemas may differ.

    Age defaults to 0 if a file has no age column; unparseable ages are imputed with the mean. Writes the same
    tables as ``ingest_survey_files``, plus ``scored``.
    """
    model = load_bundle(spark, data_dir, bundle)
    files_df = read_table(spark, data_dir, "survey_files")
    with new_release(spark, out_dir) as release:
        records_df = IngestionResult.write(files_df, FILE_LAYOUT, release).records(
            "absent_columns"
        )
        records_df = records_df.withColumn(
            "edad", expr("if(array_contains(absent_columns, 'edad'), '0', edad)")
        )
        scored_df = scoring.score(
            records_df, model, scoring.parse_text_inputs(FEATURES, records_df.columns)
        )
        release.write(
            scored=scored_df.select(
                "file_id", "record_no", "p_bajo", "prediction", "was_unknown"
            )
        )
    return release.read("scored")


def score_with_training_rules(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Rescore requests after applying the training-time cleaning rules, and flag the predictions that change."""
    model = load_bundle(spark, data_dir, bundle)
    return (
        load_scored_requests(spark, data_dir, model)
        .selectExpr("request_id", *FEATURES.names, "prediction AS plain_prediction")
        .transform(computed_once)
        .transform(forms.cleaned_as_in_training, model, RULES)
        .transform(scoring.score, model)
        .select("request_id", "p_bajo", "prediction", "plain_prediction")
        .distinct()
        .withColumn("changed", expr("prediction != plain_prediction"))
    )


def request_advice(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Return each request's display class and class percentages, with one row per follow-up action."""
    # The table is unique on display_class, so at most two rows are broadcast.
    advice_df = read_table(spark, data_dir, "advice_lists").filter(
        is_in("display_class", DISPLAY_CLASSES.values())
    )
    return (
        load_scored_requests(spark, data_dir, bundle)
        .select("request_id", "prediction", "p_alto", "p_bajo")
        .distinct()
        .withColumn("display_class", scoring.display_class("prediction"))
        .select(
            "*",
            *named(
                pct_vulnerable="bround(p_alto * 100, 2)",
                pct_no_vulnerable="bround(p_bajo * 100, 2)",
            ),
        )
        .join(broadcast(advice_df), "display_class", "left")
        .selectExpr("*", "posexplode_outer(actions) AS (place, action)")
        .withColumn("position", expr("coalesce(place + 1, 0)"))
        .select(
            "request_id",
            "position",
            "display_class",
            "pct_vulnerable",
            "pct_no_vulnerable",
            "action",
        )
    )


def priority_requests(
    spark: SparkSession,
    data_dir: str,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most vulnerable applicants in each municipality, to prioritise follow-up."""
    return (
        load_scored_requests(spark, data_dir, bundle)
        .filter("municipio_id IS NOT NULL")
        .select("municipio_id", "request_id", "prediction", "margin", "p_alto")
        .transform(computed_once)
        .filter(col("prediction") == HIGH)
        .distinct()
        .transform(top_per_group, ["municipio_id"], ["margin", "request_id"], k)
        .select("municipio_id", "rank", "request_id", "p_alto")
    )


def _load_encoded_requests(
    spark: SparkSession, data_dir: str, model: ModelBundle
) -> DataFrame:
    """Load valid requests, normalise their categories, and add ``<field>_code`` columns (null for unseen values)."""
    requests_df = (
        load_valid_requests(spark, data_dir)
        .withColumns({name: cells.standard(name) for name in FEATURES.categories})
        .withColumns(
            {f"{name}_code": cells.parse_checkbox(name) for name in FEATURES.flags}
        )
    )
    for name in FEATURES.categories:
        requests_df = model.encoding.encoders[name].encode(
            requests_df, name, f"{name}_code"
        )
    return requests_df


def form_option_usage(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """List the form options the model supports, with the number of requests that selected each."""
    model = load_bundle(spark, data_dir, bundle)
    options = forms.get_form_options(model)
    option_counts_df = (
        _load_encoded_requests(spark, data_dir, model)
        .selectExpr("request_id", *(f"{name}_code AS {name}" for name in options))
        .distinct()
        .unpivot([], list(options), "field", "code")
        .transform(count_rows, "field", "code", into="n_requests")
    )
    usage_df = encoders_to_table(spark, options).join(
        option_counts_df, ["field", "code"], "left"
    )
    return usage_df.selectExpr(
        "field", "value", "code", "coalesce(n_requests, 0) AS n_requests"
    )


def unknown_category_report(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle = SERVED_BUNDLE_NAME
) -> DataFrame:
    """Report submitted category values that were unseen in training, and the fallback value used for each."""
    model = load_bundle(spark, data_dir, bundle)
    unknown_exprs = [
        (literal(name), f"if({name}_code IS NULL, {name}, NULL)")
        for name in FEATURES.categories
    ]
    # Safe to broadcast: one row per categorical feature.
    fallbacks_df = broadcast(
        encoders_to_table(spark, model.encoding.encoders).filter("code = 0")
    )
    return (
        _load_encoded_requests(spark, data_dir, model)
        .select(
            "request_id",
            to_date("submitted_at").alias("day"),
            stack_rows(unknown_exprs, ["field", "value"]),
        )
        .filter("value IS NOT NULL")
        .distinct()
        .groupBy("field", "value")
        .agg(*named(n_requests="count(*)", first_date="min(day)", last_date="max(day)"))
        .join(fallbacks_df.selectExpr("field", "value AS treated_as"), "field", "left")
        .select("field", "value", "treated_as", "n_requests", "first_date", "last_date")
    )
