"""End-to-end survey training pipeline: label, split, oversample, tune, refit, evaluate and save."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabrisk.frames import count_rows, create_local_df, named
from tabrisk.functions.literals import quoted
from tabrisk.operators import tuning
from tabrisk.operators.evaluation import Evaluation
from tabrisk.operators.labelling import FittedPreprocessor
from tabrisk.operators.metrics import METRIC_NAMES
from tabrisk.operators.ordering import number_rows
from tabrisk.operators.oversampling import ClassImbalance, synthesise_minority_weighted
from tabrisk.operators.scoring import ModelBundle, with_verdict
from tabrisk.operators.splitting import (
    N_FOLDS,
    class_counts,
    random_split,
    validate_class_counts,
)
from tabrisk.operators.tuning import Candidate
from tabrisk.plans.serving import RequestLog
from tabrisk.rules import HIGH, LEVEL_COLUMN, LEVELS, Rules
from tabrisk.sellers import FEATURES, FILE_LAYOUT, RULES
from tabrisk.session import run_concurrently
from tabrisk.sources.bundles import BundleStore
from tabrisk.sources.deliveries import (
    IngestionResult,
    find_columns_missing_from_all_files,
)
from tabrisk.sources.exports import copy_export
from tabrisk.sources.releases import Release, new_release
from tabrisk.sources.storage import resolve_output_dir, checkpoint_to_storage
from tabrisk.sources.tables import read_table, read_table_with_inferred_schema

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "n_read BIGINT, n_kept BIGINT, n_alto BIGINT, n_test BIGINT, n_synthetic BIGINT, "
    "best_c DOUBLE, best_penalty STRING, cv_f1 DOUBLE, "
    "accuracy DOUBLE, weighted_precision DOUBLE, weighted_recall DOUBLE, weighted_f1 DOUBLE, auc DOUBLE"
)


def _train(
    records_df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    rules: Rules,
    release: Release,
) -> tuple[ModelBundle, Candidate]:
    """Train on raw survey records, write all output tables, and return the model and the best candidate."""
    spark = records_df.sparkSession
    feature_columns = list(map(quoted, features))
    preprocessor = FittedPreprocessor.fit(records_df, rules)
    for column in preprocessor.absent:
        logger.warning("column %s is absent; its rule is skipped", column)
    encoding = preprocessor.encoding(FEATURES.chosen(features))
    validate_class_counts(preprocessor.level_counts, minimum=2)
    release.write(
        features=encoding.apply(preprocessor.labelled()).select(
            *id_columns, *feature_columns, LEVEL_COLUMN
        )
    )
    split = random_split(release.read("features"), id_columns, N_FOLDS)

    # Integer ages and low-cardinality categories yield far fewer distinct feature vectors than rows,
    # so train on the distinct vectors weighted by their counts.
    weighted_df = checkpoint_to_storage(
        count_rows(split.rows, LEVEL_COLUMN, *feature_columns, "fold")
    )
    train_df = weighted_df.filter("fold IS NOT NULL")
    test_df = weighted_df.filter("fold IS NULL")
    synthetic_df = checkpoint_to_storage(
        synthesise_minority_weighted(
            train_df, encoding, ClassImbalance.of(split.train_counts), N_FOLDS
        )
    )
    balanced_df = train_df.unionByName(synthetic_df)
    search = tuning.grid_search(balanced_df, features, weight="n")

    margin = search.best.refit.margin(features)
    tables = {
        "rated": with_verdict(split.rows, margin).select(
            *id_columns, LEVEL_COLUMN, "split", "margin", "p_bajo", "prediction"
        ),
        "class_counts": class_counts(
            {"train": train_df, "test": test_df, "oversampled": balanced_df}, weight="n"
        ),
        **search.tables(spark),
    }
    evaluation = Evaluation(with_verdict(test_df, margin), weight="n")
    run_concurrently(
        spark, lambda: release.write(**tables), lambda: evaluation.write_to(release)
    )
    return ModelBundle.of(encoding, search.best.refit), search.best


def train_on_survey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_as: str = "survey",
    features: Sequence[str] = FEATURES.names,
    rules: Rules = RULES,
) -> DataFrame:
    """Train the vulnerability model on the survey table, save it, and return a prediction for each record.

    Writes ``features``, ``rated``, ``class_counts``, ``candidates``, ``fold_scores`` and the test set evaluation.
    The label is derived from four of the features (target leakage), so near-perfect metrics prove little.
    """
    records_df = read_table_with_inferred_schema(spark, data_dir, "survey_records")
    with new_release(spark, out_dir) as release:
        bundle, _ = _train(records_df, ["record_id"], features, rules, release)
    BundleStore(spark, release.folder).save(save_as, bundle)
    return release.read("rated").drop("margin")


def train_on_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_as: str = "survey",
    features: Sequence[str] = FEATURES.names,
    rules: Rules = RULES,
) -> DataFrame:
    """Train on the selected features from a directory of '.csv' files and return a prediction for each record.

    Rules for columns missing from all files are skipped with a warning; the job fails if a selected feature needs one.
    Writes the outputs of ``ingest_export`` and ``train_on_survey``, plus ``warnings``.
    """
    with new_release(spark, out_dir) as release:
        records_df = copy_export(data_dir, FILE_LAYOUT, release).withColumnRenamed(
            FILE_LAYOUT.key, "record_id"
        )
        missing_columns = find_columns_missing_from_all_files(
            release.read("files"), FILE_LAYOUT
        )
        warnings = [(name, "absent_column") for name in missing_columns]
        release.write(
            warnings=create_local_df(spark, warnings, "field STRING, warning STRING")
        )

        # Record IDs may be null or duplicated. Numbering rows by content hash keeps the train/test split
        # independent of how the records are distributed across files.
        answers_df = records_df.select(
            "record_id",
            *(name for name in rules.columns if name not in missing_columns)
        )
        tiebreakers = named(
            _content="xxhash64(string(struct(*)))",
            _copy="monotonically_increasing_id()",
        )
        numbered_df = number_rows(
            answers_df.select("*", *tiebreakers),
            ["record_id", "_content", "_copy"],
            "row_no",
        ).rows
        bundle, _ = _train(
            numbered_df.drop("_content", "_copy"),
            ["record_id", "row_no"],
            features,
            rules,
            release,
        )
    BundleStore(spark, release.folder).save(save_as, bundle)
    return release.read("rated").drop("row_no")


def _build_summary(
    release: Release, n_read: int, best_candidate: Candidate
) -> DataFrame:
    counts = {
        (stage, level): n for stage, level, n in release.read("class_counts").collect()
    }
    metrics = dict(release.read("metrics").collect())

    def sum_counts(*stages: str, levels: Sequence[str] = LEVELS) -> int:
        return sum(
            counts.get((stage, level), 0) for stage in stages for level in levels
        )

    n_kept = sum_counts("train", "test")
    n_alto = sum_counts("train", "test", levels=[HIGH])
    row_counts = (
        n_read,
        n_kept,
        n_alto,
        sum_counts("test"),
        sum_counts("oversampled") - sum_counts("train"),
    )
    metric_values = (metrics[name] for name in ("accuracy", *METRIC_NAMES, "auc"))
    return create_local_df(
        release.spark,
        [
            (
                *row_counts,
                *best_candidate.penalty,
                best_candidate.mean_f1,
                *metric_values,
            )
        ],
        _SUMMARY_SCHEMA,
    )


def train_on_deliveries(
    files_df: DataFrame,
    out_dir: str | None = None,
    save_as: str = "survey",
    features: Sequence[str] = FEATURES.names,
    rules: Rules = RULES,
) -> DataFrame:
    """Ingest a table of raw delimited files, then tune, evaluate and save a model. Return a one-row summary.

    Writes the outputs of ``ingest_survey_files`` and ``train_on_survey``, plus ``summary``. If a stage
    fails, neither the tables nor the model are published.
    """
    with new_release(files_df.sparkSession, out_dir) as release:
        ingested = IngestionResult.write(files_df, FILE_LAYOUT, release)
        n_read, missing_columns = run_concurrently(
            release.spark,
            ingested.records().count,
            lambda: find_columns_missing_from_all_files(ingested.files(), FILE_LAYOUT),
        )
        bundle, best_candidate = _train(
            ingested.records().drop(*missing_columns),
            ["file_id", "record_no"],
            features,
            rules,
            release,
        )
        release.write(summary=_build_summary(release, n_read, best_candidate))
    BundleStore(release.spark, release.folder).save(save_as, bundle)
    return release.read("summary")


def train_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_as: str = "survey",
) -> DataFrame:
    """Train, evaluate and save the vulnerability model on all delivered survey files, and summarise the run."""
    return train_on_deliveries(
        read_table(spark, data_dir, "survey_files"), out_dir, save_as
    )


def train_and_score(
    survey: DataFrame | str,
    requests_df: DataFrame,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES.names,
) -> DataFrame:
    """Train on a table of delivered files or a directory of '.csv' files, serve the model, and score form requests.

    The model is saved and marked as served only after training succeeds, and scoring reloads it from storage like
    any downstream job. Writes the training tables and a ``RequestLog``; reruns append only new requests to the log.
    """
    spark = requests_df.sparkSession
    store = BundleStore(spark, resolve_output_dir(spark, out_dir))
    model_name = "survey"
    if isinstance(survey, DataFrame):
        train_on_deliveries(survey, store.folder, model_name, features)
    else:
        train_on_export(spark, survey, store.folder, model_name, features)
    store.serve(model_name)
    request_log = RequestLog(spark, store.folder)
    request_log.take(requests_df, store.load(store.served_name()))
    return request_log.explained_results()


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES.names,
) -> DataFrame:
    """Run the main pipeline as one job: train on the delivered files, serve the model, and score submitted forms."""
    files_df, requests_df = (
        read_table(spark, data_dir, name) for name in ("survey_files", "form_requests")
    )
    return train_and_score(files_df, requests_df, out_dir, features)
