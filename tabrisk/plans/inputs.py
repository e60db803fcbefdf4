"""Input table loaders shared by multiple jobs."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.frames import count_rows
from tabrisk.functions.literals import literal, is_in
from tabrisk.operators import cleaning, forms, scoring
from tabrisk.operators.encoding import FeatureEncoding, normalise_inputs
from tabrisk.operators.labelling import FittedPreprocessor
from tabrisk.operators.scoring import ModelBundle
from tabrisk.rules import LEVEL_COLUMN, LEVELS
from tabrisk.sellers import FEATURES, GENDER, RULES
from tabrisk.session import run_concurrently
from tabrisk.sources.bundles import find_bundle
from tabrisk.sources.tables import read_table


def load_bundle(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle
) -> ModelBundle:
    """Load a model bundle by name, raising if it is missing or invalid. A ``ModelBundle`` is returned unchanged."""
    if isinstance(bundle, ModelBundle):
        return bundle
    return find_bundle(read_table(spark, data_dir, "model_bundles"), bundle, FEATURES)


def _read_survey(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_records").selectExpr(
        *dict.fromkeys((GENDER.column, *columns))
    )


def prepare_survey(
    spark: SparkSession, data_dir: str, *answer_columns: str
) -> FittedPreprocessor:
    """Fit the cleaning rules for the gender column and the given answer columns."""
    return FittedPreprocessor.fit(
        _read_survey(spark, data_dir, "record_id", "municipio_id", *answer_columns),
        RULES,
    )


def prepare_aggregated_survey(
    spark: SparkSession, data_dir: str, *columns: str
) -> FittedPreprocessor:
    """Fit the cleaning rules for a report, grouping records by gender and ``columns`` with a row count ``n``."""
    return FittedPreprocessor.fit(
        _read_survey(spark, data_dir, *columns), RULES, counted=True
    )


def load_filtered_records(
    spark: SparkSession, data_dir: str, *answer_columns: str
) -> DataFrame:
    """Load the records that pass the gender filter, with the given answers parsed but not collapsed or imputed."""
    records_df = _read_survey(spark, data_dir, "municipio_id", *answer_columns)
    return cleaning.parse_answers(records_df, RULES.restricted_to(records_df.columns))


def cases(
    spark: SparkSession,
    data_dir: str,
    label_column: str = LEVEL_COLUMN,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Load the reviewed cases (field visits) whose label is one of ``levels``."""
    return read_table(spark, data_dir, "reviewed_cases").filter(
        is_in(label_column, levels)
    )


class EncodedCases(NamedTuple):
    rows: DataFrame
    encoding: FeatureEncoding
    counts: dict[str, int]


def load_encoded_cases(
    spark: SparkSession,
    data_dir: str,
    label_column: str = LEVEL_COLUMN,
    levels: Sequence[str] = LEVELS,
) -> EncodedCases:
    """Fit a feature encoding on all labelled cases and return the encoded rows, the encoding and the class counts."""
    cases_df = cases(spark, data_dir, label_column, levels).withColumns(
        normalise_inputs(FEATURES)
    )
    encoding, counts = run_concurrently(
        spark,
        lambda: FeatureEncoding.fit(cases_df, FEATURES),
        count_rows(cases_df, label_column).collect,
    )
    return EncodedCases(encoding.apply(cases_df), encoding, dict(counts))


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid requests, including duplicates. Jobs deduplicate after pruning columns to reduce shuffle size."""
    return forms.filter_valid_forms(
        read_table(spark, data_dir, "form_requests"), FEATURES
    )


def load_scored_requests(
    spark: SparkSession, data_dir: str, bundle: str | ModelBundle
) -> DataFrame:
    return scoring.score(
        load_valid_requests(spark, data_dir),
        load_bundle(spark, data_dir, bundle),
        forms.inputs(FEATURES),
    )


def split_into_periods(
    df: DataFrame, time_column: str, periods: int
) -> Iterator[DataFrame]:
    """Split a backlog into equal time ranges so a backfill can commit incrementally. ``time_column`` must be non-null."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).head()
    boundaries = (
        [
            literal(min_time + (max_time - min_time) * i / periods)
            for i in range(1, periods)
        ]
        if min_time
        else []
    )
    for start, end in pairwise([None, *boundaries, None]):
        yield df.filter(f"{time_column} >= {start}" if start else "true").filter(
            f"{time_column} < {end}" if end else "true"
        )
