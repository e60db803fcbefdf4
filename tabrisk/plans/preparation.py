"""Jobs that clean, label and encode the survey."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tabrisk.frames import create_local_df, named
from tabrisk.functions import cells
from tabrisk.operators import cleaning
from tabrisk.operators.encoding import (
    InlineEncoder,
    Scaler,
    encoders_to_table,
    encoders_from_table,
    fit_encoder,
)
from tabrisk.operators.grouped_labelling import label_within_groups
from tabrisk.operators.labelling import FittedPreprocessor, derive_flags
from tabrisk.operators.one_hot import OneHotLayout
from tabrisk.operators.profiling import profile
from tabrisk.operators.splitting import validate_class_counts
from tabrisk.plans.inputs import prepare_survey
from tabrisk.rules import HIGH, LEVEL_COLUMN, LOW, MIDDLE, Rules
from tabrisk.sellers import (
    ANSWER_COLUMNS,
    SELF_REPORTED_FLAGS,
    FEATURES,
    LEVEL_INPUT_COLUMNS,
    RULES,
)
from tabrisk.sources.releases import get_latest_release, new_release
from tabrisk.sources.storage import resolve_output_dir, checkpoint_to_storage
from tabrisk.sources.tables import read_table, read_table_with_inferred_schema

logger = logging.getLogger(__name__)

_CODE_COLUMNS = {
    "genero": "genero_code",
    "nacionalidad": "nacionalidad_code",
    "producto_que_vende": "producto_code",
}


def clean_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Normalize synonyms, filter on gender, collapse rare categories, impute age and parse the yes/no flags.

    Writes ``cleaned``, the ``value_counts`` of its categories, and ``warnings`` for columns missing from the input.
    """
    preprocessor = FittedPreprocessor.fit(
        read_table_with_inferred_schema(spark, data_dir, "survey_records"),
        rules,
        levelled=False,
    )
    for column in preprocessor.absent:
        logger.warning("column %s is absent; its cleaning rule is skipped", column)
    warnings = [(column, "absent_column") for column in preprocessor.absent]
    answer_columns = [
        name for name in ANSWER_COLUMNS if name in preprocessor.rules.columns
    ]
    with new_release(spark, out_dir) as release:
        release.write(
            cleaned=preprocessor.cleaned.select(
                "record_id", "municipio_id", *answer_columns
            ),
            value_counts=encoders_to_table(spark, preprocessor.encoders).drop("code"),
            warnings=create_local_df(spark, warnings, "field STRING, warning STRING"),
        )
    return release.read("cleaned")


def label_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Compute each seller's vulnerability score and split it at the median into the levels used as training labels.

    Writes ``labelled``, and ``levels`` with each level's count and the threshold.
    """
    records_df = read_table_with_inferred_schema(spark, data_dir, "survey_records")
    preprocessor = FittedPreprocessor.fit(records_df.drop("producto_que_vende"), rules)
    level_rows = [
        (*level_count, preprocessor.scores.median())
        for level_count in preprocessor.level_counts.items()
    ]
    with new_release(spark, out_dir) as release:
        release.write(
            labelled=preprocessor.labelled().select(
                "record_id", *derive_flags(preprocessor.rules), "score", LEVEL_COLUMN
            ),
            levels=create_local_df(
                spark, level_rows, f"{LEVEL_COLUMN} STRING, n BIGINT, cut DOUBLE"
            ),
        )
    return release.read("labelled")


def label_three_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the vulnerability score by terciles instead of splitting it at the median."""
    preprocessor = prepare_survey(spark, data_dir, *LEVEL_INPUT_COLUMNS)
    return preprocessor.labelled((LOW, MIDDLE, HIGH)).select(
        "record_id", "score", LEVEL_COLUMN
    )


def label_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label the survey, computing all statistics separately for each municipality."""
    labelled_df = label_within_groups(
        read_table(spark, data_dir, "survey_records"), RULES, "municipio_id"
    )
    return labelled_df.select(
        "record_id",
        "municipio_id",
        "producto_que_vende",
        "nacionalidad",
        "edad",
        "score",
        LEVEL_COLUMN,
    )


def encode_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Encode the labelled survey as the numeric training table. Raises if only one level is present.

    Writes ``features`` and ``encoders``. The scaler and feature order are stored in the release metadata (``notes``).
    """
    preprocessor = FittedPreprocessor.fit(
        read_table_with_inferred_schema(spark, data_dir, "survey_records"), rules
    )
    encoding = preprocessor.encoding(FEATURES)
    validate_class_counts(preprocessor.level_counts)
    label_encoder = InlineEncoder.fit(preprocessor.level_counts)
    encoded_df = label_encoder.encode(
        encoding.apply(preprocessor.labelled()), LEVEL_COLUMN, into="label"
    )
    if preprocessor.medians[FEATURES.number] is None:
        encoded_df = encoded_df.withColumn(FEATURES.number, lit(None).cast("double"))
    with new_release(spark, out_dir) as release:
        release.write(
            features=encoded_df.select("record_id", *FEATURES.names, "label"),
            encoders=encoders_to_table(
                spark, {**encoding.encoders, LEVEL_COLUMN: label_encoder}
            ),
        )
        release.notes.update(features=FEATURES.names, scaler=asdict(encoding.scaler))
    return release.read("features")


def decode_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the numeric training table back to readable values, using only the output of ``encode_survey``.

    Runs ``encode_survey`` first unless ``out_dir`` already contains its output.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if get_latest_release(spark, out_dir) is None:
        encode_survey(spark, data_dir, out_dir)
    release = get_latest_release(spark, out_dir)
    df = release.read("features").withColumnRenamed("label", LEVEL_COLUMN)
    for name, encoder in encoders_from_table(
        release.read("encoders"), (*FEATURES.categories, LEVEL_COLUMN)
    ).items():
        df = encoder.decode(
            df.withColumnRenamed(name, "_code"), "_code", into=name
        ).drop("_code")
    unscaled_age = Scaler(**release.notes["scaler"]).unscale(FEATURES.number)
    return df.withColumn(FEATURES.number, unscaled_age).select(
        "record_id", *FEATURES.names, LEVEL_COLUMN
    )


def fit_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit label encoders for the cleaned categories and the level. Writes the lookup table as ``encoders``."""
    preprocessor = prepare_survey(
        spark, data_dir, *FEATURES.categories, *LEVEL_INPUT_COLUMNS
    )
    encoders = {
        **preprocessor.encoders,
        LEVEL_COLUMN: InlineEncoder.fit(preprocessor.level_counts),
    }
    with new_release(spark, out_dir) as release:
        release.write(encoders=encoders_to_table(spark, encoders))
    return release.read("encoders")


def one_hot_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the cleaned categories in sparse form. Writes the index-to-category mapping as ``slots``."""
    preprocessor = prepare_survey(spark, data_dir, *FEATURES.categories)
    one_hot = OneHotLayout(preprocessor.encoders)
    with new_release(spark, out_dir) as release:
        release.write(slots=one_hot.slots(spark))
    return one_hot.apply(preprocessor.cleaned).select(
        "record_id", lit(one_hot.width).alias("width"), "hot_slots"
    )


def drop_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with more than half of their answers missing, which indicates an abandoned interview."""
    return cleaning.drop_sparse_rows(
        read_table(spark, data_dir, "survey_records"), ANSWER_COLUMNS
    )


def impute_mean_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean and missing categories with the mode."""
    records_df = read_table(spark, data_dir, "survey_records")
    imputed_df = cleaning.fill_with_mean_and_mode(
        records_df, RULES.categories, RULES.numbers
    )
    return imputed_df.select(
        "record_id", "genero", "edad", "nacionalidad", "producto_que_vende", "n_gaps"
    )


def dedupe_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate registrations within each municipality. Writes the full retained records as ``survivors``."""
    records_df = read_table(spark, data_dir, "survey_records")
    with new_release(spark, out_dir) as release:
        release.write(
            survivors=cleaning.deduplicate_rows(
                records_df, "record_id", ["municipio_id"], ANSWER_COLUMNS
            )
        )
    return release.read("survivors").select("record_id", "municipio_id", "copies")


def treat_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two treatments of age outliers: winsorising at the 1st and 99th percentiles, and a log transform."""
    ages_df = read_table(spark, data_dir, "survey_records").select(
        "record_id", cells.number("edad").alias("edad")
    )
    return cleaning.winsorise(ages_df, "edad").withColumn(
        "log_edad", expr("if(edad >= 0, log1p(edad), NULL)")
    )


def prepare_survey_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full preparation pipeline as one job, feeding each step's output into the next.

    Drops sparse records, parses the answers, imputes missing values, deduplicates the resulting records, winsorises
    the age and encodes the categories. Writes ``prepared``, and the lookup tables as ``encoders``.
    """
    filtered_df = cleaning.drop_sparse_rows(
        read_table(spark, data_dir, "survey_records"), ANSWER_COLUMNS
    )
    flag_exprs = {
        name: cells.yes(name) for name in ("adulto_mayor", *SELF_REPORTED_FLAGS)
    }
    text_exprs = {
        name: cells.normalise_or_default(name, "")
        for name in ("mes_de_radicacion", "detalle_del_producto")
    }
    imputed_df = cleaning.fill_with_mean_and_mode(
        filtered_df, RULES.categories, RULES.numbers
    ).withColumns(flag_exprs | text_exprs)
    deduplicated_df = checkpoint_to_storage(
        imputed_df.groupBy("municipio_id", *ANSWER_COLUMNS).agg(
            *named(record_id="min(record_id)", copies="count(*)")
        )
    )

    # After imputation, a category is null only if it is missing in every record, in which case its encoder is empty.
    counts_by_column = profile(
        deduplicated_df.fillna("", list(_CODE_COLUMNS)), list(_CODE_COLUMNS)
    ).texts
    encoders = {
        name: InlineEncoder(()) if "" in counts.head else fit_encoder(counts)
        for name, counts in counts_by_column.items()
    }
    df = cleaning.winsorise(deduplicated_df, "edad").withColumn(
        "edad", col("winsorised")
    )
    for name, code_column in _CODE_COLUMNS.items():
        df = encoders[name].encode(df, name, code_column)
    with new_release(spark, out_dir) as release:
        prepared_df = df.select(
            "record_id",
            "municipio_id",
            *ANSWER_COLUMNS,
            "copies",
            *_CODE_COLUMNS.values(),
        )
        release.write(prepared=prepared_df, encoders=encoders_to_table(spark, encoders))
    return release.read("prepared")
