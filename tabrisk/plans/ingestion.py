"""Jobs that ingest, validate and upsert the survey files delivered by municipalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, size

from tabrisk.frames import named
from tabrisk.functions import cells
from tabrisk.functions.literals import literal
from tabrisk.plans.inputs import split_into_periods
from tabrisk.sellers import ANSWER_COLUMNS, FEATURES, FILE_LAYOUT, RULES
from tabrisk.session import run_concurrently
from tabrisk.sources import deliveries
from tabrisk.sources.deliveries import IngestionResult
from tabrisk.sources.exports import copy_export
from tabrisk.sources.keyed_table import KeyedTable
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir
from tabrisk.sources.tables import read_table


def ingest_survey_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered files into one table of records, parsing each with its own CSV dialect.

    Writes ``ingested``, ``quarantine`` (unreadable files) and ``warnings`` (missing columns).
    """
    with new_release(spark, out_dir) as release:
        return IngestionResult.write(
            read_table(spark, data_dir, "survey_files"), FILE_LAYOUT, release
        ).records()


def ingest_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of large '.csv' files into one table, splitting each file across multiple tasks.

    Writes ``records`` (with over-long records in a separate partition) and ``files`` (the status of each file).
    """
    with new_release(spark, out_dir) as release:
        return copy_export(data_dir, FILE_LAYOUT, release)


def detect_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's encoding, separator, and column and record counts, or why it is unreadable."""
    parsed_df = deliveries.parse(
        read_table(spark, data_dir, "survey_files"), FILE_LAYOUT
    )
    n_columns_sql = "if(status = 'ok', size(header), NULL) AS n_columns"
    return parsed_df.selectExpr(
        "file_id", "status", "encoding", "separator", n_columns_sql, "n_records"
    )


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header, reporting missing model features and unknown columns."""
    source_column_by_feature = {
        rule.name: rule.column for rule in (RULES.threshold, RULES.indicator)
    }

    def build_missing_feature_sql(feature: str) -> str:
        source_indices = (
            i
            for i, column in enumerate(FILE_LAYOUT.columns)
            if column in (feature, source_column_by_feature.get(feature))
        )
        return f"if({' AND '.join(f'slots[{i}] < 0' for i in source_indices)}, '{feature}', NULL)"

    files_df = deliveries.with_dialect(
        read_table(spark, data_dir, "survey_files"), FILE_LAYOUT
    )
    report_df = files_df.filter("separator IS NOT NULL").selectExpr(
        "file_id",
        f"array_compact(array({', '.join(map(build_missing_feature_sql, FEATURES.names))})) AS missing_features",
        f"filter(header, name -> NOT array_contains({literal(list(FILE_LAYOUT.headers))}, name)) AS unknown_headers",
    )
    return report_df.withColumn("trainable", size("missing_features") == 0)


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every readable file, to reveal schema drift across deliveries."""
    parsed_df = deliveries.parse(
        read_table(spark, data_dir, "survey_files"), FILE_LAYOUT
    )
    type_counts_df = (
        deliveries.explode_records(parsed_df, "file_id", "header", "n_records")
        .selectExpr("*", "posexplode(cells) AS (i, text)")
        .withColumn("cell", expr("if(record_no > 0, text, NULL)"))
        # Most cells start with a letter and cannot be numeric, so skip parsing them.
        .withColumn("maybe_number", expr("if(cell BETWEEN 'A' AND 'z', NULL, cell)"))
        .groupBy("file_id", *named(position="i + 1", header="header[i]"), "n_records")
        .agg(
            count(cells.present("cell")).alias("n_present"),
            count(cells.parse_integer("maybe_number")).alias("n_whole"),
            count(cells.number("maybe_number")).alias("n_numbers"),
            expr(
                "count_if(octet_length(cell) IN (4, 5) AND lower(cell) IN ('true', 'false')) AS n_booleans"
            ),
        )
    )
    column_type_sql = """CASE WHEN n_records = 0 THEN 'string'
                          WHEN n_whole = n_records THEN 'long'
                          WHEN n_numbers = n_present THEN 'double'
                          WHEN n_booleans = n_records THEN 'boolean'
                          ELSE 'string' END AS column_type"""
    return type_counts_df.selectExpr(
        "file_id",
        "position",
        "header",
        column_type_sql,
        "n_records - n_present AS n_missing",
    )


def get_current_survey_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the survey table in ``out_dir``, which holds the latest version per municipality and record number."""
    return KeyedTable(
        spark,
        f"{out_dir}/survey",
        key=("municipio_id", "n"),
        version=("delivered_at", "file_id", "record_no"),
    )


def merge_deliveries(files_df: DataFrame, out_dir: str) -> None:
    """Upsert one batch of files into the current survey table. Rejected data is kept under ``batches``."""
    spark = files_df.sparkSession
    with new_release(spark, f"{out_dir}/batches") as release:
        records_df = IngestionResult.write(files_df, FILE_LAYOUT, release).records(
            "delivered_at"
        )
        run_concurrently(
            spark,
            lambda: release.write(unnumbered_records=records_df.filter("n IS NULL")),
            lambda: get_current_survey_table(spark, out_dir).merge(
                records_df.filter("n IS NOT NULL")
            ),
        )


def upsert_survey_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, periods: int = 2
) -> DataFrame:
    """Upsert all deliveries into the current survey table, one period at a time. Corrections replace earlier records."""
    out_dir = resolve_output_dir(spark, out_dir)
    for batch_df in split_into_periods(
        read_table(spark, data_dir, "survey_files"), "delivered_at", periods
    ):
        merge_deliveries(batch_df, out_dir)
    return (
        get_current_survey_table(spark, out_dir)
        .read()
        .select("municipio_id", "n", "file_id", "delivered_at", *ANSWER_COLUMNS)
    )
