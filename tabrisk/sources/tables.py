"""Input tables and their declared schemas. Table NAME is stored as the Parquet file or directory NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.frames import build_schema_ddl
from tabrisk.sellers import ANSWER_COLUMNS, FEATURES

# Limits the micro-batch size when a stream starts with a large backlog.
_BYTES_PER_BATCH = 256 * 2**30

SCHEMAS = {
    "survey_records": f"record_id BIGINT, municipio_id BIGINT, {build_schema_ddl('STRING', ANSWER_COLUMNS)}",
    "survey_files": (
        "file_id BIGINT, municipio_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, content BINARY"
    ),
    "form_requests": (
        f"request_id BIGINT, submitted_at TIMESTAMP_NTZ, municipio_id BIGINT, {build_schema_ddl('STRING', FEATURES.names)}"
    ),
    "prediction_log": (
        f"logged_at TIMESTAMP_NTZ, {build_schema_ddl('STRING', FEATURES.names)}, "
        "detalle_del_producto STRING, nivel_vulnerabilidad STRING"
    ),
    "reviewed_cases": (
        f"case_id BIGINT, municipio_id BIGINT, {build_schema_ddl('STRING', FEATURES.categories)}, edad DOUBLE, "
        f"{build_schema_ddl('INT', FEATURES.flags)}, nivel STRING, nivel_tres STRING"
    ),
    "model_bundles": (
        "bundle_name STRING, saved_at TIMESTAMP_NTZ, features ARRAY<STRING>, weights ARRAY<DOUBLE>, "
        "intercept DOUBLE, scaler STRUCT<mean: DOUBLE, std: DOUBLE>, "
        "encoders ARRAY<STRUCT<field: STRING, classes: ARRAY<STRING>>>"
    ),
    "municipalities": "municipio_id BIGINT, municipio STRING, provincia STRING",
    "advice_lists": "display_class STRING, actions ARRAY<STRING>",
    "saved_searches": (
        "search_id BIGINT, search_text STRING, order_column STRING, descending BOOLEAN, "
        "page_size INT, page_no INT"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must detect missing columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
