"""Schemas and readers for the corpus tables. Each table is stored as a Parquet file or directory, NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Embeddings use the file's schema to preserve their stored precision."""
    reader = spark.read if name == "embeddings" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the labels table, renaming that column to ``label``."""
    return (
        read_table(spark, data_dir, "labels")
        .select("doc_id", column)
        .toDF("doc_id", "label")
    )
