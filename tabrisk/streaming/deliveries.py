"""Streaming ingestion of delivered survey files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabrisk.frames import build_schema_ddl, named, sums
from tabrisk.sellers import FILE_LAYOUT
from tabrisk.sources.deliveries import IS_UNREADABLE, IngestionResult
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import FileSystemClient, resolve_output_dir
from tabrisk.sources.tables import stream_table
from tabrisk.streaming.runner import (
    batch_by_batch,
    get_batch_dir,
    run_available_now,
    read_previous_result,
    read_latest_result,
)

_COUNTS = ("n_files", "n_skipped", "n_unreadable", "n_records")
_ACCOUNTS = f"municipio_id BIGINT, {build_schema_ddl('BIGINT', _COUNTS)}, last_delivered_at TIMESTAMP_NTZ"


def _update_ingestion_stats(accounts: DataFrame, files: DataFrame) -> DataFrame:
    file_stats_columns = named(
        n_files="1",
        n_skipped="int(status = 'skipped')",
        n_unreadable=f"int({IS_UNREADABLE})",
        n_records="coalesce(n_records, 0)",
        last_delivered_at="delivered_at",
    )
    return (
        accounts.unionByName(files.select("municipio_id", *file_stats_columns))
        .groupBy("municipio_id")
        .agg(*sums(*_COUNTS), F.max("last_delivered_at").alias("last_delivered_at"))
    )


def build_file_ingestion_writer(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``records`` as one partition.

    Each batch also publishes its quarantine output and the updated ingestion statistics in ``accounts``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with new_release(spark, get_batch_dir(out_dir, batch_id)) as release:
            ingestion_result = IngestionResult.write(batch_df, FILE_LAYOUT, release)
            previous_stats_df = read_previous_result(
                spark, out_dir, batch_id, "accounts", _ACCOUNTS
            )
            release.write(
                accounts=_update_ingestion_stats(
                    previous_stats_df, ingestion_result.files()
                )
            )
            # The partition is published atomically, so a replayed batch finds it either complete or absent.
            fs = FileSystemClient(spark, out_dir)
            partition_path = f"records/batch_id={batch_id}"
            staging_path = f"{release.path('ingested')}/part=records".removeprefix(
                f"{out_dir}/"
            )
            if fs.exists(staging_path) and not fs.exists(partition_path):
                fs.publish(staging_path, partition_path)

    return batch_by_batch(files, out_dir, process_batch)


def read_ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all records ingested so far, which are stored in one Parquet table partitioned by ``batch_id``."""
    return spark.read.parquet(f"{out_dir}/records").select(
        "file_id", "municipio_id", "record_no", *FILE_LAYOUT.columns
    )


def ingest_files_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the files delivered since the last run and return cumulative ingestion statistics per municipality."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_available_now(
        build_file_ingestion_writer(
            stream_table(spark, data_dir, "survey_files"), out_dir
        )
    )
    return read_latest_result(spark, out_dir, "accounts", _ACCOUNTS)
