"""Shared helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabrisk.frames import create_local_df
from tabrisk.sources.releases import get_latest_release, read_output
from tabrisk.sources.storage import FileSystemClient


def batch_by_batch(
    stream_df: DataFrame,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent, as a restart may replay a batch."""
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_batch_dir(out_dir: str, batch_id: int) -> str:
    """Return a batch's output directory, named by ID so the next batch can find it without listing the others."""
    return f"{out_dir}/batches/{batch_id:010d}"


def read_previous_result(
    spark: SparkSession, out_dir: str, batch_id: int, table: str, schema: str
) -> DataFrame:
    """Read the result table written by the previous batch, or return an empty DataFrame for the first batch."""
    if batch_id == 0:
        return create_local_df(spark, [], schema)
    return read_output(spark, get_batch_dir(out_dir, batch_id - 1), table)


def read_latest_result(
    spark: SparkSession, out_dir: str, table: str, schema: str
) -> DataFrame:
    """Read a stream's latest result table, or return an empty DataFrame if no batch has completed."""
    for name in reversed(FileSystemClient(spark, f"{out_dir}/batches").names()):
        if release := get_latest_release(spark, f"{out_dir}/batches/{name}"):
            return release.read(table)
    return create_local_df(spark, [], schema)
