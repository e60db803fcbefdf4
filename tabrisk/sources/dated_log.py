"""An append-only Parquet table, partitioned by day and deduplicated by key."""

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tabrisk.frames import create_local_df
from tabrisk.functions.literals import literal
from tabrisk.operators.lookup import prefilter_by_keys
from tabrisk.sources.storage import FileSystemClient

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedLog:
    """A date-partitioned log with idempotent appends.

    Rows with the same key must have the same ``day``, because deduplication only checks the partitions in the
    incoming batch. No state is kept outside the log, so any batch, even a partially written one, can be replayed
    at any time. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    day: str

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read(self) -> DataFrame:
        return self._read(
            [self.path] if FileSystemClient(self.spark, self.path).exists() else []
        )

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Return the log rows matching the batch's keys, possibly with false positives, without shuffling the log.

        Only the batch's partitions are listed. Files are sorted by key, so row groups outside the batch's key
        ranges are skipped.
        """
        fs = FileSystemClient(self.spark, self.path)
        key_ranges_df = batch_df.groupBy(col(self.day).cast("string")).agg(
            F.min(self.key), F.max(self.key)
        )
        predicates = {}
        for day, min_key, max_key in key_ranges_df.collect() if fs.exists() else []:
            if fs.exists(partition := f"{self.day}={day or _NULL_PARTITION}"):
                predicates[f"{self.path}/{partition}"] = (
                    f"{self.key} BETWEEN {literal(min_key)} AND {literal(max_key)}"
                )
        existing_df = self._read(list(predicates))
        return (
            prefilter_by_keys(
                existing_df.filter(" OR ".join(predicates.values())),
                batch_df,
                [self.key],
            )
            if predicates
            else existing_df
        )

    def add(
        self,
        batch_df: DataFrame,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Deduplicate the batch and append the rows whose key is not yet in the log. Existing rows are never updated.

        ``derive`` is a projection that adds the log's derived columns. It is applied to the new rows just before
        the write, so those columns are neither shuffled nor sorted.
        """
        schema = StructType.fromDDL(self.schema)
        input_columns = {name.lower() for name in batch_df.columns}
        batch_df = batch_df.to(
            StructType(
                [field for field in schema if field.name.lower() in input_columns]
            )
        )
        existing_keys_df = self.read_around(batch_df).select(self.key)
        row_number = F.row_number().over(Window.partitionBy(self.key).orderBy(self.day))
        deduplicated_df = batch_df.withColumn("_copy", row_number).filter("_copy = 1")
        # Use a left outer join so that the existence check stays after deduplication and reuses its shuffle.
        joined_df = deduplicated_df.join(
            existing_keys_df.withColumn("_known", lit(True)), self.key, "left"
        )
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        new_df = (
            joined_df.filter("_known IS NULL")
            .drop("_copy", "_known")
            .hint("rebalance", self.day)
        )
        sorted_df = new_df.sortWithinPartitions(self.day, self.key)
        writer = (derive(sorted_df) if derive else sorted_df).to(schema).write
        # A unique attempt ID prevents this commit from picking up files left behind by a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(30))
        writer.mode("append").partitionBy(self.day).parquet(self.path)
