"""A merge-on-read Parquet table with one current row per key, updated by batch upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tabrisk.operators.ordering import top_per_group
from tabrisk.sources.releases import get_latest_release, new_release


@dataclass(frozen=True)
class KeyedTable:
    """A table whose current row for each ``key`` is the one with the highest ``version`` columns.

    A merge deduplicates and appends its batch without reading existing rows, so its cost scales with the batch size.
    Reads select the latest version of each key. The latest release's notes list the releases that make up the table.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    version: tuple[str, ...]

    def _winners(self, df: DataFrame) -> DataFrame:
        return top_per_group(
            df, self.key, list(map(desc, self.version)), 1, into="_age"
        ).drop("_age")

    def _publish(self, df: DataFrame, previous_parts: list[str]) -> None:
        with new_release(self.spark, self.folder) as release:
            release.write(rows=df)
            release.notes["parts"] = [*previous_parts, release.name]

    def read(self) -> DataFrame:
        release = get_latest_release(self.spark, self.folder)
        if release is None:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        paths = [f"{self.folder}/{part}/rows" for part in release.notes["parts"]]
        versions_df = self.spark.read.schema(release.schema("rows")).parquet(*paths)
        return self._winners(versions_df) if len(paths) > 1 else versions_df

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, inserting new keys and replacing older versions. Batches may be out of order or replayed."""
        previous_release = get_latest_release(self.spark, self.folder)
        self._publish(
            self._winners(batch_df),
            previous_release.notes["parts"] if previous_release else [],
        )

    def compact(self) -> None:
        """Rewrite the current rows as one part, so reads need no shuffle and earlier releases can be expired."""
        self._publish(self.read(), [])
