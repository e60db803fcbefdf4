"""Versioned job output with atomic commits.

Each run writes its Parquet tables to a new numbered subdirectory of the output directory, then commits by writing
a manifest. Readers use the latest subdirectory that has a manifest. A rerun therefore supersedes the previous
result, an interrupted run is invisible to readers, and no job needs to delete or overwrite a file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.session import run_concurrently
from tabrisk.sources.storage import FileSystemClient, resolve_output_dir

_MANIFEST_FILE = "_manifest.json"
_RELEASE_NAME_PATTERN = re.compile(r"v[0-9]{8}")


@dataclass
class Release:
    """The output tables of one run, with free-form metadata (``notes``) that is committed alongside them."""

    spark: SparkSession
    folder: str
    name: str
    schemas: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.name}/{table}"

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def write(self, **tables: DataFrame) -> None:
        """Write tables concurrently, using the keywords as table names."""
        run_concurrently(
            self.spark,
            *(partial(self.write_partitioned, *table) for table in tables.items()),
        )

    def write_partitioned(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Write a table partitioned by the given columns, appending if this run has already written it."""
        mode = "append" if table in self.schemas else "errorifexists"
        writer = (df.coalesce(1) if df.isLocal() else df).write.mode(mode)
        # The manifest replaces Hadoop's _SUCCESS marker.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(self.path(table), partitionBy=list(partition_by) or None)
        self.schemas[table] = df.schema.jsonValue()


def _list_release_names(fs: FileSystemClient) -> list[str]:
    return [name for name in fs.names() if _RELEASE_NAME_PATTERN.fullmatch(name)]


@contextmanager
def new_release(spark: SparkSession, out_dir: str | None) -> Iterator[Release]:
    """Open the next release in ``out_dir`` and commit it if the block exits without an error."""
    base_dir = resolve_output_dir(spark, out_dir)
    fs = FileSystemClient(spark, base_dir)
    next_version = (
        max((int(name[1:]) for name in _list_release_names(fs)), default=0) + 1
    )
    release = Release(spark, base_dir, f"v{next_version:08d}")
    yield release
    manifest = {"schemas": release.schemas, "notes": release.notes}
    fs.create_text(
        f"{release.name}/{_MANIFEST_FILE}", json.dumps(manifest, ensure_ascii=False)
    )


def get_latest_release(spark: SparkSession, out_dir: str) -> Release | None:
    """Return the latest committed release in ``out_dir``, or None if there is none."""
    fs = FileSystemClient(spark, str(out_dir))
    for name in reversed(_list_release_names(fs)):
        if fs.exists(f"{name}/{_MANIFEST_FILE}"):
            return Release(
                spark,
                str(out_dir),
                name,
                **json.loads(fs.read_text(f"{name}/{_MANIFEST_FILE}")),
            )
    return None


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table from the latest committed release in ``out_dir``."""
    release = get_latest_release(spark, out_dir)
    if release is None:
        raise FileNotFoundError(f"no job has completed in {out_dir}")
    return release.read(table)
