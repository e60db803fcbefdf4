"""Shared storage utilities: the working directory, checkpoints, and small-file I/O on any Hadoop file system."""

import tempfile
import threading
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabrisk.errors import TabriskError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise TabriskError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabrisk-"))
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_to_storage``, but writes Parquet for column pruning and accurate planner size estimates."""
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SkippedFile(NamedTuple):
    path: str
    name: str
    modified_ms: int
    is_empty: bool


class FileSystemClient:
    """Hadoop file operations that the DataFrame API lacks, with paths relative to a base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(base_dir).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._path_class(f"{self._folder}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path("")) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def skipped_by_spark(self) -> list[SkippedFile]:
        """List the empty and hidden files, which Spark's readers silently skip."""
        skipped = []
        for entry in self._system.listStatus(self._path("")):
            path = entry.getPath()
            is_empty = entry.getLen() == 0
            if (is_empty or path.getName().startswith(("_", "."))) and entry.isFile():
                skipped.append(
                    SkippedFile(
                        path.toString(),
                        path.getName(),
                        entry.getModificationTime(),
                        is_empty,
                    )
                )
        return skipped

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing to a staging file and renaming it."""
        staging_name = f"{name}.draft"
        stream = self._system.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, final_name: str) -> None:
        """Rename a file or directory that this run has finished writing to its final name."""
        self._system.mkdirs(self._path(final_name).getParent())
        if not self._system.rename(self._path(staging_name), self._path(final_name)):
            raise OSError(f"could not publish {self._folder}/{final_name}")
