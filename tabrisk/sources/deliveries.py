"""Ingestion of delivered files stored as one binary row each, with separator and encoding detection.

File contents are scanned once. Each file is parsed in the task that reads it, and only the records of large files
are redistributed across the cluster. Files too large to fit in a single row should be read directly from storage
with ``tabrisk.sources.exports``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, isnull, when

from tabrisk.frames import create_local_df
from tabrisk.functions import cells, delimited
from tabrisk.functions.literals import literal
from tabrisk.rules import FileLayout
from tabrisk.sources.releases import Release
from tabrisk.sources.storage import FileSystemClient

LARGE_FILE_BYTES = 4 * 2**20
RECORDS_PER_CHUNK = 2000
IS_CSV = "endswith(file_name, '.csv')"
IS_UNREADABLE = "status NOT IN ('ok', 'skipped')"

_ORIGIN = ("file_id", "municipio_id", "delivered_at", "absent_columns")
_FILE_FACTS = ("file_name", "status", "encoding", "separator", "header", "n_records")


def read_folder(spark: SparkSession, folder: str, municipio_id: int) -> DataFrame:
    """Read a municipality's directory of small files as a deliveries table.

    Spark cannot read hidden files (names starting with an underscore or a dot). Their ``content`` is null, and
    hidden '.csv' files get the status 'hidden_name' when parsed.
    """
    listing_schema = "path STRING, name STRING, modified_ms BIGINT, is_empty BOOLEAN"
    skipped_df = create_local_df(
        spark, FileSystemClient(spark, folder).skipped_by_spark(), listing_schema
    ).selectExpr(
        "path",
        "timestamp_millis(modified_ms) AS modificationTime",
        "if(is_empty, X'', NULL) AS content",
    )
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .drop("length")
        .unionByName(skipped_df)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        f"bigint({literal(municipio_id)}) AS municipio_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS delivered_at",
        "content",
    )


def with_dialect(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Add ``encoding``, decoded ``text``, ``separator``, ``header`` and ``slots`` (the declared columns' indices)."""
    return (
        files.withColumn("encoding", when(expr(IS_CSV), delimited.encoding("content")))
        .withColumn("text", delimited.decode_content("content", "encoding"))
        .transform(with_header, "text", layout)
    )


def with_header(rows: DataFrame, text: str, layout: FileLayout) -> DataFrame:
    """Add ``separator``, ``header`` and ``slots``, using the separator that yields the most known header names."""
    return (
        rows.withColumn("_opening", delimited.opening(text))
        .withColumn("_candidates", delimited.parse_header_candidates("_opening"))
        # Wrap in a generator so the expression is evaluated once, however many projections and filters reference it.
        .withColumn(
            "_best", explode(array(delimited.select_best_header("_candidates", layout)))
        )
        .select(*rows.columns, "_best.separator", "_best.header")
        .withColumn("slots", delimited.slots("header", layout))
    )


def parse(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the dialect columns, each file's ``status`` and, if the status is 'ok', its ``records`` and ``n_records``.

    Records are raw strings that have not yet been split into cells. The first record is the header.
    """
    status = (
        when(isnull("encoding"), "skipped")
        .when(isnull("content"), "hidden_name")
        .when(isnull("separator"), "no_header")
        .when(
            delimited.has_unclosed_quote("try_element_at(records, -1)", "separator"),
            "open_quote",
        )
        .when(
            delimited.has_too_many_cells("records", "separator", "size(header)"),
            "long_record",
        )
        .otherwise("ok")
    )
    return (
        with_dialect(files, layout)
        .withColumn("records", delimited.records("text", "separator"))
        .withColumn("status", status)
        .withColumn("records", expr("if(status = 'ok', records, NULL)"))
        .withColumn("n_records", expr("bigint(array_size(records) - 1)"))
        .drop("text")
    )


def _chunks_sql() -> str:
    offsets_sql = f"sequence(0, array_size(records) - 1, {RECORDS_PER_CHUNK})"
    return f"transform({offsets_sql}, start -> slice(records, start + 1, {RECORDS_PER_CHUNK}))"


def _cut(chunks_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    records_df = chunks_df.selectExpr(
        *passthrough_columns,
        "separator",
        "chunk_no",
        "posexplode_outer(chunk) AS (place, record)",
    )
    record_no = expr(f"chunk_no * {RECORDS_PER_CHUNK} + place AS record_no")
    return records_df.select(
        *passthrough_columns,
        record_no,
        delimited.split_record("record", "separator").alias("cells"),
    )


def explode_records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed files into one row of ``cells`` per ``record_no``, rebalanced across partitions.

    The header is record 0. A skipped or unreadable file yields one row with null ``record_no`` and ``cells``.
    """
    chunks_df = parsed_df.selectExpr(
        *passthrough_columns,
        "separator",
        f"posexplode_outer({_chunks_sql()}) AS (chunk_no, chunk)",
    )
    return _cut(chunks_df.hint("rebalance"), *passthrough_columns)


def project_declared_columns(layout: FileLayout) -> list[Column]:
    """Extract the declared columns from a record's ``cells``. Missing values and missing columns become null."""
    key_expr, *text_exprs = (
        f"get(cells, slots[{i}])" for i in range(len(layout.columns))
    )
    return [
        cells.parse_integer(key_expr).alias(layout.key),
        *(
            cells.present(cell_expr).alias(name)
            for cell_expr, name in zip(text_exprs, layout.texts)
        ),
    ]


def absent_columns(layout: FileLayout) -> Column:
    """Return an array of the declared columns that are missing from a file's header."""
    return expr(f"filter({literal(layout.columns)}, (name, i) -> slots[i] < 0)")


def find_columns_missing_from_all_files(
    files: DataFrame, layout: FileLayout
) -> list[str]:
    """Return the declared columns listed in ``absent_columns`` for every file whose ``status`` is 'ok'."""
    presence_exprs = (
        f"bool_or(NOT array_contains(absent_columns, {literal(name)}))"
        for name in layout.columns
    )
    presence_row = files.filter("status = 'ok'").selectExpr(*presence_exprs).head()
    return [
        name for name, is_present in zip(layout.columns, presence_row) if not is_present
    ]


def _build_ingested_rows(chunks_df: DataFrame, layout: FileLayout) -> DataFrame:
    rows = _cut(chunks_df, *_ORIGIN, "slots", "file", "put_off").selectExpr(
        *_ORIGIN,
        "slots",
        "put_off",
        "if(record_no > 0, bigint(record_no), NULL) AS record_no",
        "if(record_no > 0, cells, NULL) AS cells",
        "if(record_no > 0 OR put_off IS NOT NULL, NULL, file) AS file",
        "CASE WHEN record_no > 0 THEN 'records' WHEN put_off IS NULL THEN 'files' ELSE 'chunks' END AS part",
    )
    return rows.select(
        *_ORIGIN,
        "record_no",
        *project_declared_columns(layout),
        "file",
        "put_off",
        "part",
    )


@dataclass(frozen=True)
class IngestionResult:
    """Parsed deliveries in one table, partitioned into file metadata and records so that one scan produces both."""

    table: DataFrame
    layout: FileLayout

    @classmethod
    def write(
        cls, files: DataFrame, layout: FileLayout, release: Release
    ) -> IngestionResult:
        """Write the ``ingested``, ``quarantine`` and ``warnings`` tables and return a result backed by ``ingested``.

        The initial scan defers all but the first chunk of a large file. A second pass parses those chunks in parallel.
        """
        quarantine_content_sql = f"if({IS_UNREADABLE}, content, NULL) AS content"
        chunks_sql = (
            f"if(length(content) > {LARGE_FILE_BYTES}, {_chunks_sql()}, array(records))"
        )
        chunks_df = (
            parse(files, layout)
            .withColumn("absent_columns", absent_columns(layout))
            .withColumn(
                "file",
                expr(f"struct({', '.join(_FILE_FACTS)}, {quarantine_content_sql})"),
            )
            .selectExpr("*", f"posexplode_outer({chunks_sql}) AS (chunk_no, chunk)")
            .withColumn(
                "put_off",
                expr(
                    "if(chunk_no > 0, struct(separator, slots, chunk_no, chunk), NULL)"
                ),
            )
            .withColumn("chunk", expr("if(chunk_no = 0, chunk, NULL)"))
        )
        release.write_partitioned(
            "ingested", _build_ingested_rows(chunks_df, layout), "part"
        )
        if FileSystemClient(release.spark, release.path("ingested")).exists(
            "part=chunks"
        ):
            deferred_df = release.read("ingested").filter("part = 'chunks'")
            flattened_df = deferred_df.selectExpr(
                *_ORIGIN, "file", "put_off.*", "if(false, put_off, NULL) AS put_off"
            )
            release.write_partitioned(
                "ingested",
                _build_ingested_rows(flattened_df.hint("rebalance"), layout),
                "part",
            )
        result = cls(release.read("ingested"), layout)
        release.write(quarantine=result.quarantine(), warnings=result.warnings())
        return result

    def records(self, *extra_columns: str) -> DataFrame:
        """The records of the readable files; ``delivered_at`` and ``absent_columns`` can be had as well."""
        columns = (
            "file_id",
            "municipio_id",
            "record_no",
            *self.layout.columns,
            *extra_columns,
        )
        return self.table.filter("part = 'records'").selectExpr(*columns)

    def files(self) -> DataFrame:
        """Return one row per delivered file, including unreadable files."""
        columns = (
            "file_id",
            "municipio_id",
            "delivered_at",
            "file.*",
            "absent_columns",
        )
        return self.table.filter("part = 'files'").selectExpr(*columns)

    def quarantine(self) -> DataFrame:
        columns = (
            "file_id",
            "municipio_id",
            "file_name",
            "delivered_at",
            "status AS reason",
            "content",
        )
        return self.files().filter(IS_UNREADABLE).selectExpr(*columns)

    def warnings(self) -> DataFrame:
        columns = (
            "file_id",
            "file_name",
            "explode(absent_columns) AS field",
            "'absent_column' AS warning",
        )
        return self.files().filter("status = 'ok'").selectExpr(*columns)
