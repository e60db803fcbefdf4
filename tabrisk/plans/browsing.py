"""Jobs that back the table views: folder browsing, search, sorting and pagination."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tabrisk.frames import (
    build_schema_ddl,
    iter_row_batches,
    create_local_df,
    union_all,
)
from tabrisk.functions import cells
from tabrisk.functions.delimited import split_record
from tabrisk.operators.file_search import FileBrowser
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.ordering import number_rows
from tabrisk.operators.search import PAGE_SIZES, TableBrowser, PageRequest
from tabrisk.sellers import ANSWER_COLUMNS, FILE_LAYOUT, MONTHS
from tabrisk.sources import deliveries
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import checkpoint_to_storage
from tabrisk.sources.tables import read_table

_VIEWS_PER_SCAN = 40
_NUMERIC_SORT_KEYS = {
    "mes_de_radicacion": partial(cells.ordinal, names=MONTHS),
    "edad": cells.number,
}
_FOLDER_PAGE_COLUMNS = (
    "search_id",
    "municipio_id",
    "position",
    "n_matches",
    "file_id",
    "record_no",
    "n_records",
)


def build_survey_browser(spark: SparkSession, data_dir: str) -> TableBrowser:
    """Build a searchable survey table that sorts months in calendar order and ages numerically."""
    return TableBrowser(
        read_table(spark, data_dir, "survey_records"),
        "record_id",
        ANSWER_COLUMNS,
        _NUMERIC_SORT_KEYS,
    )


def search_survey(
    spark: SparkSession, data_dir: str, text: str = "tamales Marzo"
) -> DataFrame:
    """Return the records in which every word of ``text`` appears in at least one column."""
    return build_survey_browser(spark, data_dir).search(text)


def survey_page(
    spark: SparkSession,
    data_dir: str,
    text: str = "",
    order_column: str = "mes_de_radicacion",
    descending: bool = False,
    page_size: int = PAGE_SIZES[0],
    page_no: int = 1,
) -> DataFrame:
    """Return one page of the filtered and sorted survey, with all columns formatted for display."""
    return build_survey_browser(spark, data_dir).page(
        PageRequest.of(text, order_column, descending, page_size, page_no)
    )


def _refresh_views_in_batches(
    searches_df: DataFrame,
    refresh_fn: Callable[[list[PageRequest]], DataFrame],
    schema: str,
) -> DataFrame:
    """Refresh the views in batches so that the views in each batch share table scans."""
    batches = iter_row_batches(searches_df, _VIEWS_PER_SCAN)
    batch_dfs = [
        refresh_fn([PageRequest.of(**row.asDict()) for row in batch])
        for batch in batches
    ]
    return union_all(
        [create_local_df(searches_df.sparkSession, [], schema), *batch_dfs]
    )


def saved_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of sorted results for every saved search."""
    schema = build_schema_ddl("BIGINT", ("search_id", "position", "record_id"))
    return _refresh_views_in_batches(
        read_table(spark, data_dir, "saved_searches"),
        build_survey_browser(spark, data_dir).pages,
        schema,
    )


def saved_search_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination metadata for every saved search: row range, match count, page count and total rows."""
    schema = build_schema_ddl(
        "BIGINT",
        ("search_id", "n_total", "n_matches", "n_pages", "first_row", "last_row"),
    )
    get_page_info = build_survey_browser(spark, data_dir).page_figures
    return _refresh_views_in_batches(
        read_table(spark, data_dir, "saved_searches"), get_page_info, schema
    )


def paginate_survey(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZES[0]
) -> DataFrame:
    """Assign page numbers to the whole survey in calendar month order, so that any page can be served directly."""
    months_df = read_table(spark, data_dir, "survey_records").select(
        "record_id",
        cells.format_for_display("mes_de_radicacion").alias("mes_de_radicacion"),
        cells.ordinal("mes_de_radicacion", MONTHS).alias("month_no"),
    )
    numbered_df = number_rows(
        months_df, ["month_no", "record_id"], into="position"
    ).rows
    return numbered_df.withColumn(
        "page_no", expr(f"(position - 1) div {page_size} + 1")
    )


def _read_folder_records(files_df: DataFrame, out_dir: str | None) -> DataFrame:
    """Read each municipality's first CSV file as display-formatted records with normalised header ``names``."""
    first_csv_id = expr(
        f"min(if({deliveries.IS_CSV}, struct(file_name, file_id), NULL)).file_id"
    )
    # Parse only the selected files. A folder with no CSV file falls back to another file, which is then skipped.
    selected_ids_df = files_df.groupBy("municipio_id").agg(
        coalesce(first_csv_id, F.min("file_id")).alias("file_id")
    )
    selected_files_df = Lookup(
        selected_ids_df.selectExpr("file_id", "1 AS n"), ["file_id"]
    ).attach(files_df, "inner")
    parsed_df = deliveries.parse(selected_files_df, FILE_LAYOUT).withColumn(
        "names", split_record("records[0]", "separator")
    )
    normalised_names = expr(
        f"transform(names, name -> {cells.normalise_text_sql('name')})"
    )
    parsed_df = checkpoint_to_storage(
        parsed_df.withColumn("names", normalised_names).drop("content")
    )

    display_cells_sql = f"zip_with(names, cells, (name, cell) -> {cells.display_text_sql('cell')}) AS cells"
    records_df = deliveries.explode_records(
        parsed_df, "municipio_id", "file_id", "n_records", "names"
    ).selectExpr(
        "municipio_id",
        "bigint(record_no) AS record_no",
        "file_id",
        "n_records",
        display_cells_sql,
        "names",
    )
    headers_df = parsed_df.filter("status = 'ok'").withColumn(
        "cells", split_record("records[0]", "separator")
    )
    problem_sql = "if(status = 'skipped', 'no_csv_file', status) AS problem"
    with new_release(files_df.sparkSession, out_dir) as release:
        release.write(
            column_names=headers_df.selectExpr(
                "municipio_id", "file_id", display_cells_sql
            ).withColumnRenamed("cells", "names"),
            problems=parsed_df.filter("status != 'ok'").selectExpr(
                "municipio_id", problem_sql
            ),
        )
    return records_df.filter("record_no > 0")


def browse_data_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records of the first CSV file in each municipality's folder, formatted for display.

    Writes the selected files' headers to ``column_names``, and folders with a missing or unreadable file to ``problems``.
    """
    return _read_folder_records(
        read_table(spark, data_dir, "survey_files"), out_dir
    ).drop("names")


def search_folders(
    searches_df: DataFrame,
    files: DataFrame | Mapping[int, str],
    out_dir: str | None = None,
) -> DataFrame:
    """Filter, sort and paginate the first CSV file in each folder for every search, using that file's own columns.

    ``files`` is a DataFrame of delivered files or a mapping of municipality ID to folder path. A file that lacks a
    search's sort column keeps its original record order. Writes the same tables as ``browse_data_folders``.
    """
    if isinstance(files, Mapping):
        files = union_all(
            deliveries.read_folder(searches_df.sparkSession, path, municipality_id)
            for municipality_id, path in files.items()
        )
    browser = FileBrowser(
        checkpoint_to_storage(_read_folder_records(files, out_dir)),
        FILE_LAYOUT,
        {**_NUMERIC_SORT_KEYS, "n": cells.number},
    )
    return _refresh_views_in_batches(
        searches_df,
        browser.pages,
        f"{build_schema_ddl('BIGINT', _FOLDER_PAGE_COLUMNS)}, cells ARRAY<STRING>",
    )


def search_data_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply every saved search to the first CSV file in each municipality's folder."""
    searches_df, files_df = (
        read_table(spark, data_dir, name) for name in ("saved_searches", "survey_files")
    )
    return search_folders(searches_df, files_df, out_dir)
