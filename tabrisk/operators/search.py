"""Free-text search, sorting and pagination over a table of string columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from tabrisk.frames import build_schema_ddl, computed_once, create_local_df, union_all
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, map_values, is_in, stack_rows
from tabrisk.operators.ordering import top_per_group
from tabrisk.operators.selection import SortKey, select_rows_at_positions
from tabrisk.session import run_concurrently
from tabrisk.sources.storage import checkpoint_to_storage

PAGE_SIZES = (10, 20, 30, 50, 100)
# Pages that end within this many rows use a top-N query, which avoids a global sort of the matches.
SHALLOW_ROWS = 1000
# All requests share these sort keys so that one window can order them. Keys a request does not use are constant.
SORT_KEYS = (
    SortKey("_number"),
    SortKey("_rising_text"),
    SortKey("_falling_text", True),
    SortKey("_tie_break"),
)


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of the rows containing all search words, sorted by one column."""

    search_id: int | None
    words: tuple[str, ...]
    order_column: str | None
    descending: bool
    page_size: int
    page_no: int

    @classmethod
    def of(
        cls,
        search_text: str | None = None,
        order_column: str | None = None,
        descending: bool | None = None,
        page_size: int | None = None,
        page_no: int | None = None,
        search_id: int | None = 0,
    ) -> PageRequest:
        """Build a request from user input, using defaults for missing or unsupported values."""
        words = tuple((search_text or "").split())
        size = page_size if page_size in PAGE_SIZES else PAGE_SIZES[0]
        return cls(
            search_id, words, order_column, bool(descending), size, max(page_no or 1, 1)
        )

    @property
    def first_row(self) -> int:
        return self.last_row - self.page_size + 1

    @property
    def last_row(self) -> int:
        return self.page_no * self.page_size

    def matches_sql(self) -> str:
        return (
            " AND ".join(
                f"contains(_text, lower({literal(word)}))" for word in self.words
            )
            or "true"
        )


def with_settings(rows: DataFrame, views: Sequence[PageRequest]) -> DataFrame:
    """Add each request's search id, page size and row bounds, using the ``_view`` column as an index into ``views``."""
    settings = ("search_id", "page_size", "first_row", "last_row")
    lookup_arrays = {
        name: literal([getattr(request, name) for request in views])
        for name in settings
    }
    return rows.selectExpr(
        "*",
        *(
            f"bigint({values}[_view]) AS {name}"
            for name, values in lookup_arrays.items()
        ),
    )


@dataclass(frozen=True)
class TableBrowser:
    """Search and paginate a table with a unique BIGINT ``key`` and string ``columns``.

    Columns in ``as_number`` are sorted numerically.
    """

    rows: DataFrame
    key: str
    columns: Sequence[str]
    as_number: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def search(self, text: str | None) -> DataFrame:
        """Return the rows containing every search word (case-insensitive), formatted for display."""
        return self._displayed(
            computed_once(self._searchable()).filter(PageRequest.of(text).matches_sql())
        )

    def page(self, request: PageRequest) -> DataFrame:
        """Return one page of rows, sorted and formatted for display, with their ``position`` among the matches."""
        positions = dict(self.pages([request]).select(self.key, "position").collect())
        page_df = self.rows.filter(is_in(self.key, positions))
        ranked_df = page_df.withColumn(
            "position", map_values(self.key, positions).cast("bigint")
        )
        return checkpoint_to_storage(self._displayed(ranked_df, "position")).orderBy(
            "position"
        )

    def pages(self, views: Sequence[PageRequest]) -> DataFrame:
        """Return the ``search_id``, ``position`` and key of the rows on each requested page."""
        spark = self.rows.sparkSession
        requests = dict(enumerate(views))
        shallow = {
            i: request
            for i, request in requests.items()
            if request.last_row <= SHALLOW_ROWS
        }
        deep = {i: request for i, request in requests.items() if i not in shallow}
        ranked_dfs = run_concurrently(
            spark,
            lambda: self._first_rows(shallow),
            lambda: self._rows_around_pages(deep),
        )
        candidates_df = union_all(
            df.selectExpr("int(_view) AS _view", "position", self.key)
            for df in ranked_dfs
        )
        pages_df = with_settings(candidates_df, views).filter(
            "position BETWEEN first_row AND last_row"
        )
        return pages_df.selectExpr(
            "search_id", "bigint(position) AS position", self.key
        )

    def page_figures(self, views: Sequence[PageRequest]) -> DataFrame:
        """Return pagination metadata for each request: match count, page count, and first and last row positions."""
        counts_sql = ", ".join(
            f"count_if({request.matches_sql()})" for request in views
        )
        return (
            self._searchable()
            .selectExpr("count(*) AS n_total", f"array({counts_sql}) AS counts")
            .selectExpr("n_total", "posexplode(counts) AS (_view, n_matches)")
            .transform(with_settings, views)
            .selectExpr(
                "search_id",
                "n_total",
                "n_matches",
                "(n_matches + page_size - 1) div page_size AS n_pages",
                "if(first_row <= n_matches, first_row, 0) AS first_row",
                "if(first_row <= n_matches, least(last_row, n_matches), 0) AS last_row",
            )
        )

    def _no_rows(self) -> DataFrame:
        return create_local_df(
            self.rows.sparkSession,
            [],
            build_schema_ddl("BIGINT", ("_view", "position", self.key)),
        )

    def _first_rows(self, views: Mapping[int, PageRequest]) -> DataFrame:
        if not views:
            return self._no_rows()
        limit = max(request.last_row for request in views.values())
        order_by = [key.column() for key in SORT_KEYS]
        return checkpoint_to_storage(
            top_per_group(
                self._sortable_matches(views),
                ["_view"],
                order_by,
                limit,
                into="position",
            )
        )

    def _rows_around_pages(self, views: Mapping[int, PageRequest]) -> DataFrame:
        """Rank only the rows on or near each page. Matches are counted first to skip out-of-range pages."""
        count_exprs = [
            f"count_if({request.matches_sql()})" for request in views.values()
        ]
        counts = (
            self._searchable().selectExpr(*count_exprs).collect()[0] if views else ()
        )
        match_counts = {i: n for i, n in zip(views, counts) if views[i].first_row <= n}
        if not match_counts:
            return self._no_rows()
        matches_df = checkpoint_to_storage(
            self._sortable_matches({i: views[i] for i in match_counts})
        )
        page_ranges = {
            i: range(views[i].first_row, views[i].last_row + 1) for i in match_counts
        }
        return select_rows_at_positions(
            matches_df, "_view", SORT_KEYS, match_counts, page_ranges
        )

    def _searchable(self) -> DataFrame:
        """Add the ``_text`` search column. Words contain no whitespace, so none can span two cells or match padding."""
        text_exprs = (
            f"if({cells.is_present_sql(name)}, lower({name}), NULL)"
            for name in self.columns
        )
        return self.rows.selectExpr(
            "*", f"concat_ws(' ', string({self.key}), {', '.join(text_exprs)}) AS _text"
        )

    def _displayed(self, rows: DataFrame, *leading_cols: str) -> DataFrame:
        return rows.select(
            *leading_cols,
            self.key,
            *(cells.format_for_display(name).alias(name) for name in self.columns),
        )

    def _own_sort_key(self, request: PageRequest) -> tuple[str, str]:
        """Return the name and SQL expression of the shared sort key that the request uses."""
        column = request.order_column
        if column in self.as_number:
            return (
                "_number",
                f"{'-' if request.descending else ''}coalesce(_number_{column}, double('-inf'))",
            )
        if column in self.columns:
            return (
                "_falling_text" if request.descending else "_rising_text"
            ), f"lower({cells.display_text_sql(column)})"
        return "_tie_break", f"~{self.key}" if request.descending else self.key

    def _sortable_matches(self, views: Mapping[int, PageRequest]) -> DataFrame:
        """Return one row per request and match, with only the request index, the key and the ``SORT_KEYS``."""
        defaults = {
            "_number": "0D",
            "_rising_text": "''",
            "_falling_text": "''",
            "_tie_break": self.key,
        }
        request_keys = {i: self._own_sort_key(request) for i, request in views.items()}
        sort_keys = []
        for name, default in defaults.items():
            when_clauses = " ".join(
                f"WHEN {i} THEN {sql}"
                for i, (key_name, sql) in request_keys.items()
                if key_name == name
            )
            sort_keys.append(
                f"CASE _view {when_clauses} ELSE {default} END AS {name}"
                if when_clauses
                else f"{default} AS {name}"
            )

        matched_requests = stack_rows(
            [
                (f"if({request.matches_sql()}, {i}, NULL)",)
                for i, request in views.items()
            ],
            ["_view"],
        )
        return (
            self._searchable()
            .withColumns(
                {
                    f"_number_{name}": parse(name)
                    for name, parse in self.as_number.items()
                }
            )
            .select("*", matched_requests)
            .filter("_view IS NOT NULL")
            .selectExpr("_view", self.key, *sort_keys)
        )
