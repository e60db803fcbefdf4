"""Per-file search, sorting and pagination across files with different schemas."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from tabrisk.frames import computed_once, count_rows, named
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, stack_rows
from tabrisk.operators import search
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.ordering import with_running_totals, top_per_group
from tabrisk.operators.search import SORT_KEYS, PageRequest, with_settings
from tabrisk.rules import FileLayout

_LISTING_KEYS = ("_view", "file_id")


@dataclass(frozen=True)
class FileBrowser:
    """Paginates rows of ``file_id``, ``record_no``, displayed ``cells`` and the file's normalised header ``names``.

    A column sorts numerically if its header maps to a declared column in ``as_number``, otherwise as lower-case text.
    """

    rows: DataFrame
    layout: FileLayout
    as_number: Mapping[str, Callable[[str], Column]]

    def pages(self, requests: Sequence[PageRequest]) -> DataFrame:
        """Return each requested page of each file, with ``search_id``, ``position`` and the file's ``n_matches``."""
        matches_df = with_settings(self._sortable_matches(requests), requests)
        sort_order = [key.column() for key in SORT_KEYS]
        match_counts = Lookup(
            count_rows(matches_df, *_LISTING_KEYS).selectExpr("*", "n AS n_matches"),
            _LISTING_KEYS,
            is_from_rows=True,
        )
        top_n = max(
            (
                request.last_row
                for request in requests
                if request.last_row <= search.SHALLOW_ROWS
            ),
            default=1,
        )
        ranked_df = match_counts.attach(
            top_per_group(
                matches_df.filter(f"last_row <= {top_n}"),
                _LISTING_KEYS,
                sort_order,
                top_n,
                "position",
            )
        )

        # Deep pagination needs a full sort, so limit it to the few files with enough matches to reach the page.
        is_deep_page = f"last_row > {top_n} AND first_row <= n_matches"
        if (
            not with_settings(match_counts.table, requests)
            .filter(is_deep_page)
            .isEmpty()
        ):
            deep_pages_df = with_running_totals(
                match_counts.attach(matches_df)
                .filter(is_deep_page)
                .selectExpr("*", "1L AS n"),
                _LISTING_KEYS,
                sort_order,
                ["n"],
            )
            ranked_df = ranked_df.unionByName(
                deep_pages_df.withColumnRenamed("running_n", "position").drop(
                    "n", "next_n"
                )
            )
        page_df = ranked_df.filter("position BETWEEN first_row AND last_row")
        return page_df.select(
            "search_id", *named(position="bigint(position)"), "n_matches", *self._shown
        )

    @property
    def _shown(self) -> list[str]:
        return self.rows.drop("names").columns

    def _sortable_matches(self, requests: Sequence[PageRequest]) -> DataFrame:
        def build_request_exprs(
            index: int, request: PageRequest
        ) -> tuple[str, str, str]:
            sort_col_name = f"string({literal(request.order_column)})"
            positions = (
                f"array_position(_meanings, {sort_col_name})",
                f"array_position(names, {cells.normalise_text_sql(sort_col_name)})",
            )
            sort_col_index = f"int(least({', '.join(f'nullif({position}, 0)' for position in positions)}) - 1)"
            return (
                f"if({request.matches_sql()}, {index}, NULL)",
                sort_col_index,
                str(request.descending),
            )

        canonical_names = f"transform(names, name -> {literal(self.layout.headers)}[replace(name, ' ', '_')])"
        searchable_df = self.rows.select(
            "*",
            *named(_meanings=canonical_names, _text="lower(array_join(cells, ' '))"),
        )
        stacked_requests = stack_rows(
            [
                build_request_exprs(*indexed_request)
                for indexed_request in enumerate(requests)
            ],
            ["_view", "_column", "_falls"],
        )
        matches_df = (
            computed_once(searchable_df)
            .select("*", stacked_requests)
            .filter("_view IS NOT NULL")
        )

        numeric_value = lit(None)
        for name, parse in self.as_number.items():
            is_sort_col = expr(f"get(_meanings, _column) = {literal(name)}")
            numeric_value = when(
                is_sort_col, coalesce(parse("_cell"), lit(float("-inf")))
            ).otherwise(numeric_value)
        text_value = "if(_value IS NULL, lower(ifnull(_cell, '')), '')"
        sort_keys = named(
            _number="ifnull(if(_falls, -_value, _value), 0D)",
            _rising_text=f"if(_falls, '', {text_value})",
            _falling_text=f"if(_falls, {text_value}, '')",
            _tie_break="if(_falls AND _column IS NULL, -record_no, record_no)",
        )
        parsed_df = matches_df.withColumn(
            "_cell", expr("get(cells, _column)")
        ).withColumn("_value", numeric_value)
        return parsed_df.select(*self._shown, "_view", *sort_keys)
