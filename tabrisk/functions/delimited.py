"""Expressions that parse delimited text into records and cells.

``spark.read.csv`` and ``from_csv`` use one separator and schema for all their input, but both vary by
municipality. These expressions read them from columns, so a single scan can handle mixed formats.

A double quote starts a quoted cell only at the beginning of the cell. Quoted cells may contain separators, line
breaks and escaped (doubled) quotes. Records end with LF or CRLF, and empty lines are skipped. The regexes use
possessive quantifiers, which keeps matching linear in the input length and avoids stack overflows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tabrisk.functions import cells
from tabrisk.functions.literals import literal, is_in_sql
from tabrisk.rules import FileLayout

# In order of preference.
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^{sep}\n])"{inside}"?+|"|\r(?!\n))++'
_CELL_PATTERN = '{sep}((?:"{inside}"?+)?+[^{sep}]*+)'
_UNCLOSED_QUOTE_PATTERN = r'\A(?:[^"]++|(?<![^{sep}])"{inside}"|(?<=[^{sep}])")*+"'
_QUOTED_CELL_PATTERN = literal(rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)')
_BYTE_ORDER_MARK = "X'EFBBBF'"


def _format_pattern(template: str, sep: str) -> str:
    return literal(template.format(sep=sep, inside=_QUOTED_CONTENT_PATTERN))


def dispatch_on_separator(separator: str, build_sql: Callable[[str], str]) -> Column:
    """Build a CASE expression with one branch per separator, so each regex is a constant that is compiled once."""
    branches = " ".join(
        f"WHEN {separator} = '{name}' THEN {build_sql(sep)}"
        for name, sep in SEPARATORS.items()
    )
    return expr(f"CASE {branches} END")


def _split_record_sql(record: str, sep: str) -> str:
    raw_cells = f"regexp_extract_all(concat({literal(sep)}, {record}), {_format_pattern(_CELL_PATTERN, sep)}, 1)"
    content, suffix = (
        f"regexp_extract(cell, {_QUOTED_CELL_PATTERN}, {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(cell, '"'), concat(replace({content}, '""', '"'), {suffix}), cell)"""
    return f"""if(contains({record}, '"'), transform({raw_cells}, cell -> {unquoted}), split({record}, {literal(sep)}))"""


def has_unclosed_quote_sql(record: str, sep: str) -> str:
    return f"({record} RLIKE {_format_pattern(_UNCLOSED_QUOTE_PATTERN, sep)})"


def encoding(content: str) -> Column:
    """Detect the encoding: UTF-8 (with or without a BOM) if the bytes are valid UTF-8, otherwise Latin-1."""
    return expr(
        f"CASE WHEN NOT is_valid_utf8(string({content})) THEN 'latin1' "
        f"WHEN startswith({content}, {_BYTE_ORDER_MARK}) THEN 'utf-8-sig' ELSE 'utf-8' END"
    )


def decode_content(content: str, encoding_name: str) -> Column:
    return expr(
        f"CASE {encoding_name} WHEN 'utf-8' THEN string({content}) "
        f"WHEN 'utf-8-sig' THEN string(substring({content}, 4)) "
        f"WHEN 'latin1' THEN decode({content}, 'ISO-8859-1') END"
    )


def opening(text: str) -> Column:
    """Return a prefix containing the first record: the first line, or the full text if it is empty or has a quote."""
    first_line = f"left({text}, instr({text}, char(10)))"
    return expr(
        f"""if(length({first_line}) > 2 AND NOT contains({first_line}, '"'), {first_line}, {text})"""
    )


def parse_header_candidates(text: str) -> Column:
    """Parse the first record with each separator, normalising the names and replacing spaces with underscores."""
    normalised_name = f"replace({cells.normalise_text_sql('name')}, ' ', '_')"
    candidates = (
        f"transform(array(regexp_extract({text}, {_format_pattern(_RECORD_PATTERN, sep)}, 0)), "
        f"record -> transform({_split_record_sql('record', sep)}, name -> {normalised_name}))"
        for sep in SEPARATORS.values()
    )
    return expr(f"concat({', '.join(candidates)})")


def select_best_header(candidates: str, layout: FileLayout) -> Column:
    """Return the ``separator`` and ``header`` that match the most known column names, or null if none match."""
    n_known = f"size(filter(names, name -> {is_in_sql('name', layout.headers)}))"
    scored_candidates = (
        f"transform({candidates}, (names, i) -> named_struct('known', {n_known}, 'preference', -i, "
        f"'separator', {literal(list(SEPARATORS))}[i], 'header', names))"
    )
    return expr(
        f"array_max(filter({scored_candidates}, candidate -> candidate.known > 0))"
    )


def slots(header: str, layout: FileLayout) -> Column:
    """For each layout column, return the 0-based index of the first header that maps to it, or -1 if none does."""
    canonical_names = f"transform({header}, name -> {literal(layout.headers)}[name])"
    indices = f"transform({literal(layout.columns)}, wanted -> int(array_position(meanings, wanted)) - 1)"
    return expr(f"transform(array({canonical_names}), meanings -> {indices})[0]")


def records(text: str, separator: str) -> Column:
    return dispatch_on_separator(
        separator,
        lambda sep: f"regexp_extract_all({text}, {_format_pattern(_RECORD_PATTERN, sep)}, 0)",
    )


def extract_first_record(text: str, separator: str) -> Column:
    return dispatch_on_separator(
        separator,
        lambda sep: f"regexp_extract({text}, {_format_pattern(_RECORD_PATTERN, sep)}, 0)",
    )


def has_unclosed_quote(record: str, separator: str) -> Column:
    return dispatch_on_separator(
        separator, lambda sep: has_unclosed_quote_sql(record, sep)
    )


def split_record(record: str, separator: str) -> Column:
    """Split a record into an array of unquoted cells."""
    return dispatch_on_separator(separator, lambda sep: _split_record_sql(record, sep))


def has_too_many_cells(record_list: str, separator: str, max_cells: str) -> Column:
    """Check whether any record exceeds ``max_cells`` cells. Records with fewer separators skip the regex count."""

    def build_predicate_sql(sep: str) -> str:
        n_separators = (
            f"octet_length(record) - octet_length(replace(record, {literal(sep)}, ''))"
        )
        n_cells = f"regexp_count(concat({literal(sep)}, record), {_format_pattern(_CELL_PATTERN, sep)})"
        exceeds_limit = f"{n_separators} >= {max_cells} AND {n_cells} > {max_cells}"
        return f"exists({record_list}, record -> {exceeds_limit})"

    return dispatch_on_separator(separator, build_predicate_sql)
