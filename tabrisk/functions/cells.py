"""Cleaning and parsing of manually entered cells: null markers, whitespace, case, numbers and yes/no answers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tabrisk.functions.literals import literal, is_in_sql

# Spark's built-in trim removes only ASCII spaces. U+3000 is the highest Unicode whitespace code point.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The accepted answers to a yes/no question.
TRUTHY_VALUES = ("SI", "SÍ", "VERDADERO", "TRUE", "1")
NO = ("NO", "FALSO", "FALSE", "0")

_DIGITS_PATTERN = literal(r"\A[0-9]{1,9}\z")
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]++\z")
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def _btrim_sql(cell: str) -> str:
    return f"btrim({cell}, {literal(WHITESPACE_CHARS)})"


def _starts_with_visible_ascii_sql(cell: str) -> str:
    return f"({cell} >= '!' AND {cell} < '~')"


def trim_whitespace_sql(cell: str) -> str:
    """Build SQL that trims Unicode whitespace. Both ends are checked first, as ``btrim`` takes five times as long."""
    last_byte = f"substring(binary({cell}), -1)"
    is_trimmed = f"{_starts_with_visible_ascii_sql(cell)} AND NOT contains(binary({literal(WHITESPACE_CHARS)}), {last_byte})"
    return f"if({is_trimmed}, {cell}, {_btrim_sql(cell)})"


def normalise_text_sql(cell: str) -> str:
    return f"upper({trim_whitespace_sql(cell)})"


def is_present_sql(cell: str) -> str:
    return f"(NOT {is_in_sql(cell, NULL_MARKERS)})"


def is_non_blank_sql(cell: str) -> str:
    """Build a SQL predicate that checks the cell is neither missing nor blank."""
    return f"({is_present_sql(cell)} AND ({_starts_with_visible_ascii_sql(cell)} OR {_btrim_sql(cell)} != ''))"


def display_text_sql(cell: str) -> str:
    return f"if({is_present_sql(cell)}, {trim_whitespace_sql(cell)}, '')"


def present(cell: str) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return expr(f"if({is_present_sql(cell)}, {cell}, NULL)")


def format_for_display(cell: str) -> Column:
    """Return the trimmed cell, or an empty string if it is missing."""
    return expr(display_text_sql(cell))


def standard(cell: str) -> Column:
    """Normalise the cell by trimming it and converting it to uppercase."""
    return expr(normalise_text_sql(cell))


def normalise_or_default(cell: str, default: str | None) -> Column:
    """Return the normalised cell, or ``default`` if it is null or a null marker."""
    return expr(
        f"if({is_present_sql(cell)}, {normalise_text_sql(cell)}, {literal(default)})"
    )


def number(cell: str) -> Column:
    """Parse the cell as a finite double, or null. A plain cast would also accept ``29d``, ``inf`` and ``NaN``."""
    trimmed = _btrim_sql(cell)
    value = f"try_cast({trimmed} AS DOUBLE)"
    return expr(
        f"CASE WHEN {cell} RLIKE {_DIGITS_PATTERN} THEN double(try_cast({cell} AS INT)) "
        f"WHEN {trimmed} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf') THEN {value} END"
    )


def parse_integer(cell: str) -> Column:
    """Parse an optional sign followed by digits as a 64-bit integer; return null for anything else."""
    trimmed = _btrim_sql(cell)
    return expr(
        f"CASE WHEN {cell} RLIKE {_DIGITS_PATTERN} THEN try_cast({cell} AS BIGINT) "
        f"WHEN {trimmed} RLIKE {_INTEGER_PATTERN} THEN try_cast({trimmed} AS BIGINT) END"
    )


def _parse_yes_no_sql(cell: str, neither: int | None) -> str:
    """Build SQL that maps yes/no to 1/0. Most values are clean, so try an exact match before normalising."""
    answers = {**dict.fromkeys(NO, 0), **dict.fromkeys(TRUTHY_VALUES, 1)}
    exact_matches = {
        variant: flag
        for answer, flag in answers.items()
        for variant in (answer, answer.lower())
    }
    return f"coalesce({literal(exact_matches)}[{cell}], {literal(answers)}[upper({_btrim_sql(cell)})], {literal(neither)})"


def parse_yes_no(cell: str) -> Column:
    """Return 1 for yes, 0 for no and null for anything else."""
    return expr(_parse_yes_no_sql(cell, neither=None))


def yes(cell: str) -> Column:
    """Return 1 for yes and 0 for anything else."""
    return expr(_parse_yes_no_sql(cell, neither=0))


def parse_checkbox(checkbox: str) -> Column:
    """Return 1 if the form submitted the checkbox, regardless of its value, and 0 otherwise."""
    return expr(f"int({checkbox} IS NOT NULL)")


def ordinal(cell: str, names: Sequence[str]) -> Column:
    """Return the 1-based index of the trimmed cell in ``names`` (e.g. month names), or 0 if it is not found."""
    return expr(
        f"int(coalesce(array_position({literal(names)}, {trim_whitespace_sql(cell)}), 0))"
    )
