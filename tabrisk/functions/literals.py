"""Helpers for building SQL literals and expressions over lists of constants.

Each expression is passed to Spark as a single SQL string, because the Column API makes several JVM calls per
constant. All ``column`` parameters are SQL expressions.
"""

import datetime
import math
import numbers
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,;:+/#<>-]*")


def quoted(name: str) -> str:
    """Quote an externally supplied column name, such as ``IDENTIFICADO_LGBTIQ+``, as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def to_safe_identifier(text: str) -> str:
    """Encode text as a column name fragment that needs no quoting."""
    return re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", text.lower())


def literal(value) -> str:
    """Convert a Python constant to a SQL literal. Any string is safe to pass, as it is never interpreted as SQL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, numbers.Integral):
        return f"({int(value)})"
    if isinstance(value, numbers.Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return f"array({', '.join(map(literal, value))})"


def is_in_sql(column: str, values: Collection) -> str:
    return f"({column} IN ({', '.join(map(literal, values))}))" if values else "false"


def is_in(column: str, values: Collection) -> Column:
    """Check whether the column's value is in ``values``."""
    return F.expr(is_in_sql(column, values))


def index_in_list(column: str, values: Sequence) -> Column:
    """Return the 0-based index of the column's value in ``values``, or null if it is null or not found."""
    if not values:
        return F.expr("int(NULL)")
    return F.expr(f"int(nullif(array_position({literal(values)}, {column}), 0) - 1)")


def map_values(column: str, mapping: Mapping, otherwise: str = "NULL") -> Column:
    """Look up values in a small mapping, falling back to the SQL expression ``otherwise`` for unmapped values."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return F.expr(
        f"CASE {column} {branches} ELSE {otherwise} END" if mapping else otherwise
    )


def stack_rows(rows: Sequence[Sequence[str]], names: Sequence[str]) -> Column:
    """Unpivot each input row into multiple rows, given one list of SQL expressions per output row."""
    expressions = ", ".join(expr for row in rows for expr in row)
    return F.expr(f"stack({len(rows)}, {expressions}) AS ({', '.join(names)})")
