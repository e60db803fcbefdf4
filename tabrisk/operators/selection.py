"""Select rows by sort position without a full sort (Floyd and Rivest, 1975).

Two pivots that are likely to bracket the target rows are chosen from a sample. A scan counts the rows before and
after the pivots, and only the range between them is kept. This repeats until one task can sort the remaining rows.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import count
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from tabrisk.frames import count_rows
from tabrisk.functions.arithmetic import random_fraction
from tabrisk.functions.literals import literal, map_values
from tabrisk.sources.storage import checkpoint_to_storage

# Sample size per group, and the maximum number of extra rows per group allowed in the final sort.
SAMPLE_ROWS = 4000


class SortKey(NamedTuple):
    """A non-null numeric or string column and its sort direction."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return desc(self.name) if self.descending else asc(self.name)


def _precedes_pivot_sql(sort_keys: Sequence[SortKey], pivot: Row) -> str:
    predicate = "false"
    for name, descending in reversed(sort_keys):
        value = literal(pivot[name])
        predicate = f"({name} {'>' if descending else '<'} {value} OR {name} = {value} AND {predicate})"
    return predicate


def _side(
    sample: list[Row], sort_keys: Sequence[SortKey], start: float, stop: float
) -> str:
    """Return SQL that is -1 for rows well before the quantile range ``start`` to ``stop``, 1 well after, else 0."""
    for name, descending in reversed(sort_keys):
        sample.sort(key=itemgetter(name), reverse=descending)
    margin = 1.5 * math.sqrt(len(sample))
    low = math.floor(start * len(sample) - margin)
    high = math.ceil(stop * len(sample) + margin)
    before_low = _precedes_pivot_sql(sort_keys, sample[low]) if low > 0 else "false"
    before_high = (
        _precedes_pivot_sql(sort_keys, sample[high]) if high < len(sample) else "true"
    )
    return f"CASE WHEN {before_low} THEN -1 WHEN {before_high} THEN 0 ELSE 1 END"


def select_rows_at_positions(
    rows: DataFrame,
    group_col: str,
    sort_keys: Sequence[SortKey],
    group_sizes: Mapping[int, int],
    target_ranges: Mapping[int, range],
) -> DataFrame:
    """Return the rows at the target positions, plus some adjacent rows, for each of a few groups of known size.

    ``position`` is 1-based. The last of the ``sort_keys`` must be unique within a group.
    """
    remaining = {group: range(1, size + 1) for group, size in group_sizes.items()}
    for attempt in count():
        oversized = {
            group: span
            for group, span in remaining.items()
            if len(span) > len(target_ranges[group]) + SAMPLE_ROWS
        }
        if not oversized:
            break
        sample_rate = map_values(
            group_col,
            {group: SAMPLE_ROWS / len(span) for group, span in oversized.items()},
            otherwise="0",
        )
        sample = rows.filter(
            random_fraction(attempt, "pivots", sort_keys[-1].name) < sample_rate
        ).collect()
        when_clauses = []
        for group, span in oversized.items():
            fractions = (
                (position - span.start) / len(span)
                for position in (target_ranges[group].start, target_ranges[group].stop)
            )
            when_clauses.append(
                f"WHEN {group} THEN {_side([row for row in sample if row[group_col] == group], sort_keys, *fractions)}"
            )
        rows = rows.withColumn(
            "_side", expr(f"CASE {group_col} {' '.join(when_clauses)} ELSE 0 END")
        )

        # Prune a side only if the counts prove it has no target rows, so bad pivots just cost an extra pass.
        prune_conditions = ["false"]
        for group, side, n in count_rows(
            rows.filter("_side != 0"), group_col, "_side"
        ).collect():
            span = remaining[group]
            if (
                span.start + n <= target_ranges[group].start
                if side < 0
                else span.stop - n >= target_ranges[group].stop
            ):
                remaining[group] = span[n:] if side < 0 else span[:-n]
                prune_conditions.append(f"{group_col} = {group} AND _side = {side}")
        rows = checkpoint_to_storage(
            rows.filter(f"NOT ({' OR '.join(prune_conditions)})").drop("_side")
        )

    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*(key.column() for key in sort_keys))
    )
    offset = map_values(
        group_col, {group: span.start - 1 for group, span in remaining.items()}
    )
    return rows.withColumn("position", row_number.cast("bigint") + offset)
