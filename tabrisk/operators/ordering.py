"""Ranks and running totals over groups that are too large for one task.

A plain window function sends each group to a single task. Here the rows are range-partitioned and sorted, each
partition is processed independently, and a per-partition summary supplies the offsets for later partitions.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tabrisk.frames import create_local_df, named
from tabrisk.functions.literals import literal, map_values
from tabrisk.operators.lookup import Lookup
from tabrisk.sources.storage import checkpoint_to_storage

# monotonically_increasing_id stores the row index within the partition in its lowest 33 bits.
_PARTITION_ROW_INDEX_SQL = f"monotonically_increasing_id() & {2**33 - 1} AS _place"

SortOrder = Sequence[str | Column]


class NumberedRows(NamedTuple):
    rows: DataFrame
    group_sizes: dict


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int, into: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    For k up to 1000, Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(into, rank).filter(f"{into} <= {k}")


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint them so a retry cannot sample different range bounds."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_to_storage(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", _PARTITION_ROW_INDEX_SQL
        )
    )


def number_rows(
    rows: DataFrame, order: SortOrder, into: str, by: str | None = None, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers in a total order, using one shuffle.

    If ``by`` is given, numbering restarts in each group. It must be a non-null, low-cardinality column.
    """
    partitioned_df = _range_partition_and_sort(rows, [by, *order] if by else order)
    group_sql = by or "0"
    segment_counts = (
        partitioned_df.groupBy("_slice", expr(f"{group_sql} AS _group"))
        .count()
        .collect()
    )
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, key, n in sorted(segment_counts):
        partition_sizes[partition_id] += n
        group_sizes[key] += n

    partition_offsets = list(
        accumulate(
            (partition_sizes[i] for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    group_offsets = dict(zip(group_sizes, accumulate(group_sizes.values(), initial=0)))
    row_number = expr(f"{literal(partition_offsets)}[_slice] + _place") - map_values(
        group_sql, group_offsets, otherwise="0"
    )
    return NumberedRows(
        partitioned_df.withColumn(into, row_number).drop("_slice", "_place"),
        dict(group_sizes),
    )


def _collect_partition_boundaries(
    partitioned_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> list[Row]:
    """Collect a summary of each partition's first and last group, the only ones that can span partitions."""
    segments_df = partitioned_df.groupBy("_slice", *by).agg(
        expr("max(_place) AS last_place"),
        expr(
            f"array({', '.join(f'sum({count_col})' for count_col in count_cols)}) AS totals"
        ),
        expr(
            f"array({', '.join(f'min_by({count_col}, _place)' for count_col in count_cols)}) AS opening"
        ),
    )
    segment_sql = (
        f"struct(last_place, totals, opening, struct({', '.join(by) or 0}) AS group)"
    )
    boundaries_df = segments_df.groupBy("_slice").agg(
        expr(f"min({segment_sql}) AS head"), expr(f"max({segment_sql}) AS tail")
    )
    return sorted(boundaries_df.collect())


def _compute_boundary_carryover(boundaries: list[Row]) -> Iterator[tuple]:
    """Yield, per partition, the totals carried into its first group and the next values of its last group, if any."""
    prev_group, prev_totals = None, None
    for (partition_id, head, tail), next_boundary in zip(
        boundaries, [*boundaries[1:], None]
    ):
        carryover = prev_totals if head.group == prev_group else [0] * len(head.totals)
        group_continues = (
            next_boundary is not None and next_boundary.head.group == tail.group
        )
        yield partition_id, head.last_place, carryover, tail.last_place, (
            next_boundary.head.opening if group_continues else None
        )
        prev_group = tail.group
        prev_totals = (
            [a + b for a, b in zip(carryover, tail.totals)]
            if head == tail
            else tail.totals
        )


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: SortOrder, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` (cumulative sum) and ``next_<col>`` (lead value) within each group for ``count_cols``.

    Supports any number of groups of any size. Only one row per partition is collected and broadcast.
    """
    partitioned_df = _range_partition_and_sort(rows, [*by, *order])
    schema = "_slice INT, _head_end BIGINT, _carried ARRAY<BIGINT>, _end BIGINT, _following ARRAY<BIGINT>"
    carryover_df = create_local_df(
        rows.sparkSession,
        _compute_boundary_carryover(
            _collect_partition_boundaries(partitioned_df, by, count_cols)
        ),
        schema,
    )
    joined_df = partitioned_df.join(broadcast(carryover_df), "_slice")

    window = f"PARTITION BY {', '.join(['_slice', *by])} ORDER BY _place"
    carryover_exprs, output_exprs = [], []
    for i, count_col in enumerate(count_cols):
        carryover_exprs += [
            f"if(_place <= _head_end, _carried[{i}], 0) AS _before_{i}",
            f"if(_place = _end, _following[{i}], NULL) AS _after_{i}",
        ]
        output_exprs += [
            f"_before_{i} + sum({count_col}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS running_{count_col}",
            f"coalesce(lead({count_col}) OVER ({window}), _after_{i}) AS next_{count_col}",
        ]
    return joined_df.selectExpr(*partitioned_df.columns, *carryover_exprs).selectExpr(
        *rows.columns, *output_exprs
    )


def medians(counts_df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact interpolated ``median`` of each group from a frequency table with counts in ``n``."""
    group_sizes = Lookup(
        counts_df.groupBy(*by).agg(*named(n="sum(n)", _total="sum(n)")), by
    )
    cumulative_df = group_sizes.attach(
        with_running_totals(
            counts_df.select(*by, value_col, "n"), by, [value_col], ["n"]
        )
    )
    middle_df = cumulative_df.filter(
        "2 * running_n >= _total AND 2 * (running_n - n) <= _total"
    )
    return middle_df.groupBy(*by).agg(
        expr(f"min({value_col}) / 2 + max({value_col}) / 2 AS median")
    )
