"""Distributed suffix array and longest common prefix (LCP) construction, for finding repeats across sequences.

The input has one row per symbol: ``position``, numbered contiguously across all sequences; ``first`` and ``stop``,
the inclusive start and exclusive end of its sequence; and ``symbol``. A suffix ends at the end of its sequence.
Equal suffixes sort by position. To avoid skew, no step partitions by symbol alone, however frequent the symbol is.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tabrisk.frames import create_local_df, named, union_all
from tabrisk.sources.storage import checkpoint_to_storage

# LCP intervals are resolved per block; each later pass merges the unresolved suffixes of FAN_IN blocks.
BLOCK_SUFFIXES = 2**16
FAN_IN = 256

_ALONG_SEQUENCE = "OVER (PARTITION BY first ORDER BY position)"


class SuffixArray(NamedTuple):
    """``rows`` holds each suffix's ``position``, zero-based sorted index ``place``, and ``lcp`` with the previous."""

    rows: DataFrame
    size: int


def _count_within_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append zero-based row numbers per group (rank) and subgroup (rank, key) within a sorted partition."""
    last_row, carried_counts = None, (0, 0)
    for batch in batches:
        index = np.arange(len(batch))
        is_start = np.zeros(len(batch), bool)
        for input_col, output_col, carried_count in zip(
            ("rank", "key"), ("in_group", "in_subgroup"), carried_counts
        ):
            values = batch[input_col]
            is_start[0] |= last_row is None or values[0] != last_row[input_col][0]
            is_start[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_starts = np.maximum.accumulate(
                np.where(is_start, index, -carried_count)
            )
            batch = batch.append_column(output_col, pa.array(index - run_starts))
        last_row = batch[-1:]
        carried_counts = (
            last_row["in_group"][0].as_py() + 1,
            last_row["in_subgroup"][0].as_py() + 1,
        )
        yield batch


def _compute_partition_offsets(
    partition_bounds: Sequence[Row],
) -> Iterator[tuple[int, int, int]]:
    """Yield each partition's id and how many rows of its first group and first subgroup are in earlier partitions."""
    previous_tail = None
    group_offset = 0
    subgroup_offset = 0
    for partition_id, head, tail in partition_bounds:
        if previous_tail is None or head.rank != previous_tail.rank:
            group_offset = 0
        if previous_tail is None or head[:2] != previous_tail[:2]:
            subgroup_offset = 0
        yield partition_id, group_offset, subgroup_offset
        group_offset = (
            tail.in_group + 1 + (group_offset if head.rank == tail.rank else 0)
        )
        subgroup_offset = (
            tail.in_subgroup + 1 + (subgroup_offset if head[:2] == tail[:2] else 0)
        )
        previous_tail = tail


def _refine_ranks(suffixes_df: DataFrame, depth: int) -> DataFrame:
    """Split each group of equal ``rank``, whose suffixes share a prefix of ``depth`` symbols, by ``key``.

    A rank is the sorted index of the group's first suffix, so ranks outside these groups remain valid (Larsson and
    Sadakane, 2007). ``shared`` records the depth at which a group was split from the previous group.
    """
    sort_cols = ("rank", "key", "position")
    schema = f"{suffixes_df.schema.toDDL()}, in_group BIGINT, in_subgroup BIGINT"
    numbered_df = (
        suffixes_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_count_within_runs, schema)
    )
    row_in_partition_sql = f"monotonically_increasing_id() & {2**33 - 1} AS in_slice"
    partitioned_df = checkpoint_to_storage(
        numbered_df.selectExpr(
            "*", "spark_partition_id() AS slice", row_in_partition_sql
        )
    )

    bound_sql = "struct(rank, key, in_group, in_subgroup)"
    partition_bounds = (
        partitioned_df.groupBy("slice")
        .agg(*named(head=f"min({bound_sql})", tail=f"max({bound_sql})"))
        .collect()
    )
    schema = "slice INT, group_before BIGINT, subgroup_before BIGINT"
    offsets_df = create_local_df(
        suffixes_df.sparkSession,
        _compute_partition_offsets(sorted(partition_bounds)),
        schema,
    )
    index_sql = "rank + in_group + if(in_group = in_slice, group_before, 0)"
    rank_sql = (
        f"{index_sql} - in_subgroup - if(in_subgroup = in_slice, subgroup_before, 0)"
    )
    # Suffixes shorter than the depth already have their final index and only serve as the second half of others.
    index_sql = f"if(stop - position < {depth}, place, {index_sql})"
    updated_cols = named(
        place=index_sql, rank=rank_sql, shared=f"if({rank_sql} = rank, shared, {depth})"
    )
    return partitioned_df.join(broadcast(offsets_df), "slice").select(
        "position", "first", "stop", "before", *updated_cols
    )


def _sort_by_prefix_doubling(symbol_ranks_df: DataFrame, longest: int) -> DataFrame:
    """Sort suffixes by prefix doubling, excluding a sequence from later passes once the depth exceeds its length."""
    suffixes_df = symbol_ranks_df
    finished_dfs = []
    depth = 1
    while depth < longest:
        is_finished = expr(f"stop - first < {depth}")
        if depth > 1:
            finished_dfs.append(suffixes_df.filter(is_finished))
        columns = {"key": expr(f"lead(rank, {depth}, -1) {_ALONG_SEQUENCE}")}
        if depth == 1:
            columns["before"] = expr(f"lag(rank) {_ALONG_SEQUENCE}")
        suffixes_df = _refine_ranks(
            suffixes_df.filter(~is_finished).withColumns(columns), depth
        )
        depth *= 2
    return union_all([*finished_dfs, suffixes_df])


def _with_lcp(suffixes_df: DataFrame, symbol_ranks_df: DataFrame) -> DataFrame:
    """Compute each suffix's LCP with the previous suffix in sorted order.

    Adjacent suffixes that were split at depth d have an LCP from d to 2d - 1, so only that range is compared. If
    the same symbol precedes both, no comparison is needed: their LCP is one less than that of the suffixes starting
    at that symbol. This leaves O(n log n) comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous_df = suffixes_df.select(
        *named(
            place="place + 1",
            other="position",
            other_stop="stop",
            other_before="before",
        )
    )
    pairs_df = checkpoint_to_storage(suffixes_df.join(previous_df, "place", "left"))
    max_lcp_sql = "least(2 * shared - 1, stop - position, other_stop - other)"
    unresolved_df = pairs_df.filter(
        f"place = rank AND shared < {max_lcp_sql} AND (before = other_before) IS NOT TRUE"
    )
    steps_df = unresolved_df.selectExpr(
        "position",
        "other",
        f"{max_lcp_sql} AS most",
        f"explode(sequence(shared, {max_lcp_sql} - 1)) step",
    )
    probes_df = steps_df.selectExpr(
        "position",
        "most",
        "step",
        "explode(array(position + step, other + step)) AS probed",
    )
    probe_ranks_df = probes_df.join(
        symbol_ranks_df.selectExpr("position AS probed", "rank"), "probed"
    ).repartition("position")
    comparisons_df = probe_ranks_df.groupBy("position", "most", "step").agg(
        *named(differs="min(rank) < max(rank)")
    )
    exact_lcp_df = comparisons_df.groupBy("position").agg(
        *named(exact="min(if(differs, step, most))")
    )

    match_end_sql = (
        "position + coalesce(exact, if(place = rank, shared, stop - position))"
    )
    lcp_sql = f"max({match_end_sql}) {_ALONG_SEQUENCE} - position AS lcp"
    return pairs_df.join(exact_lcp_df, "position", "left").selectExpr(
        "position", "place", lcp_sql
    )


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build the suffix array, using one range sort per prefix doubling up to the length of the longest sequence."""
    size, longest = symbols.selectExpr(
        "count(*)", "ifnull(max(stop - first), 0)"
    ).collect()[0]
    initial_cols = named(
        before="bigint(NULL)", place="0L", rank="0L", shared="0L", key="symbol"
    )
    symbol_ranks_df = _refine_ranks(
        symbols.select("position", "first", "stop", *initial_cols), 0
    )
    return SuffixArray(
        _with_lcp(_sort_by_prefix_doubling(symbol_ranks_df, longest), symbol_ranks_df),
        size,
    )


def _traverse_lcp_intervals(
    positions: list[int], lcps: list[int]
) -> tuple[list[int], list[int]]:
    """Traverse the LCP intervals bottom-up and return each suffix's match length and source position.

    When two intervals merge, their earliest suffixes are compared and the earlier becomes the source of the later.
    """
    lengths = [0] * len(positions)
    sources = [-1] * len(positions)
    stack = []
    for earliest, depth in enumerate([*lcps[1:], 0]):
        while stack and stack[-1][0] >= depth:
            match_length, duplicate = stack.pop()
            if positions[duplicate] < positions[earliest]:
                duplicate, earliest = earliest, duplicate
            lengths[duplicate], sources[duplicate] = match_length, positions[earliest]
        if depth:
            stack.append((depth, earliest))
    return lengths, sources


def _resolve_block(block: pa.Table) -> pa.Table:
    """Match suffixes within a block, flagging those that may have a longer match outside it as ``is_open``.

    The flagged suffixes form a smaller suffix array for the next pass.
    """
    block = block.sort_by("place")
    lcp = block["lcp"].to_numpy().copy()
    lengths, sources = _traverse_lcp_intervals(
        block["position"].to_pylist(), lcp.tolist()
    )
    previous_block_lcp = np.minimum.accumulate(lcp)
    next_block_lcp_bound = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = lengths < np.maximum(previous_block_lcp, next_block_lcp_bound)
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    columns = {"lcp": lcp, "length": lengths, "source": sources, "is_open": is_open}
    return pa.table({"position": block["position"], "place": block["place"], **columns})


def find_longest_previous_matches(suffix_array: SuffixArray) -> DataFrame:
    """For each ``position``, return the ``length`` of the longest match that starts at an earlier ``source``.

    First occurrences of a symbol are omitted. Only intervals that cross a block boundary carry over to the next pass.
    """
    schema = "position BIGINT, place BIGINT, lcp BIGINT, length BIGINT, source BIGINT, is_open BOOLEAN"
    suffixes_df, resolved_dfs = suffix_array.rows, []
    block_size = min(BLOCK_SUFFIXES, suffix_array.size // FAN_IN + 1)
    while True:
        suffixes_df = checkpoint_to_storage(
            suffixes_df.groupBy(expr(f"place DIV {block_size}")).applyInArrow(
                _resolve_block, schema
            )
        )
        if block_size >= suffix_array.size:
            return (
                union_all([*resolved_dfs, suffixes_df])
                .filter("length > 0")
                .select("position", "length", "source")
            )
        resolved_dfs.append(suffixes_df.filter("NOT is_open"))
        suffixes_df = suffixes_df.filter("is_open")
        block_size = block_size * FAN_IN
