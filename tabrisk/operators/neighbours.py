"""Exact k-nearest-neighbour search without an all-pairs comparison.

Points are sorted and split into equal-sized blocks, so even large numbers of duplicate rows are spread over
many tasks. Each point is first queried against its own block, which gives a search radius. It is then queried
only against the other blocks whose bounding box is within that radius; in dense regions there are none.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, least, pmod, xxhash64

from tabrisk.frames import count_rows, create_local_df, named
from tabrisk.functions.literals import map_values
from tabrisk.operators import boxes
from tabrisk.operators.ordering import number_rows
from tabrisk.sources.storage import checkpoint_to_storage

NEIGHBOURS = 5
BLOCK_POINTS = 4096
# The block size grows to keep the block count within this limit, which bounds the bounding box broadcast.
MAX_BLOCKS = 100_000
# A block with more incoming queries than this is salted, so that they are spread over several tasks.
PARTY_SIZE = 20_000

_LOTS = 256
_POINT = ("sample", "position", "id", "point")


def _column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(lengths: np.ndarray, values) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


class _NeighbourListSpec(NamedTuple):
    """Neighbour list schema: up to ``k`` entries, each with a ``distance``, an ``id`` and optionally a ``point``."""

    k: int
    with_points: bool

    @property
    def sql_type(self) -> str:
        return f"ARRAY<STRUCT<distance: DOUBLE, id: BIGINT{', point: ARRAY<DOUBLE>' if self.with_points else ''}>>"

    def of(
        self, block: pa.Table, indexes: np.ndarray, sq_distances: np.ndarray
    ) -> pa.Array:
        is_found = np.isfinite(sq_distances)
        columns = ["id", "point"] if self.with_points else ["id"]
        fields = [
            np.sqrt(sq_distances[is_found]),
            *(block[name].combine_chunks().take(indexes[is_found]) for name in columns),
        ]
        return _to_list_array(
            is_found.sum(axis=1),
            pa.StructArray.from_arrays(fields, ["distance", *columns]),
        )


def _repartition_and_group(
    rows: DataFrame, keys: Sequence[str], n_groups: int
) -> GroupedData:
    """Group with an explicit partition count, so Spark does not coalesce blocks that are small but slow to search."""
    spark = rows.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(
        max(min(2 * n_groups - 1, max_partitions), 1), *keys
    ).groupBy(*keys)


def _assign_blocks(sample_sizes: dict[int, int], k: int) -> tuple[Column, int]:
    """Return a column with each point's block index within its sample, and the total number of blocks.

    The last block of a sample takes the remainder, so that no block is too small to fill a neighbour list.
    """
    block_size = max(
        BLOCK_POINTS, k + 1, math.ceil(sum(sample_sizes.values()) / MAX_BLOCKS)
    )
    block_counts = {
        sample: max(size // block_size, 1) for sample, size in sample_sizes.items()
    }
    last_block = map_values("sample", block_counts, otherwise="1") - 1
    return least(expr(f"position div {block_size}"), last_block), sum(
        block_counts.values()
    )


def _build_block_boxes(
    points: DataFrame, dimensions: int
) -> dict[int, list[boxes.BoundingBoxes]]:
    """Build a bounding box hierarchy for each sample, with one leaf box per block."""

    def corner_expr(agg_name: str) -> Column:
        return expr(
            f"array({', '.join(f'{agg_name}(point[{i}])' for i in range(dimensions))}) AS {agg_name}"
        )

    table = (
        points.groupBy("sample", "block")
        .agg(corner_expr("min"), corner_expr("max"), F.count("*").alias("n"))
        .toArrow()
    )
    hierarchies = {}
    for sample in table["sample"].unique().to_pylist():
        leaves = table.filter(table["sample"].to_numpy() == sample).sort_by("block")
        hierarchies[sample] = boxes.build_box_hierarchy(
            _column_to_matrix(leaves["min"]),
            _column_to_matrix(leaves["max"]),
            leaves["n"].to_numpy(),
        )
    return hierarchies


def _search_home_blocks(
    points: DataFrame, dimensions: int, n_blocks: int, lists: _NeighbourListSpec
) -> DataFrame:
    """Add each point's in-block ``neighbours``, squared search radius (``reach``) and candidate blocks (``to_visit``)."""
    block_boxes = points.sparkSession.sparkContext.broadcast(
        _build_block_boxes(points, dimensions)
    )
    k = lists.k

    def search_block(key: tuple, block: pa.Table) -> pa.Table:
        sample, block_id = (part.as_py() for part in key)
        block = block.sort_by("position")
        coordinates = _column_to_matrix(block["point"])
        indexes, sq_distances = boxes.knn_self_search(coordinates, k)
        sq_radius = sq_distances[:, -1]
        # A neighbour at a distance below 1 is at most k positions away in sort order, so it can only be in
        # another block for points near a block boundary.
        row_index = np.arange(len(block))
        unresolved = np.flatnonzero(
            (sq_radius > 1) | (row_index < k) | (row_index >= len(block) - k)
        )
        hierarchy = block_boxes.value[sample]
        query, target, _ = boxes.candidates(
            hierarchy, coordinates[unresolved], sq_radius[unresolved], k + 1
        )
        is_other_block = target != block_id
        candidate_blocks = _to_list_array(
            np.bincount(unresolved[query[is_other_block]], minlength=len(block)),
            target[is_other_block],
        )
        new_columns = {
            "neighbours": lists.of(block, indexes, sq_distances),
            "reach": sq_radius,
            "to_visit": candidate_blocks,
        }
        return pa.table({**dict(zip(block.column_names, block.columns)), **new_columns})

    schema = (
        "sample INT, block BIGINT, position BIGINT, id BIGINT, point ARRAY<DOUBLE>, "
        f"neighbours {lists.sql_type}, reach DOUBLE, to_visit ARRAY<BIGINT>"
    )
    return _repartition_and_group(points, ["sample", "block"], n_blocks).applyInArrow(
        search_block, schema
    )


def _search_other_blocks(
    points: DataFrame, visits: DataFrame, visited: list[Row], lists: _NeighbourListSpec
) -> DataFrame:
    """Return the neighbours within the search radius for each (point, candidate block) pair in ``visits``."""

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        coordinates = _column_to_matrix(block["point"])
        query_points = (
            _column_to_matrix(queries["point"]) if len(queries) else coordinates[:0]
        )
        matches = boxes.knn_search(
            coordinates, query_points, queries["reach"].to_numpy(), lists.k
        )
        return queries.select(list(_POINT)).append_column(
            "neighbours", lists.of(block, *matches)
        )

    # Small enough to broadcast: at most one row per block.
    bucket_counts = [
        (row.sample, row.block, math.ceil(row.visitors / PARTY_SIZE)) for row in visited
    ]
    bucket_counts_df = broadcast(
        create_local_df(
            points.sparkSession,
            bucket_counts,
            "sample INT, block BIGINT, parties BIGINT",
        )
    )
    block_keys = ["sample", "block"]
    salted_keys = ["sample", "block", "party"]
    queries_df = visits.join(bucket_counts_df, block_keys).withColumn(
        "party", pmod(xxhash64("position"), "parties")
    )
    blocks_df = points.join(bucket_counts_df, block_keys).withColumn(
        "party", expr("explode(sequence(0, parties - 1))")
    )
    # Both sides derive from ``bucket_counts_df``; re-alias one side to avoid ambiguous column references.
    blocks_df = blocks_df.toDF(*blocks_df.columns)
    schema = f"sample INT, position BIGINT, id BIGINT, point ARRAY<DOUBLE>, neighbours {lists.sql_type}"
    n_buckets = sum(count for _, _, count in bucket_counts)
    cogrouped = _repartition_and_group(queries_df, salted_keys, n_buckets).cogroup(
        _repartition_and_group(blocks_df, salted_keys, n_buckets)
    )
    return cogrouped.applyInArrow(search_block, schema)


def _skip_costliest_searches(searched_df: DataFrame, skip_budget: int) -> DataFrame:
    """Skip the cross-block search for up to ``skip_budget`` points with the most candidate blocks.

    Ties are broken by a bucket derived from ``position``.
    """
    cost_sql = "size(to_visit)"
    bucket_sql = f"position % {_LOTS}"
    histogram = count_rows(
        searched_df.filter(f"{cost_sql} > 0"), expr(cost_sql), expr(bucket_sql)
    ).collect()
    skip_condition = "false"
    for n_candidates, bucket, n in sorted(histogram, reverse=True):
        if (skip_budget := skip_budget - n) >= 0:
            skip_condition = f"{cost_sql} > {n_candidates} OR {cost_sql} = {n_candidates} AND {bucket_sql} >= {bucket}"
    return searched_df.withColumn(
        "to_visit", expr(f"if({skip_condition}, array(), to_visit)")
    )


def find_nearest_neighbours(
    rows: DataFrame,
    discrete_cols: Sequence[str],
    continuous_col: str,
    tie_break: str,
    k: int = NEIGHBOURS,
    named_by: str = "position",
    sample: str | None = None,
    tolerated_share: float = 0.0,
    with_points: bool = False,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, or all other rows if there are fewer.

    Each output row has ``sample``, its zero-based ``position`` in that sample, ``id``, ``point`` and ``neighbours``,
    sorted nearest first. Each neighbour has a ``distance`` and an ``id``. With ``with_points`` it also has its
    ``point``, which avoids a join to fetch it.

    The coordinates are the integer-valued ``discrete_cols``, ideally ordered widest range first, and
    ``continuous_col``. ``tie_break`` orders identical points, and ``named_by`` is the BIGINT column used as ``id``.
    If ``sample`` names a low-cardinality INT column, neighbours are only searched within the same sample.

    Up to a fraction ``tolerated_share`` of the rows, those with the most candidate blocks, get approximate
    neighbours from their own block only. Results for all other rows remain exact.
    """
    coordinates = {
        f"_{i}": sql for i, sql in enumerate([*discrete_cols, continuous_col])
    }
    projected_df = rows.select(*named(sample=sample or "0", **coordinates), tie_break)
    numbered_df, sample_sizes = number_rows(
        projected_df, [*coordinates, tie_break], into="position", by="sample", start=0
    )
    block, n_blocks = _assign_blocks(sample_sizes, k)
    point_sql = f"CAST(array({', '.join(coordinates)}) AS ARRAY<DOUBLE>)"
    points = numbered_df.select(
        "sample", block.alias("block"), "position", *named(id=named_by, point=point_sql)
    )

    list_spec = _NeighbourListSpec(k, with_points)
    searched_df = checkpoint_to_storage(
        _search_home_blocks(points, len(coordinates), n_blocks, list_spec)
    )
    if tolerated_share:
        searched_df = _skip_costliest_searches(
            searched_df, math.floor(tolerated_share * sum(sample_sizes.values()))
        )
    queries_df = searched_df.selectExpr(*_POINT, "reach", "explode(to_visit) AS block")
    neighbours_df = searched_df.select(*_POINT, "neighbours")
    if query_counts := count_rows(
        queries_df, "sample", "block", into="visitors"
    ).collect():
        candidates_df = neighbours_df.filter("size(to_visit) > 0").unionByName(
            _search_other_blocks(points, queries_df, query_counts, list_spec)
        )
        top_k = expr(
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k}) AS neighbours"
        )
        neighbours_df = neighbours_df.filter("size(to_visit) = 0").unionByName(
            candidates_df.groupBy(*_POINT).agg(top_k)
        )
    return neighbours_df
