"""Vectorised k-nearest-neighbour search over one block of points within a task. All distances are squared."""

import numpy as np

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 128

# The lower corners, upper corners and point counts of an array of bounding boxes.
BoundingBoxes = tuple[np.ndarray, np.ndarray, np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def build_box_hierarchy(
    low: np.ndarray, high: np.ndarray, count: np.ndarray
) -> list[BoundingBoxes]:
    """Build a bounding box hierarchy by recursively grouping consecutive boxes. Levels are returned top-down."""
    if len(low) <= _FAN_OUT:
        return [(low, high, count)]
    starts = np.arange(0, len(low), _FAN_OUT)
    parent_levels = build_box_hierarchy(
        np.minimum.reduceat(low, starts),
        np.maximum.reduceat(high, starts),
        np.add.reduceat(count, starts),
    )
    return [*parent_levels, (low, high, count)]


def _candidate_box_mask(
    query_idx: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
) -> np.ndarray:
    """Return a mask of the boxes each query must visit, given its minimum and maximum distance to each box.

    The box with the smallest ``max_dist`` contains enough points on its own, so other boxes matter only if they are
    strictly closer than that bound. Pruning ties stops duplicate points from inflating the candidate set.
    """
    starts = np.flatnonzero(np.diff(query_idx, prepend=-1))
    upper_bound = np.repeat(
        np.minimum.reduceat(max_dist, starts), np.diff(starts, append=len(query_idx))
    )
    tightest_idx = np.flatnonzero(max_dist == upper_bound)
    mask = min_dist < upper_bound
    mask[tightest_idx[np.diff(query_idx[tightest_idx], prepend=-1) != 0]] = True
    return mask


def candidates(
    levels: list[BoundingBoxes], queries: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query, box, min distance) for leaf boxes covering each query's ``k`` nearest points within ``radius``."""
    batch_results = []
    for query_idx in np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        box_idx = np.zeros_like(query_idx)
        for low, high, count in levels:
            query_idx = np.repeat(query_idx, _FAN_OUT)
            box_idx = (box_idx[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            query_idx = query_idx[box_idx < len(low)]
            box_idx = box_idx[box_idx < len(low)]
            coords = queries[query_idx]
            low_delta = low[box_idx] - coords
            high_delta = coords - high[box_idx]
            min_dist = _squared_norms(np.maximum(np.maximum(low_delta, high_delta), 0))
            max_dist = np.where(
                count[box_idx] >= k,
                _squared_norms(np.minimum(low_delta, high_delta)),
                np.inf,
            )
            mask = _candidate_box_mask(query_idx, min_dist, max_dist) & (
                min_dist < radius[query_idx]
            )
            query_idx = query_idx[mask]
            box_idx = box_idx[mask]
            min_dist = min_dist[mask]
        batch_results.append((query_idx, box_idx, min_dist))
    return tuple(map(np.concatenate, zip(*batch_results)))


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return a k-d tree ordering that keeps boxes small by repeatedly halving each node along its widest dimension."""
    positions = order = np.arange(len(points))
    node_size = 2 ** (len(points) - 1).bit_length()
    while node_size > _FAN_OUT:
        sorted_points = points[order]
        starts = positions[::node_size]
        node_idx = positions // node_size
        split_dims = (
            np.maximum.reduceat(sorted_points, starts)
            - np.minimum.reduceat(sorted_points, starts)
        ).argmax(axis=1)
        order = order[
            np.lexsort((sorted_points[positions, split_dims[node_idx]], node_idx))
        ]
        node_size //= 2
    return order


def knn_search(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's ``k`` nearest points within ``radius``, padded with infinity."""
    tree_order = _kd_tree_order(points)
    levels = build_box_hierarchy(
        points[tree_order], points[tree_order], np.ones(len(points), int)
    )
    query_idx, point_idx, candidate_distances = candidates(levels, queries, radius, k)
    order = np.lexsort((candidate_distances, query_idx))
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    is_top_k = rank < k
    indices = np.zeros((len(queries), k), int)
    distances = np.full((len(queries), k), np.inf)
    indices[query_idx[is_top_k], rank[is_top_k]] = tree_order[
        point_idx[order[is_top_k]]
    ]
    distances[query_idx[is_top_k], rank[is_top_k]] = candidate_distances[
        order[is_top_k]
    ]
    return indices, distances


def _select_top_k(
    indices: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def knn_self_search(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's ``k`` nearest neighbours, excluding itself.

    Points must be sorted, with integer values in every coordinate but the last. Points less than 1 apart then share
    all integer coordinates and are adjacent in sort order. Comparing adjacent points therefore resolves dense regions,
    and only points in sparse regions need the bounding box search.
    """
    n = len(points)
    shifts = np.concatenate([np.arange(1, k + 1), -np.arange(1, k + 1)])
    distances = np.full((n, 2 * k), np.inf)
    for shift in range(1, min(k, n - 1) + 1):
        pair_distances = _squared_norms(points[shift:] - points[:-shift])
        distances[:-shift, shift - 1] = distances[shift:, k + shift - 1] = (
            pair_distances
        )
    indices, distances = _select_top_k(np.arange(n)[:, None] + shifts, distances, k)

    sparse_idx = np.flatnonzero(distances[:, -1] > 1)
    knn_indices, knn_distances = knn_search(
        points, points[sparse_idx], distances[sparse_idx, -1] * (1 + 1e-9), k + 1
    )
    knn_distances[knn_indices == sparse_idx[:, None]] = np.inf
    indices[sparse_idx], distances[sparse_idx] = _select_top_k(
        knn_indices, knn_distances, k
    )
    return indices, distances
