"""Approximate maximum inner product search by collision counting in query-centred windows.

The method is query-aware locality-sensitive hashing (Huang et al., 2015). Each random projection of the vectors is
stored as a sorted array. A query widens a window around its own projection in every array, which replaces rehashing
with a larger radius, and vectors that fall into enough windows are scored exactly. An extra coordinate maps all vectors
onto a sphere, where maximizing the inner product is equivalent to minimizing distance (Neyshabur and Srebro, 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tabrisk.llm.binomial import min_successes_bound
from tabrisk.operators.ordering import top_per_group

# A task holds one shard of vectors and one block of queries, each limited to roughly this many elements.
TASK_NUMBERS = 2**23
_FEWEST_QUERIES = 64
# Window half-width as a multiple of the radius. A vector at exactly the radius collides with probability 0.75.
_REACH = 1.15
_FIRST_RADIUS = 1 / 8
_FOUND = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class LshConfig:
    """Settings for query-aware LSH.

    ``miss`` bounds the probability of missing the farthest true neighbour; nearer ones are missed less often. More
    ``projections`` mean more collision counting but fewer candidates to verify. The search radius is multiplied by
    ``growth`` at each step.
    """

    projections: int = 64
    miss: float = 0.1
    growth: float = 2.0
    seed: int = 0


def _directions(width: int, config: LshConfig) -> np.ndarray:
    """Sample Gaussian projection vectors, orthogonal in blocks of ``width`` to reduce collision count variance."""
    rng = np.random.default_rng(config.seed)
    n_projections = config.projections
    orthogonal_blocks = [
        np.linalg.qr(rng.standard_normal((width, min(width, n_projections))))[0].T
        for _ in range(0, n_projections, width)
    ]
    return np.vstack(orthogonal_blocks)[:n_projections] * np.sqrt(
        rng.chisquare(width, (n_projections, 1))
    )


class CollisionIndex:
    """An LSH index over one shard of vectors, stored as sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._growth = config.growth
        self._threshold = min_successes_bound(
            config.projections, math.erf(_REACH / math.sqrt(2)), config.miss
        )
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._largest_norm = norms.max()
        directions = _directions(vectors.shape[1] + 1, config)
        self._directions = directions[:, :-1]
        self._values = self._directions @ vectors.T / self._largest_norm
        self._values += np.outer(
            directions[:, -1], np.sqrt(1 - (norms / self._largest_norm) ** 2)
        )
        self._members = [
            np.argsort(values).astype(np.min_scalar_type(len(ids)))
            for values in self._values
        ]
        self._values.sort(axis=1)

    def _places(self, window_bounds: np.ndarray) -> list[list[int]]:
        return [
            values.searchsorted(bounds).tolist()
            for values, bounds in zip(self._values, window_bounds)
        ]

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the approximate top ``k``, stopping once all lie within the radius."""
        norm = math.hypot(*query)
        centres = (self._directions @ query / norm)[:, None]
        windows = self._places(centres.repeat(2, axis=1))
        collisions = np.zeros(len(self._ids), np.uint16)
        is_unverified = self._ids != query_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _FIRST_RADIUS
        while is_unverified.any():
            new_windows = self._places(centres + [-_REACH * radius, _REACH * radius])
            new_hits = []
            for sorted_indices, (start, stop), (new_start, new_stop) in zip(
                self._members, windows, new_windows
            ):
                new_hits += (
                    sorted_indices[new_start:start],
                    sorted_indices[stop:new_stop],
                )
            np.add.at(collisions, np.concatenate(new_hits), np.uint16(1))
            windows = new_windows

            candidates = np.flatnonzero(is_unverified & (collisions >= self._threshold))
            is_unverified[candidates] = False
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self._vectors.take(candidates, axis=0), query),
            )
            ids, scores = _best(ids, scores, k)

            kth_distance = math.inf
            if len(ids) == k:
                kth_distance = math.sqrt(
                    max(0, 2 - 2 * scores[-1] / norm / self._largest_norm)
                )
            if kth_distance <= radius:
                break
            radius = min(self._growth * radius, kth_distance)
        return ids, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat_values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), flat_values.reshape(len(table), -1)


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows, along with the row and element counts before deduplication."""
    is_finite = "forall(embedding, x -> ifnull(abs(x) < double('inf'), false))"
    valid_rows = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    valid_rows = valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )
    return (
        valid_rows.distinct(),
        *valid_rows.selectExpr("count(*)", "ifnull(sum(width), 0)").collect()[0],
    )


def top_k_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 20, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every vector is indexed, and every query searches every
    shard. A query never matches its own id or a vector of a different dimension; if there are fewer than ``k``
    candidates, all are returned. Ties are broken by the lower id. Duplicate rows count once. Rows with a null id, and
    vectors that are null, all zeros or contain a null or non-finite value, are ignored.
    """
    (vectors, n_vectors, n_vector_elements), (queries, n_queries, n_query_elements) = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    n_shards = (n_vector_elements + n_vectors * config.projections) // TASK_NUMBERS + 1
    # The number of blocks does not affect the result, so it can be increased to keep all cores busy.
    n_parallel_blocks = min(
        vectors.sparkSession.sparkContext.defaultParallelism // n_shards,
        n_queries // _FEWEST_QUERIES,
    )
    n_blocks = max(n_query_elements // TASK_NUMBERS + 1, n_parallel_blocks)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        tile_exprs = (
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr(
            "vec_id", "embedding", "size(embedding) AS width", *tile_exprs
        ).groupBy("shard", "block", "width")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = []
        if len(shard) and len(block):
            index = CollisionIndex(*_to_numpy_arrays(shard), config)
            for query_id, query in zip(*_to_numpy_arrays(block)):
                ids, scores = index.search(query_id, query, k)
                batches.append(
                    pa.record_batch([np.full(len(ids), query_id), ids, scores], _FOUND)
                )
        return pa.Table.from_batches(batches, _FOUND).combine_chunks()

    shards = group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    shard_results = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    top_k = top_per_group(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")
