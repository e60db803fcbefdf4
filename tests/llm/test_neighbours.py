import numpy as np
import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import neighbours, queries
from tabrisk.llm.neighbours import top_k_by_inner_product
from tabrisk.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_table_rows


def recall(results: list, vectors: dict[int, np.ndarray]) -> float:
    """Validate the scores and their ranking, then return recall@20 against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    hits = []
    for query_id in ids[ids % 20 == 0]:
        exact_scores = dict(zip(ids.tolist(), matrix @ vectors[query_id]))
        del exact_scores[query_id]
        query_rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, 21))
        assert [row.score for row in query_rows] == pytest.approx(
            sorted((exact_scores[row.vec_id] for row in query_rows), reverse=True)
        )
        hits += [
            vec_id in {row.vec_id for row in query_rows}
            for vec_id in sorted(exact_scores, key=exact_scores.get)[-20:]
        ]
    return np.mean(hits)


@pytest.mark.parametrize(
    "width, spread_of_norms", [(2, 0), (48, 0), (48, 1), (150, 0.2)]
)
def test_recall_across_multiple_shards(spark, monkeypatch, width, spread_of_norms):
    monkeypatch.setattr(neighbours, "TASK_NUMBERS", 100_000)
    rng = np.random.default_rng(width)
    matrix = (
        rng.standard_normal((2000, width))
        * rng.lognormal(0, spread_of_norms, (2000, 1))
    ).astype(np.float32)
    embeddings_df = create_local_df(
        spark, enumerate(matrix.tolist()), SCHEMAS["embeddings"]
    )
    actual = top_k_by_inner_product(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ).collect()
    assert recall(actual, dict(enumerate(matrix))) >= 0.95


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [0.0, 1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    input_rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, input_rows, SCHEMAS["embeddings"])
    )
    actual = top_k_by_inner_product(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(actual) == [
        (0, 1, 3, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 5, 0.0),
        (0, 4, 4, -1.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vector = np.random.default_rng(0).standard_normal(37).tolist()
    embeddings_df = create_local_df(
        spark, [(vec_id, vector) for vec_id in range(500)], SCHEMAS["embeddings"]
    )
    actual = sorted(
        top_k_by_inner_product(
            embeddings_df, embeddings_df.filter("vec_id = 2"), k=4
        ).collect()
    )
    assert [row.vec_id for row in actual] == [0, 1, 3, 4]


def test_handles_squared_norm_overflow_and_underflow(spark):
    input_rows = [(0, [1e-200]), (1, [-1e200]), (2, [3e200]), (3, [2e200])]
    embeddings_df = create_local_df(
        spark, input_rows, "vec_id INT, embedding ARRAY<DOUBLE>"
    )
    actual = sorted(
        top_k_by_inner_product(
            embeddings_df, embeddings_df.filter("vec_id = 0"), k=2
        ).collect()
    )
    assert [(row.vec_id, round(row.score)) for row in actual] == [(2, 3), (3, 2)]


def test_empty_input(spark):
    empty_df = create_local_df(spark, [], SCHEMAS["embeddings"])
    assert top_k_by_inner_product(empty_df, empty_df).collect() == []


def test_query_recall(spark, medium_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    }
    assert (
        recall(queries.nearest_neighbours(spark, medium_dir).collect(), vectors) >= 0.95
    )
