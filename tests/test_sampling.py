"""Tests for stratified splits, nearest-neighbour search and SMOTE oversampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabrisk.errors import ClassCountError
from tabrisk.frames import create_local_df
from tabrisk.operators import boxes, neighbours, oversampling, profiling
from tabrisk.operators.encoding import FeatureEncoding, Scaler
from tabrisk.operators.oversampling import (
    ClassImbalance,
    synthesise_minority,
    synthesise_minority_weighted,
)
from tabrisk.operators.splitting import (
    allocate_fold_quotas,
    random_split,
    allocate_training_quotas,
)
from tabrisk.plans import sampling
from tabrisk.rules import FeatureSet
from tabrisk.sellers import FEATURES
from tabrisk.sources.releases import read_output
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, settings, read_table_rows


def _write_cases_with_levels(tmp_path, levels: list[str]) -> str:
    rows = odd_tables.make_case_rows(random.Random(2), len(levels))
    return odd_tables.write(
        tmp_path / "data",
        reviewed_cases=[row | {"nivel": level} for row, level in zip(rows, levels)],
    )


def test_allocates_training_and_fold_quotas():
    assert allocate_training_quotas({"Alto": 29, "Bajo": 64}) == {
        "Alto": 23,
        "Bajo": 51,
    }
    assert allocate_training_quotas({"Alto": 2, "Bajo": 9}) == {"Alto": 1, "Bajo": 7}
    assert allocate_fold_quotas({"Bajo": 7, "Alto": 4}, 5) == {
        "Bajo": [2, 2, 1, 1, 1],
        "Alto": [1, 0, 1, 1, 1],
    }


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_split_has_exact_quotas_and_ignores_row_order(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    cases = brute_force.load_encoded_cases(data_dir)
    rows = sampling.stratified_split(spark, data_dir, tmp_path / "out").collect()
    held_out = cases.in_order(rows, "split") == "test"
    assert held_out.sum() == math.ceil(len(rows) / 5)
    assert (
        abs(
            held_out[cases.labels == "Alto"].sum()
            - held_out.sum() * (cases.labels == "Alto").mean()
        )
        <= 0.5
    )
    assert abs(
        brute_force.auc(held_out, np.array(cases.ids, dtype=float)) - 0.5
    ) < 3 / math.sqrt(len(rows))
    counts = Counter((row.split, row.nivel) for row in rows)
    assert_same_rows(
        read_output(spark, tmp_path / "out", "class_counts").collect(),
        [(*key, n) for key, n in counts.items()],
    )

    reversed_dir = odd_tables.write(
        tmp_path / "data",
        reviewed_cases=read_table_rows(data_dir, "reviewed_cases")[::-1],
    )
    assert_same_rows(sampling.stratified_split(spark, reversed_dir).collect(), rows)


def test_random_split_fold_sizes_match_reported_counts(spark):
    df = spark.range(103).selectExpr("id", "if(id < 4, 'Alto', 'Bajo') AS nivel")
    split = random_split(df, ["id"], folds=5)
    expected = [
        (level, fold, n)
        for level, sizes in split.fold_counts.items()
        for fold, n in enumerate(sizes)
        if n
    ]
    assert_same_rows(split.train.groupBy("nivel", "fold").count().collect(), expected)


def test_split_boundaries_for_500k_rows_need_one_refinement_pass(spark, monkeypatch):
    narrow_calls = []

    def narrow_spy(source, targets, original=profiling._narrow):
        narrow_calls.append(targets)
        return original(source, targets)

    monkeypatch.setattr(profiling, "_narrow", narrow_spy)
    split = random_split(
        spark.range(500_000).selectExpr(
            "id", "if(id % 5 = 0, 'Alto', 'Bajo') AS nivel"
        ),
        ["id"],
        5,
    )
    assert len(narrow_calls) == 1
    assert {
        row["count"] for row in split.train.groupBy("nivel", "fold").count().collect()
    } == {16_000, 64_000}


def test_split_raises_when_a_class_has_one_case(spark, tmp_path):
    with pytest.raises(ClassCountError, match="'Alto': 1, 'Bajo': 6"):
        sampling.stratified_split(
            spark, _write_cases_with_levels(tmp_path, ["Alto"] + ["Bajo"] * 6)
        )


@pytest.mark.parametrize("seed", range(40))
def test_knn_search_within_a_block_is_exact(seed):
    rng = np.random.default_rng(seed)
    n = rng.choice([1, 2, 6, 7, 50, 700])
    cardinality = rng.choice([1, 2, 5, 1000])
    points = np.column_stack(
        [
            rng.integers(cardinality, size=(n, 3)),
            rng.normal(size=n).round(rng.choice([0, 1, 9])),
        ]
    )
    points = points[np.lexsort(points.T[::-1])]
    k = min(5, n - 1)
    distances = brute_force.pairwise_distances(points)
    indexes, squared_distances = boxes.knn_self_search(points, 5)
    assert np.sqrt(squared_distances[:, :k]) == pytest.approx(np.sort(distances)[:, :k])
    assert np.take_along_axis(distances, indexes[:, :k], 1) == pytest.approx(
        np.sort(distances)[:, :k]
    )
    assert np.isinf(squared_distances[:, k:]).all()


def test_many_duplicate_points_yield_few_candidates():
    points = np.zeros((20_000, 3))
    query_indexes, _, _ = boxes.candidates(
        boxes.build_box_hierarchy(points, points, np.ones(len(points))),
        np.ones((1, 3)),
        np.array([np.inf]),
        5,
    )
    assert 5 <= len(query_indexes) <= 16


def _load_minority_cases(data_dir):
    cases = brute_force.load_encoded_cases(data_dir)
    indexes = np.flatnonzero(cases.labels == "Alto")
    return (
        {cases.ids[row]: i for i, row in enumerate(indexes)},
        cases.x[indexes],
        len(cases.ids) - len(indexes),
    )


def _verify_neighbour_distances(rows, data_dir) -> tuple[np.ndarray, np.ndarray]:
    """Assert that neighbour pairs are unique and their distances correct; return reported and exact k-NN distances."""
    index_by_id, points, _ = _load_minority_cases(data_dir)
    distances = brute_force.pairwise_distances(points)
    k = min(5, len(points) - 1)
    assert (
        len({(row.case_id, row.neighbour_id) for row in rows})
        == len(rows)
        == len(points) * k
    )
    actual = np.full((len(points), k), np.nan)
    for case_id, rank, neighbour_id, distance in rows:
        assert (
            abs(distance - distances[index_by_id[case_id], index_by_id[neighbour_id]])
            < 1e-9
        )
        actual[index_by_id[case_id], rank - 1] = distance
    return actual, np.sort(distances)[:, :k]


@pytest.mark.parametrize(
    ("tables", "block_points"),
    [("odd_dir", 6), ("odd_dir", 4096), ("medium_dir", 40), ("medium_dir", 500)],
)
def test_neighbours_are_exact_for_any_block_size(
    spark, request, monkeypatch, tables, block_points
):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(neighbours, "PARTY_SIZE", block_points // 3)
    data_dir = request.getfixturevalue(tables)
    actual, exact = _verify_neighbour_distances(
        sampling.minority_neighbours(spark, data_dir).collect(), data_dir
    )
    assert actual == pytest.approx(exact, abs=1e-9)


def test_approximate_neighbours_reach_90_percent_recall(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 200)
    rng = random.Random(8)
    rows = [
        {
            "case_id": i,
            "municipio_id": 1,
            "genero": rng.choice("FM"),
            "edad": rng.gauss(45, 9),
            "nivel": "Bajo" if i % 3 else "Alto",
        }
        for i in range(3000)
    ]
    data_dir = odd_tables.write(tmp_path, reviewed_cases=rows)
    actual, exact = _verify_neighbour_distances(
        sampling.approx_minority_neighbours(spark, data_dir).collect(), data_dir
    )
    assert 0.9 <= (actual <= exact[:, -1:] + 1e-9).mean() < 1
    assert (np.diff(actual) >= 0).all()


def test_approximate_neighbours_reduce_cross_block_queries_when_most_cases_need_them(
    spark, medium_dir, monkeypatch
):
    query_counts = []

    def search_spy(
        points,
        rows,
        target_blocks,
        neighbour_lists,
        original=neighbours._search_other_blocks,
    ):
        query_counts.append(sum(row.visitors for row in target_blocks))
        return original(points, rows, target_blocks, neighbour_lists)

    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 40)
    monkeypatch.setattr(neighbours, "_search_other_blocks", search_spy)
    sampling.minority_neighbours(spark, medium_dir)
    actual, exact = _verify_neighbour_distances(
        sampling.approx_minority_neighbours(spark, medium_dir).collect(), medium_dir
    )
    assert (
        query_counts[1] < 0.7 * query_counts[0]
        and (actual <= exact[:, -1:] + 1e-9).mean() >= 0.9
    )


def test_neighbours_come_only_from_the_same_sample(spark):
    df = create_local_df(
        spark,
        [(i, i % 2, 0, i / 10) for i in range(7)],
        "id BIGINT, part INT, code INT, x DOUBLE",
    )
    rows = neighbours.find_nearest_neighbours(
        df, ["code"], "x", "id", named_by="id", sample="part"
    ).collect()
    assert {row.id: {neighbour.id for neighbour in row.neighbours} for row in rows} == {
        i: set(range(i % 2, 7, 2)) - {i} for i in range(7)
    }


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_synthetic_rows_interpolate_between_nearest_neighbours(
    spark, request, tmp_path, monkeypatch, tables
):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 50)
    data_dir = request.getfixturevalue(tables)
    index_by_id, points, n_majority = _load_minority_cases(data_dir)
    rows = sampling.oversample_minority(spark, data_dir, tmp_path).collect()
    assert sorted(row.synthetic_no for row in rows) == list(
        range(1, n_majority - len(points) + 1)
    )

    base, neighbour = (
        np.array([index_by_id[row[name]] for row in rows])
        for name in ("base_id", "neighbour_id")
    )
    gaps = np.array([row.gap for row in rows])
    distances = brute_force.pairwise_distances(points)
    assert (distances[base, neighbour] <= np.sort(distances)[base, 4] + 1e-9).all()
    assert (
        0 <= gaps.min()
        and gaps.max() < 1
        and abs(gaps.mean() - 0.5) < 1 / math.sqrt(len(rows))
    )
    assert len(set(base)) == pytest.approx(
        len(points) * (1 - math.exp(-len(rows) / len(points))), rel=0.15
    )
    interpolated = points[base] + gaps[:, None] * (points[neighbour] - points[base])
    expected = np.where(
        np.array(FEATURES.names) == "edad", interpolated, np.trunc(interpolated)
    )
    assert np.array(
        [[row[name] for name in FEATURES.names] for row in rows]
    ) == pytest.approx(expected, abs=1e-9)
    assert_same_rows(
        read_output(spark, tmp_path, "balanced").groupBy("nivel").count().collect(),
        [("Alto", n_majority), ("Bajo", n_majority)],
    )

    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(
            sampling.oversample_minority(spark, data_dir).collect(), rows, tolerance=0
        )


@pytest.mark.parametrize(
    ("n_alto", "n_bajo", "n_pairs", "n_synthetic"),
    [(0, 0, 0, 0), (0, 4, 0, 0), (1, 6, 0, 0), (6, 2, 2, 4), (4, 4, 12, 0)],
)
def test_handles_empty_and_tiny_minority_classes(
    spark, tmp_path, caplog, n_alto, n_bajo, n_pairs, n_synthetic
):
    data_dir = _write_cases_with_levels(tmp_path, ["Alto"] * n_alto + ["Bajo"] * n_bajo)
    assert sampling.minority_neighbours(spark, data_dir).count() == n_pairs
    assert sampling.oversample_minority(spark, data_dir).count() == n_synthetic
    assert ("nothing is oversampled" in caplog.text) == (min(n_alto, n_bajo) < 2)


def test_oversampling_plan_has_a_single_join(spark, capsys):
    encoding = FeatureEncoding(FeatureSet(("age",), (), "age"), {}, Scaler(0, 1))
    minority_df = spark.range(10).selectExpr(
        "id AS key", "'Alto' AS nivel", "double(id) AS age"
    )
    synthesise_minority(
        minority_df, encoding, ClassImbalance("Alto", 10, 30), "key"
    ).explain()
    assert capsys.readouterr().out.count("Join") == 1


def test_salting_does_not_change_synthetic_rows_for_a_two_row_minority(
    spark, tmp_path, monkeypatch
):
    data_dir = _write_cases_with_levels(tmp_path, ["Alto"] * 2 + ["Bajo"] * 200)
    unsalted = sampling.oversample_minority(spark, data_dir).collect()
    monkeypatch.setattr(oversampling, "DRAWS_PER_SALT", 10)
    assert ClassImbalance.of({"Alto": 2, "Bajo": 200}).salts == 10
    assert_same_rows(
        sampling.oversample_minority(spark, data_dir).collect(), unsalted, tolerance=0
    )


def test_weighted_draw_allocation_is_seeded_for_rare_and_frequent_rows(
    spark, monkeypatch
):
    encoding = FeatureEncoding(FeatureSet(("age",), (), "age"), {}, Scaler(0, 1))

    def count_draws_by_age(weight: int, shortfall: int, seed: int) -> list[tuple]:
        weighted_df = spark.range(20).selectExpr(
            "'Alto' AS nivel", "double(id) AS age", f"{weight}L AS n"
        )
        synthetic_df = synthesise_minority_weighted(
            weighted_df,
            encoding,
            ClassImbalance("Alto", 20 * weight, shortfall),
            5,
            seed,
        )
        return sorted(synthetic_df.filter("n > 0").groupBy("age").sum("n").collect())

    first = count_draws_by_age(1000, 30, seed=1)
    second = count_draws_by_age(1000, 30, seed=2)
    assert (
        first != second
        and sorted(n for _, n in first)
        == sorted(n for _, n in second)
        == [1] * 10 + [2] * 10
    )
    unsalted = count_draws_by_age(1, 130, seed=1)
    monkeypatch.setattr(oversampling, "DRAWS_PER_SALT", 2)
    assert count_draws_by_age(1, 130, seed=1) == unsalted and len(unsalted) == 130


def test_draws_are_proportional_to_row_weights_at_any_scale(spark):
    encoding = FeatureEncoding(FeatureSet(("flag", "age"), (), "age"), {}, Scaler(0, 1))
    weight_by_age = {1.0: 3 * 10**12, 2.0: 10**12, 50.0: 1, 51.0: 2, 52.0: 4}
    weighted_df = create_local_df(
        spark,
        [("Alto", 0, *item) for item in weight_by_age.items()],
        "nivel STRING, flag INT, age DOUBLE, n BIGINT",
    )
    imbalance = ClassImbalance.of(
        {
            "Alto": sum(weight_by_age.values()),
            "Bajo": 101 * sum(weight_by_age.values()) + 3,
        }
    )
    rows = synthesise_minority_weighted(
        weighted_df, encoding, imbalance, folds=5
    ).collect()

    fold_sizes = [sum(row.n for row in rows if row.fold == fold) for fold in range(5)]
    assert (
        sum(fold_sizes) == imbalance.shortfall
        and max(fold_sizes) - min(fold_sizes) == 1
    )
    assert sum(row.n for row in rows if row.age == 2) == pytest.approx(
        100 * weight_by_age[2], rel=1e-9
    )
    interpolated_ages = [row.age for row in rows if row.age not in (1, 2)]
    assert len(interpolated_ages) == pytest.approx(700, rel=0.15) and all(
        50 <= age <= 52 for age in interpolated_ages
    )
