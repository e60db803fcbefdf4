"""Tests for the error bounds of the approximate jobs and for seller segmentation."""

import random

import numpy as np
import pytest

from tabrisk.errors import TabriskError
from tabrisk.plans import quality, quality_sql, reports, reports_sql
from tabrisk.sources.releases import read_output
from tests import odd_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_age_quartiles_are_within_error_bounds(spark, data_dir):
    ages_by_municipality = dict(run_sql(reports_sql.AGES_BY_MUNICIPALITY, data_dir)[1])
    for row in reports.approx_age_quartiles(spark, data_dir).collect():
        ages = np.array(ages_by_municipality.pop(row.municipio_id))
        assert (row.n, row.min_age, row.max_age) == (len(ages), ages.min(), ages.max())
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (ages < estimate).mean() <= quantile + 0.01 and (
                ages <= estimate
            ).mean() >= quantile - 0.01
    assert not ages_by_municipality


def _check_frequent_products(spark, data_dir):
    exact_counts = dict(run_sql(quality_sql.EXACT_PRODUCT_COUNTS, data_dir)[1])
    total = sum(exact_counts.values())
    rows = quality.approx_frequent_products(spark, data_dir).collect()
    assert {row[0] for row in rows} >= {
        product for product, n in exact_counts.items() if n >= 0.005 * total
    }
    for product, estimate, n_total in rows:
        assert (
            n_total == total
            and exact_counts[product] >= 0.004 * total
            and abs(estimate - exact_counts[product]) <= 0.001 * total
        )


def test_frequent_products_are_within_error_bounds(spark, data_dir):
    _check_frequent_products(spark, data_dir)


def test_frequent_products_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    products = [f"rare {i}" for i in range(50_000)] + [
        f"size {n}" for n in range(150, 350, 10) for _ in range(n)
    ]
    random.Random(1).shuffle(products)
    _check_frequent_products(
        spark,
        odd_tables.write(
            tmp_path,
            survey_records=[{"genero": "F", "producto_que_vende": p} for p in products],
        ),
    )


def test_sketch_size_grows_for_small_min_share(spark, tmp_path):
    records = [{"genero": "F", "producto_que_vende": f"P{i}"} for i in range(15_000)]
    data_dir = odd_tables.write(tmp_path, survey_records=records)
    assert (
        quality.approx_frequent_products(spark, data_dir, min_share=1 / 15_000).count()
        == 15_000
    )
    with pytest.raises(TabriskError, match="no sketch"):
        quality.approx_frequent_products(spark, data_dir, min_share=1e-9)


def test_distinct_answers_are_within_error_bounds(spark, data_dir):
    exact_rows = sorted(run_sql(quality_sql.EXACT_DISTINCT_ANSWERS, data_dir)[1])
    for actual, expected in zip(
        sorted(quality.approx_distinct_answers(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(0.05 * b, 2 if b else 0)
            for a, b in zip(actual[2:], expected[2:])
        )


def test_distinct_answers_ignore_row_order_and_duplicates(spark, tmp_path):
    rows = [
        {"municipio_id": n, "detalle_del_producto": f"item {i}"}
        for n in (5, 700, 800, 9000)
        for i in range(n)
    ]
    baseline = quality.approx_distinct_answers(
        spark, odd_tables.write(tmp_path / "once", survey_records=rows)
    ).collect()
    assert all(row.n_details == pytest.approx(row.n_rows, rel=0.05) for row in baseline)
    for batch in (rows[::-1], rows[::2]):
        result_df = quality.approx_distinct_answers(
            spark, odd_tables.write(tmp_path / "again", survey_records=batch)
        )
        assert_same_rows(
            result_df.drop("n_rows").collect(), [(row[0], *row[2:]) for row in baseline]
        )


def test_every_valid_seller_is_assigned_one_segment(spark, data_dir, tmp_path):
    n_valid = sum(n for _, n in run_sql(quality_sql.EXACT_PRODUCT_COUNTS, data_dir)[1])
    rows = reports.segment_sellers(spark, data_dir, tmp_path).collect()
    assert len({row.record_id for row in rows}) == len(rows) == n_valid
    assert all(1 <= row.segment <= 6 for row in rows)
    assert (
        sum(row.n for row in read_output(spark, tmp_path, "segments").collect())
        == n_valid
    )


def test_segmentation_recovers_known_clusters_despite_age_outlier(spark, tmp_path):
    rng = random.Random(2)
    profiles = [
        {
            "genero": "F",
            "producto_que_vende": "FRUTA",
            "nacionalidad": "COLOMBIANA",
            "discapacidad": "SI",
        },
        {
            "genero": "M",
            "producto_que_vende": "ROPA",
            "nacionalidad": "VENEZOLANA",
            "lgbtiq": "SI",
        },
        {
            "genero": "M",
            "producto_que_vende": "CAFÉ",
            "nacionalidad": "PERUANA",
            "victima_conflicto": "SI",
            "pertenece_asociacion": "SI",
        },
    ]
    records = [
        profiles[i % 3]
        | {"record_id": i, "edad": str(-1971 if i == 7 else rng.randrange(30, 50))}
        for i in range(300)
    ]
    rows = reports.segment_sellers(
        spark, odd_tables.write(tmp_path, survey_records=records), k=3
    ).collect()
    assignments = {(row.record_id % 3, row.segment) for row in rows}
    assert len(assignments) == len({segment for _, segment in assignments}) == 3


def test_each_category_value_can_form_its_own_segment(spark, tmp_path):
    records = [
        {"record_id": i, "genero": "F", "edad": "40", "nacionalidad": f"LAND {i % 10}"}
        for i in range(200)
    ]
    rows = reports.segment_sellers(
        spark, odd_tables.write(tmp_path, survey_records=records), k=10
    ).collect()
    assert (
        len({(row.nacionalidad, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 10
    )


@pytest.mark.parametrize("genders", ["FFF", "FFM"])
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, genders):
    data_dir = odd_tables.write(
        tmp_path, survey_records=[{"genero": gender} for gender in genders]
    )
    assert len(
        {row.segment for row in reports.segment_sellers(spark, data_dir).collect()}
    ) == len(set(genders))
