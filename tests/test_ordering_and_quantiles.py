"""Test the scalable operators that replace whole-group windows, percentiles and joins."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tabrisk.frames import create_local_df
from tabrisk.operators import lookup, profiling, selection
from tabrisk.operators.encoding import (
    UNDEFINED_CLASS,
    InlineEncoder,
    TableEncoder,
    fit_encoder,
)
from tabrisk.operators.ordering import medians, number_rows, with_running_totals
from tabrisk.operators.search import TableBrowser, PageRequest
from tabrisk.operators.selection import SortKey
from tests.support import assert_same_rows, settings, work_done

QUANTILE_PROBABILITIES = (
    Fraction(0),
    Fraction(1, 100),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(1),
)


@pytest.fixture
def skewed(spark):
    """Yield sorted rows and their DataFrame, with skewed groups and one hot key spanning many partitions."""
    rng = random.Random(5)
    rows = sorted(
        (
            rng.choice(["hot"] * 20 + list("abxyz") + [f"one{i}"]),
            float(i),
            rng.randrange(1, 5),
        )
        for i in range(400)
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield rows, create_local_df(
            spark, rng.sample(rows, len(rows)), "key STRING, value DOUBLE, n BIGINT"
        )


def _group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_row_numbers_restart_in_each_group(skewed):
    rows, df = skewed
    numbered = number_rows(df, [desc("value")], into="place", by="key")
    assert_same_rows(
        numbered.rows.collect(),
        [
            (*row, i)
            for group in _group_by_key(rows)
            for i, row in enumerate(group[::-1], 1)
        ],
    )
    assert numbered.group_sizes == Counter(key for key, _, _ in rows)


def test_running_totals_carry_across_partitions(skewed):
    rows, df = skewed
    expected = []
    for group in _group_by_key(rows):
        counts = [n for _, _, n in group]
        expected += [
            (*row, total, next_n)
            for row, total, next_n in zip(
                group, accumulate(counts), [*counts[1:], None]
            )
        ]
    assert_same_rows(
        with_running_totals(df, ["key"], ["value"], ["n"]).collect(), expected
    )


def test_grouped_medians_are_exact(skewed):
    rows, df = skewed
    expected = [
        (
            group[0][0],
            float(np.median([value for _, value, n in group for _ in range(n)])),
        )
        for group in _group_by_key(rows)
    ]
    assert_same_rows(medians(df, ["key"], "value").collect(), expected)


@pytest.mark.parametrize(
    "values",
    [
        [7.5],
        [0.0, -0.0, 0.0, 1.0],
        np.random.default_rng(1).normal(0, 1, 3001).tolist(),
        (1e9 + np.random.default_rng(2).random(2000) * 1e-3).tolist(),
        [5e-324, 1e-323, 1e-300, -1e300, 1e300, 3.0, np.nextafter(3.0, 4).item()],
    ],
    ids=["single", "zeros", "normal", "crowded", "extremes"],
)
def test_quantiles_are_exact(spark, values):
    histogram = profiling.compute_histogram(
        create_local_df(spark, zip([*values, None]), "x DOUBLE"), "x"
    )
    assert (histogram.n, histogram.nulls) == (len(values), 1)
    assert histogram.quantiles(*QUANTILE_PROBABILITIES) == pytest.approx(
        np.quantile(values, list(map(float, QUANTILE_PROBABILITIES))), rel=1e-13, abs=0
    )


def test_imputed_histogram_matches_imputed_column(spark):
    values = np.random.default_rng(3).normal(45, 0.5, 500).tolist()
    histogram = profiling.compute_histogram(
        create_local_df(spark, zip(values + [None] * 40), "x DOUBLE"), "x"
    )
    imputed = histogram.filled(histogram.median())
    expected = values + [np.median(values)] * 40
    assert (imputed.mean, imputed.variance) == pytest.approx(
        (np.mean(expected), np.var(expected)), rel=1e-12
    )
    assert imputed.quantiles(*QUANTILE_PROBABILITIES) == pytest.approx(
        np.quantile(expected, list(map(float, QUANTILE_PROBABILITIES))), rel=1e-13
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "SMALLEST_PIECE", 1)
    df = create_local_df(
        spark, zip(["hot"] * 5 + ["a", "b", "unlisted", None]), "key STRING"
    )
    lookup_df = create_local_df(
        spark,
        [("a", 1, 1), ("hot", 2, 5), ("b", 3, 1)],
        "key STRING, fact INT, n BIGINT",
    )
    assert_same_rows(
        lookup.Lookup(lookup_df, ["key"]).attach(df, how).collect(),
        df.join(lookup_df.drop("n"), "key", how).collect(),
    )


@pytest.mark.parametrize("hot", ["'listed'", "'unknown'", "NULL"])
def test_matched_and_unmatched_hot_keys_are_spread_across_partitions(spark, hot):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) AS key"
    )
    lookup_table = lookup.Lookup(
        create_local_df(spark, [("listed", 1, 1)], "key STRING, fact INT, n BIGINT"),
        ["key"],
        False,
        0,
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": "false"},
    ):
        partition_sizes = (
            lookup_table.attach(df)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(n for _, n in partition_sizes) == 30_000
        and max(n for _, n in partition_sizes) < 3000
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in lookup.prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 100), ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(0, 200_000, 100)) and len(retained_ids) < 2050


def test_selects_rows_at_large_offsets_without_full_sort(spark, monkeypatch):
    monkeypatch.setattr(selection, "SAMPLE_ROWS", 400)
    df = spark.range(60_000).selectExpr(
        "int(id % 2) AS half", "string(id % 977) AS text", "id"
    )
    positions_by_group = {0: range(17_001, 17_011), 1: range(29_995, 30_005)}
    with work_done(spark) as metrics:
        sort_keys = [SortKey("text", descending=True), SortKey("id")]
        rows = selection.select_rows_at_positions(
            df, "half", sort_keys, {0: 30_000, 1: 30_000}, positions_by_group
        ).collect()
    assert metrics["rows_shuffled"] < 1000
    for half, positions in positions_by_group.items():
        sorted_ids = sorted(
            range(half, 60_000, 2), key=lambda i: str(i % 977), reverse=True
        )
        actual = {
            row.position: row.id
            for row in rows
            if row.half == half and row.position in positions
        }
        assert actual == {
            position: i
            for position, i in enumerate(sorted_ids, 1)
            if position in positions
        }


def test_out_of_range_page_skips_sort(spark):
    browser = TableBrowser(
        spark.range(50_000).selectExpr("id", "string(id) AS text"), "id", ["text"]
    )
    with work_done(spark) as metrics:
        assert (
            browser.pages(
                [PageRequest.of(order_column="text", page_no=10**6)]
            ).collect()
            == []
        )
    assert (
        metrics["rows_shuffled"] < 10
        and browser.page(PageRequest.of("absent")).collect() == []
    )


@pytest.mark.parametrize(
    ("head_size", "kind"), [(100, InlineEncoder), (2, TableEncoder)]
)
def test_encoder_uses_code_point_order_and_round_trips(
    spark, monkeypatch, head_size, kind
):
    monkeypatch.setattr(profiling, "HEAD_SIZE", head_size)
    words = ["", "Z", "Z", "a", "Ñ", "\uffee", "🍍"]
    train_df = create_local_df(spark, zip(words), "word STRING")
    encoder = fit_encoder(profiling.profile(train_df, ["word"]).texts["word"])
    assert isinstance(encoder, kind)

    input_df = create_local_df(spark, zip([*words, "new"]), "word STRING")
    round_trip_df = encoder.decode(
        encoder.encode(input_df, "word", "number"), "number", "again"
    )
    expected = [(word, sorted(set(words)).index(word), word) for word in words] + [
        ("new", None, UNDEFINED_CLASS)
    ]
    assert_same_rows(round_trip_df.collect(), expected)
