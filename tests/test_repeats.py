"""Test row deduplication: shuffle volume and edge cases."""

import pytest

from tabrisk.frames import create_local_df
from tabrisk.operators import lookup
from tabrisk.operators.cleaning import deduplicate_rows
from tests.support import assert_same_rows, work_done

_SCHEMA = "id BIGINT, town BIGINT, a STRING, b STRING"


@pytest.fixture(params=["few repeats", "many repeats"])
def any_plan(request, monkeypatch):
    """Run each test with both deduplication plans.

    With many duplicates, their hashes exceed the broadcast threshold and their keys saturate the bitmap filter.
    """
    if request.param == "many repeats":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookup, "_FILTER_WORDS", 1)


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(5000).selectExpr(
        "id", "1 AS town", "sha2(string(id % 4950), 512) AS a"
    )
    with work_done(spark) as metrics:
        deduplicated_rows = deduplicate_rows(df, "id", ["town"], ["a"]).collect()
    assert sorted((row.id, row.copies) for row in deduplicated_rows) == [
        (i, 2 if i < 50 else 1) for i in range(4950)
    ]
    assert metrics["bytes_shuffled"] < sum(len(row.a) for row in deduplicated_rows) / 4


def test_handles_skewed_duplicate_group(spark, any_plan):
    df = spark.range(3000).selectExpr(
        "id", "1 AS town", "if(id % 3 = 1, 'same', string(id)) AS a"
    )
    deduplicated_df = deduplicate_rows(df, "id", ["town"], ["a"]).select("id", "copies")
    assert_same_rows(
        deduplicated_df.collect(),
        [(1, 1000), *((i, 1) for i in range(3000) if i % 3 != 1)],
    )


def test_handles_null_keys_duplicate_keys_and_missing_values(spark, any_plan):
    inputs_by_expected_row = {
        (1, 1, " a", "N/A", 3): [
            (3, 1, "A", None),
            (1, 1, " a", "N/A"),
            (2, 1, "a\t", " "),
        ],
        (2, 1, "shares its key with a dropped row", None, 1): [
            (2, 1, "shares its key with a dropped row", None)
        ],
        (4, 2, "A", None, 1): [(4, 2, "A", None)],
        (5, 1, None, "A", 1): [(5, 1, None, "A")],
        (6, None, None, None, 2): [(6, None, None, None), (7, None, "", "nan")],
        (8, 1, "twice", "", 2): [(8, 1, "twice", "")] * 2,
        (9, 1, "one key", "", 2): [(None, 1, "ONE KEY", ""), (9, 1, "one key", "")],
        (None, None, None, None, 1): [(None, 1, "no key", "")],
    }
    df = create_local_df(
        spark,
        [row for group in inputs_by_expected_row.values() for row in group],
        _SCHEMA,
    )
    assert_same_rows(
        deduplicate_rows(df, "id", ["town"], ["a", "b"]).collect(),
        inputs_by_expected_row,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(None, 1, "a", "b")], [(None, None, None, None, 1)])],
)
def test_handles_empty_input_and_all_null_keys(spark, rows, expected):
    assert (
        deduplicate_rows(
            create_local_df(spark, rows, _SCHEMA), "id", ["town"], ["a", "b"]
        ).collect()
        == expected
    )
