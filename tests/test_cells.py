"""Tests for cell parsing, normalisation and SQL literals."""

import random
from datetime import datetime

from pyspark.sql.functions import struct

from tabrisk.frames import create_local_df
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, map_values, is_in, index_in_list
from tabrisk.sellers import MONTHS
from tests import brute_force
from tests.odd_tables import INJECTION_STRING


def _evaluate(spark, texts, column):
    return [
        value
        for (value,) in create_local_df(spark, zip(texts), "cell STRING")
        .select(column)
        .collect()
    ]


def test_sql_literals_round_trip(spark):
    values = [
        INJECTION_STRING,
        "",
        "'",
        "\\",
        "a\nb\0",
        "🍍",
        "${spark.master}",
        "--",
        "/* x",
        None,
        True,
        -(2**63),
        2**63 - 1,
        0.1,
    ]
    values += [
        -5e-324,
        1.7e308,
        float("-inf"),
        datetime(2025, 3, 30, 2, 30, 0, 7),
        ["a", "b'"],
        {"k": 1.5},
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).head()) == values


def test_lookup_helpers_accept_empty_collections(spark):
    column = struct(
        is_in("cell", []),
        index_in_list("cell", []),
        map_values("cell", {}, otherwise="cell"),
    )
    assert _evaluate(spark, ["a"], column) == [(False, None, "a")]


def test_text_normalisation_matches_python_strip_and_upper(spark):
    rng = random.Random(3)
    alphabet = cells.WHITESPACE_CHARS + "aZñßǆºİ\u200b\ufeff\u0301🍍\0\x1b!~\x7f"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    assert _evaluate(spark, texts, cells.standard("cell")) == [
        text.strip().upper() for text in texts
    ]


def test_numbers_are_parsed_strictly(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("0123456789+-.eEd, \n ٤", k=rng.randrange(7)))
        for _ in range(5000)
    ]
    texts += [
        None,
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "1_0",
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "7",
        "9" * 400,
    ]
    assert _evaluate(spark, texts, cells.number("cell")) == list(
        map(brute_force.number, texts)
    )
    assert _evaluate(spark, texts, cells.parse_integer("cell")) == list(
        map(brute_force.whole_number, texts)
    )


def test_missing_value_markers_require_exact_match(spark):
    assert _evaluate(
        spark, [None, "NA", " NA", "na", "\t"], cells.normalise_or_default("cell", "?")
    ) == ["?", "?", "NA", "NA", ""]


def test_parses_yes_no_flags(spark):
    cases = {
        "SI": 1,
        " sí\t": 1,
        "True": 1,
        "1": 1,
        "no": 0,
        "Falso ": 0,
        "1.0": None,
        "SI\u0301": None,
        None: None,
    }
    assert _evaluate(spark, cases, cells.parse_yes_no("cell")) == list(cases.values())
    assert _evaluate(spark, cases, cells.yes("cell")) == [
        flag or 0 for flag in cases.values()
    ]


def test_month_ordinal_requires_upper_case_name(spark):
    assert _evaluate(
        spark,
        ["ENERO", " DICIEMBRE ", "Marzo", "", None],
        cells.ordinal("cell", MONTHS),
    ) == [1, 12, 0, 0, 0]
