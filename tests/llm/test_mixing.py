from collections import Counter, defaultdict

import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import queries
from tabrisk.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import assert_same_rows, settings, read_table_rows

_SIZED_DOCS_SCHEMA = "doc BIGINT, source STRING, size BIGINT, quality DOUBLE"


def expected_targets(sizes: dict) -> dict:
    """Return each source's target size, assigning weights 5, 2, 1 round-robin and iteratively capping at three epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return capped | shares
        capped[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_meets_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert max(copies) <= min(3, min(copies) + 1) and all(
            row.taken == row.copies * row.size for row in source_rows
        )


def test_plan_redistributes_excess_from_capped_sources_and_is_deterministic(spark):
    counts = {"B": 3, "a": 900, "b": 38, "z": 160, "é": 400, "😀": 1, None: 300}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [(doc, source, doc % 17, 1.0) for doc, source in enumerate(sources)] + [
        (-1, "empty", None, None)
    ]
    actual = plan_mix(
        create_local_df(spark, rows, _SIZED_DOCS_SCHEMA), (5, 2, 1)
    ).collect()
    assert len(actual) == len(rows)
    assert_meets_targets(actual)
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(
            plan_mix(
                create_local_df(spark, rows[::-1], _SIZED_DOCS_SCHEMA), (5, 2, 1)
            ).collect(),
            actual,
        )


def test_samples_documents_in_proportion_to_quality(spark):
    sized_df = spark.range(30_000).selectExpr(
        "id AS doc", "'web' AS source", "1 AS size", "(id % 3) / 4 AS quality"
    )
    samples = [
        {
            row.doc
            for row in plan_mix(sized_df, [1], 900, seed=seed)
            .filter("copies > 0")
            .collect()
        }
        for seed in (0, 1)
    ]
    by_quality = Counter(doc % 3 for doc in samples[0])
    assert len(samples[0]) == 900 and len(samples[0] & samples[1]) < 100
    assert (
        by_quality[2] / by_quality[1] == pytest.approx(2, rel=0.2)
        and 0 < by_quality[0] < 30
    )


def test_mix_upsamples_rows_and_preserves_columns(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b", "en", None),
        (20, "a b", "en", None),
        (None, "c"),
        (21, "d", "en", "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    mixed_df = mix_documents(docs_df, {"web": 1, None: 2}, budget=10**6)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in mixed_df.collect()],
        [row[:2] for row in input_rows[:-1] if words(row[1])] * 3,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_empty_texts_produce_no_rows(spark, texts):
    assert mix_documents(documents(spark, texts), (5, 2, 1)).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_local_df(spark, [], _SIZED_DOCS_SCHEMA), [1, -1])


def test_query_meets_source_targets(spark, medium_dir):
    actual = queries.source_mix(spark, medium_dir).collect()
    expected = [
        (row["doc_id"], len(words(row["text"])))
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert_meets_targets(actual)
