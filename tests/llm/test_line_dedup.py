import os
import random

import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import queries, rows, suffix_array
from tabrisk.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import assert_same_rows, settings, read_table_rows


def remove_duplicate_line_runs(
    texts: list[str | None], min_lines: int = 3, min_chars: int = 100
) -> list[str | None]:
    """Remove, by brute force, each run of lines that occurred earlier and reaches ``min_lines`` or ``min_chars``."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank, deleted = [
            line_no for line_no, line in enumerate(lines) if words(line)
        ], set()
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no] for line_no in non_blank[start:stop])
                if hash(run) in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(range(non_blank[start], non_blank[stop - 1] + 1))
                seen.add(hash(run))
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in deleted
            )
        )
    return results


def test_suffix_array_and_longest_matches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_SUFFIXES", 16)
    monkeypatch.setattr(suffix_array, "FAN_IN", 8)
    rng = random.Random(1)
    sequences = ["".join(rng.choices("aab", k=rng.randint(1, 17))) for _ in range(40)]
    sequences += [
        "a" * 32,
        "a" * 32,
        "ab" * 15 + "c",
        "ab" * 15 + "d",
        "z",
        *sequences[:5],
    ]
    symbols, suffixes = [], []
    for sequence in sequences:
        offset = len(symbols)
        symbols += [
            (offset + i, offset, offset + len(sequence), symbol)
            for i, symbol in enumerate(sequence)
        ]
        suffixes += [sequence[i:] for i in range(len(sequence))]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        symbols_df = create_local_df(
            spark, symbols, "position BIGINT, first BIGINT, stop BIGINT, symbol STRING"
        )
        array = suffix_array.build_suffix_array(symbols_df)
        actual = array.rows.collect()
        matches = suffix_array.find_longest_previous_matches(array).collect()

    def lcp_length(a: int, b: int) -> int:
        return len(os.path.commonprefix([suffixes[a], suffixes[b]]))

    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert_same_rows(
        actual,
        [
            (p, rank, lcp_length(p, order[rank - 1]) if rank else 0)
            for rank, p in enumerate(order)
        ],
    )
    expected_lengths = {
        p: max(lcp_length(p, earlier) for earlier in range(p))
        for p in range(1, len(suffixes))
    }
    assert {match.position: match.length for match in matches} == {
        p: n for p, n in expected_lengths.items() if n
    }
    assert all(
        source < position and lcp_length(position, source) == length
        for position, length, source in matches
    )


def test_repeated_runs_are_maximal_and_reference_their_source(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "intro\nb\nc\n\nd\ne\noutro",
        "a\nb\nnew",
        "y" * 100,
        "own\n" + "y" * 100,
    ]
    runs_df = find_repeated_runs(documents(spark, texts))
    actual = runs_df.select(
        "doc.doc_id",
        "first_line",
        "last_line",
        "n_lines",
        "source_doc_id",
        "source_line",
    ).collect()
    assert_same_rows(actual, [(1, 1, 5, 4, 0, 1), (4, 1, 1, 1, 3, 0)])


def test_frequent_and_overlapping_runs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    lines = ["hot"] * 4 + ["b", "c", "a longer line", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, f"once {i}.{j}"]) for j in range(rng.randint(1, 14))
        )
        for i in range(150)
    ]
    deduplicated_df = remove_repeated_runs(
        documents(spark, texts), min_lines=5, min_chars=20
    )
    assert [
        row.text for row in deduplicated_df.orderBy("doc_id").collect()
    ] == remove_duplicate_line_runs(texts, 5, 20)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    block = "p\nq\nr"
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, block),
        (20, block),
        (20, "other"),
        (None, block),
        (21, f"{block}\nrest"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    deduplicated_df = remove_repeated_runs(docs_df, drop_emptied=True)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and {
        row.runs for row in actual
    } == {"my runs"}
    assert_same_rows([row[:2] for row in actual], [*input_rows[:-2], (21, "rest")])


@pytest.mark.parametrize("texts", [[], ["nothing\nrepeats"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert [
        row.text for row in remove_repeated_runs(documents(spark, texts)).collect()
    ] == texts


def test_query_matches_brute_force(spark, small_dir):
    input_rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    actual = sorted(queries.deduplicated_lines(spark, small_dir).collect())
    assert [row.text for row in actual] == remove_duplicate_line_runs(
        [text for _, text in input_rows]
    )
    assert [row.removed_chars for row in actual] == [
        len(text) - len(row.text) for (_, text), row in zip(input_rows, actual)
    ]
    assert any(row.runs for row in actual)
