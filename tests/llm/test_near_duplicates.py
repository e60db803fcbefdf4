import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import minhash, near_duplicates, queries, queries_sql, rows
from tabrisk.llm.components import connected_components
from tabrisk.llm.minhash import MinHashConfig, sketch
from tabrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def connected_component_ids(n_nodes: int, edges) -> list[int]:
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def assert_equals_brute_force(spark, texts: list, similarity: MinHashConfig) -> None:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    expected = [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in enumerate(connected_component_ids(len(texts), edges))
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts), similarity)
        .drop("doc")
        .collect(),
        expected,
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 300)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "node BIGINT, other BIGINT")
    ).collect()
    assert_same_rows(
        actual,
        [
            (node, root)
            for node, root in enumerate(connected_component_ids(300, edges))
            if node != root
        ],
    )


def test_signature_collision_rate_estimates_jaccard_similarity():
    rng = random.Random(1)
    pairs = [
        (text, apply_random_edits(rng, text, 4))
        for text in (prose(rng, 150) for _ in range(400))
    ]
    sketches = sketch(
        pa.array([text for pair in pairs for text in pair]), MinHashConfig(3)
    )
    signatures = np.array(sketches.field("signature").to_pylist())
    jaccard = np.array(
        [
            len(a & b) / len(a | b)
            for a, b in ([shingles(text, 3) for text in pair] for pair in pairs)
        ]
    )
    z_scores = ((signatures[::2] == signatures[1::2]).mean(axis=1) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / 64
    )
    assert abs(z_scores.mean()) < 0.2 and z_scores.std() < 1.1


@pytest.mark.parametrize("min_matches", [1, 20, 36, 64])
def test_prefix_and_skip_merge_find_exactly_the_pairs_meeting_min_matches(min_matches):
    rng = np.random.default_rng(0)
    mismatch_mask = rng.random((80, 64)) < rng.random((80, 1)) ** 3
    signatures = mismatch_mask * rng.integers(1, 4, (80, 64)) * 256 + np.arange(64)
    index = minhash._InvertedIndex(signatures, min_matches)
    for document, signature in enumerate(signatures):
        candidates, collisions, long_postings = index.merge_prefix(
            document, below=document
        )
        expected = np.flatnonzero(
            (signatures[:document] == signature).sum(axis=1) >= min_matches
        )
        assert sorted(
            index.skip_merge(candidates, collisions[candidates], long_postings)
        ) == list(expected)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    base = [f"w{i}" for i in range(102)]
    prefixes = [
        base,
        base[:87],
        [f"v{word}" for word in base],
        [f"v{word}" for word in base[:86]],
    ]
    chain = [[f"c{i}" for i in range(start, start + 100)] for start in range(0, 42, 7)]
    assert_equals_brute_force(
        spark, [" ".join(tokens) for tokens in prefixes + chain], MinHashConfig(3, 85)
    )


@pytest.mark.parametrize("scouting_passes", [0, 2])
def test_group_spanning_many_tiles_matches_brute_force(
    spark, monkeypatch, scouting_passes
):
    monkeypatch.setattr(near_duplicates, "SIDE_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "SCOUTING_PASSES", scouting_passes)
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    base = prose(rng, 120)
    texts = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:40]] + [
        prose(rng, 50) for _ in range(30)
    ]
    texts += [texts[0].upper().replace("É", "é").replace("Ñ", "ñ")] * 150
    rng.shuffle(texts)
    assert_equals_brute_force(spark, texts, MinHashConfig())


def test_edge_case_texts_match_brute_force(spark):
    long_text = prose(rng := random.Random(3), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "one one",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 5000),
    ]
    texts.append(f"{long_text[: len(long_text) * 4 // 5]} {prose(rng, 60_000)}")
    assert_equals_brute_force(spark, texts, MinHashConfig(3, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    input_rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c"),
        (9, "A b C"),
        (5, "other"),
        (None, "own"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()], [input_rows[0], *input_rows[4:]]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="cannot serve"):
        MinHashConfig(percent=5)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        queries_sql.NEAR_DUPLICATES_SQL,
        medium_dir,
    )
