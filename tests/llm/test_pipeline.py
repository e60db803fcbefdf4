import random
from collections import Counter

import pytest

import corpus_pipeline
from tabrisk.frames import create_local_df
from tabrisk.llm.tables import SCHEMAS
from tabrisk.sources.storage import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
    words,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (i, prose(rng, 180, per_line=60), "en", ("books", "web", None)[i % 3])
        for i in range(240)
    ]
    low_quality_rows = list(
        enumerate([junk(rng, 40) for _ in range(40)] + EDGE_CASE_TEXTS, 300)
    )
    shared_line = clean_rows[0][1].split("\n")[1]
    unique_text = prose(rng, 80)
    duplicate_rows = [
        (400, clean_rows[1][1]),
        (401, f"{unique_text}\n{shared_line}"),
        (402, apply_random_edits(rng, clean_rows[2][1], 1)),
        clean_rows[3],
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, *low_quality_rows, *duplicate_rows, (None, prose(rng, 50))],
        )
    )
    label_rows = [
        (row[0], int(row[0] < 300), 0) for row in clean_rows + low_quality_rows
    ]
    create_local_df(spark, label_rows, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_as_parquet(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["quality_rules"] == Counter([*range(240), None, 3, 400, 401, 402])
    assert id_counts["line_dedup"] == Counter([*range(240), None, 3, 401, 402])
    assert id_counts["near_dedup"] == Counter([*range(240), None, 401])
    texts = {row.doc_id: (row.text, row.n_chars) for row in stage_outputs["near_dedup"]}
    assert all(
        texts[doc_id] == (text, len(text))
        for doc_id, text, *_ in [*clean_rows, (401, unique_text)]
    )

    total_words = sum(len(words(text)) for text, _ in texts.values())
    words_by_source = Counter()
    for row in stage_outputs["mixing"]:
        words_by_source[row.source] += len(words(row.text))
    assert words_by_source == pytest.approx(
        {
            "books": total_words * 5 / 8,
            "web": total_words * 2 / 8,
            None: total_words / 8,
        },
        abs=90,
    )
    assert (
        Counter(piece.doc_id for piece in stage_outputs["packing"] if piece.start == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        create_local_df(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_fills_all_but_last_sequence(spark, small_dir):
    lengths = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert len(lengths) > 10 and {length for _, length in sorted(lengths)[:-1]} == {
        2048
    }
