import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import convnet, queries, toxicity
from tabrisk.llm.convnet import ConvNetConfig, HashedTexts, Network
from tabrisk.llm.rule_ensemble import (
    FEATURES,
    RuleEnsemble,
    RuleEnsembleConfig,
    score_quality,
)
from tabrisk.llm.tables import read_table
from tabrisk.llm.toxicity import (
    LabelSplitConfig,
    fit_language_thresholds,
    score_toxicity,
)
from tests.brute_force import auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def test_rule_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x = rng.random((6000, len(FEATURES)))
    true_labels = (x[:, 0] > 0.4) & (x[:, 3] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(len(x)) < 0.03)).astype(int)
    schema = f"doc_id BIGINT, {', '.join(f'{name} DOUBLE' for name in FEATURES)}"
    features_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(x.tolist())], schema
    )
    model = RuleEnsemble.fit(
        features_df,
        labels(spark, enumerate(noisy_labels[:4000].tolist())),
        RuleEnsembleConfig(2000, c=0.1),
    )

    margins = np.array(
        [
            margin
            for _, margin in sorted(
                features_df.select("doc_id", model.margin()).collect()
            )
        ]
    )
    assert ((margins > 0) == true_labels)[4000:].mean() > 0.99
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert (
        len(model.weights) < 20
        and "symbol_share >" in top_rule
        and "digit_share <=" in top_rule
    )


def test_quality_scoring_handles_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [make_text(rng, 30) for _ in range(60) for make_text in (junk, prose)]
    extra_rows = [(None, prose(rng, 30)), (1, texts[1]), (500, junk(rng, 50_000))]
    labels_df = labels(
        spark, [*((i, i % 2) for i in range(100)), (None, 1), (101, None), (0, 0)]
    )
    actual = score_quality(
        with_conflicting_columns(
            documents(spark, [*texts, *EDGE_CASE_TEXTS, *extra_rows])
        ),
        labels_df,
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert (
        len(actual) == 133
        and all(0 < row.score < 1 for row in actual)
        and any(row.rules for row in actual)
    )
    assert [scores[i] >= 0.7 for i in range(100, 120)] == [False, True] * 10
    assert scores[500] < 0.3 < 0.7 < scores[None] and scores[120] == scores[121]


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scoring_handles_insufficient_labels(spark, score):
    assert score(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    docs_df = documents(spark, [None, "some words", "other words"])
    assert [row.score for row in score(docs_df, labels(spark, [])).collect()] == [
        0.5
    ] * 3
    assert all(
        0.5 < row.score <= 1
        for row in score(docs_df, labels(spark, [(0, 1), (1, 1), (2, 1)])).collect()
    )


@pytest.mark.parametrize("peaks", [1, 3, 6])
def test_gradients_match_finite_differences(monkeypatch, peaks):
    monkeypatch.setattr(convnet, "_POSITIONS_AT_ONCE", 4)
    rng = np.random.default_rng(2)
    y = np.array([1, 0, 1, 0])
    network = Network(
        *(
            rng.normal(0, 0.3, shape)
            for shape in [(50, 3), (4, 3, 3), (4, peaks), (4, peaks), 1]
        )
    )
    texts = pa.array(["a few, rather different words in a row", "one", "", "two more"])
    embedding_indices, gradients = network.gradients(
        HashedTexts.of(texts, 50).rows_by_text(), y
    )

    def compute_loss(model: Network) -> float:
        return -np.log(np.abs(model.predict(texts) + y - 1)).mean()

    for name, gradient in gradients._asdict().items():
        param = getattr(network, name)
        delta = rng.normal(0, 1e-6, param.shape)
        loss_diff = compute_loss(
            network._replace(**{name: param + delta})
        ) - compute_loss(network._replace(**{name: param - delta}))
        assert loss_diff / 2 == pytest.approx(
            (gradient * delta[embedding_indices if name == "table" else ...]).sum(),
            rel=1e-5,
        )


def test_batch_predictions_match_individual_predictions():
    rng = np.random.default_rng(5)
    texts = pa.array(["first text", "", "a third and longer one", "last"])
    network = Network(
        *(
            rng.normal(0, 0.3, shape)
            for shape in [(50, 3), (9, 3, 3), (9, 3), (9, 3), 1]
        )
    )
    assert network.predict(texts) == pytest.approx(
        [network.predict(texts[i : i + 1])[0] for i in range(4)]
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(3)
    y = np.arange(5500) % 2
    texts = pa.array(
        [
            f"{prose(rng, 4)} {('blip zorp', 'zorp blip')[label]} {prose(rng, 4)}"
            for label in y
        ]
    )
    # Disable word dropout: dropping either of the two words would remove the only signal for the label.
    network = convnet.train(texts[:5000], y[:5000], ConvNetConfig(word_dropout=0))
    assert ((network.predict(texts[5000:]) >= 0.5) == y[5000:]).mean() > 0.95


def test_k_max_pooling_distinguishes_single_from_repeated_occurrences():
    rng, y = random.Random(6), np.arange(1200) % 2
    # The insult is synthetic. It occurs once in non-toxic texts and three times, far apart, in toxic ones.
    texts = pa.array(
        [
            " zorblax ".join(prose(rng, (40, 20)[label]) for _ in range((2, 4)[label]))
            for label in y
        ]
    )

    def accuracy(peaks: int) -> float:
        network = convnet.train(
            texts[:1000], y[:1000], ConvNetConfig(peaks=peaks, word_dropout=0)
        )
        return ((network.predict(texts[1000:]) >= 0.5) == y[1000:]).mean()

    assert accuracy(peaks=3) > 0.95 > accuracy(peaks=1)


def test_detects_toxicity_at_end_of_long_text(spark):
    rng = random.Random(4)
    texts = [
        f"{prose(rng, 60)} {'Zorblax, you QUUXHEAD! ' * (i % 4 == 0)}{prose(rng, 60)}"
        for i in range(400)
    ]
    long_text = prose(rng, 100_000)
    extra_rows = [
        (500, long_text, None),
        (501, f"{long_text} quuxheads,zorblax", "xx"),
        (None, texts[0]),
        (1, texts[1]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, *extra_rows])
    )
    actual = score_toxicity(
        docs_df, labels(spark, [(i, int(i % 4 == 0)) for i in range(360)])
    ).collect()
    assert len(actual) == 414
    assert {row.doc_id for row in actual if row.flagged} == {
        *range(0, 400, 4),
        501,
        None,
    }


def test_training_sample_respects_row_and_byte_limits(spark):
    texts = [f"{i:>100}" for i in range(200)] + ["too long " * 1000]
    labels_df = labels(spark, [(i, int(i >= 190)) for i in range(201)])
    row_limited_df = toxicity._sample_training_data(
        documents(spark, texts),
        labels_df,
        LabelSplitConfig(20, 8000, calibration_share=0),
    )
    assert sorted(row.label for row in row_limited_df.collect()) == [0] * 20 + [1] * 10
    assert (
        toxicity._sample_training_data(
            documents(spark, texts), labels_df, LabelSplitConfig(max_bytes=1250)
        ).count()
        == 12
    )


def test_calibrates_threshold_per_language(spark):
    scores = {
        "shy": (0.02, 0.234),
        "loud": (0.812, 0.95),
        "plain": (0.1, 0.9),
        None: (0.6, 0.7),
    }
    rows = [
        (language, pair[label], label)
        for language, pair in scores.items()
        for label in (0, 1)
    ] * 5
    labelled_df = create_local_df(
        spark, [*rows, ("rare", 0.1, 1)], "language STRING, score DOUBLE, label INT"
    )
    assert dict(fit_language_thresholds(labelled_df, 5).collect()) == {
        "shy": 0.23,
        "loud": 0.82,
        "plain": 0.5,
        None: 0.61,
    }


_QUERIES = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


@pytest.mark.parametrize("query, label, folds, fold, threshold", _QUERIES)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold, threshold
):
    actual = query(spark, medium_dir).collect()
    assert len(actual) == len(read_table_rows(medium_dir, "documents"))
    for row in actual:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(medium_dir, "labels")
    }
    held_out_rows = [
        (true_labels[row.doc_id], row.score, row.predicted)
        for row in actual
        if row.held_out and row.doc_id in true_labels
    ]
    y, scores, predicted = np.array(held_out_rows).T
    assert (y == predicted).mean() >= 0.93 and auc(y == 1, scores) >= 0.9

    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label}) AS {label}"
    )
    read_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = query(spark, str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in rerun_rows], [row[:4] for row in actual])
