import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tabrisk.llm import queries
from tabrisk.llm.binomial import min_successes_bound, clopper_pearson_upper_bound
from tabrisk.llm.quality_rules import CertificationConfig, QualityRules
from tabrisk.llm.statistics import compute_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labels,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, read_table_rows


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(successes + 1)
    )


@pytest.mark.parametrize("successes, trials", [(0, 1), (0, 90), (3, 200), (40, 41)])
def test_binomial_cdf_at_clopper_pearson_bound_equals_alpha(successes, trials):
    assert binomial_cdf(
        successes, trials, clopper_pearson_upper_bound(successes, trials, 0.01)
    ) == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(trials, trials, 0.01)
        == clopper_pearson_upper_bound(0, 0, 0.01)
        == 1
    )


def test_min_successes_bound_is_tight():
    count = min_successes_bound(64, 0.85, 1e-6)
    assert binomial_cdf(count - 1, 64, 0.85) <= 1e-6 < binomial_cdf(count, 64, 0.85)


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a", "B1", "é#", " ", " ", "\n", "\r"], k=rng.randrange(90))
        )
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e",
        "a b c d e",
        "a " * 6,
        prose(rng, 400_000) + " x y z x y z x y z",
    ]
    rows = (
        documents(spark, texts)
        .select("doc_id", compute_text_counts("text").alias("n"))
        .collect()
    )
    for doc_id, counts in rows:
        tokens, expected = words(texts[doc_id]), expected_base_metrics(texts[doc_id])
        assert (
            counts.n_words,
            counts.word_chars,
            counts.n_symbols,
            counts.n_dup_lines,
            counts.n_repeat_words,
        ) == expected[:5]
        assert (counts.n_distinct_words, counts.n_echo_words) == (
            len(set(tokens)),
            sum(a == b for a, b in pairwise(tokens)),
        )


def test_invalid_utf8_counts_as_replacement_characters(spark):
    (counts,) = (
        spark.sql("SELECT string(X'61FF20C3') AS text")
        .select(compute_text_counts("text"))
        .head()
    )
    assert (counts.n_words, counts.word_chars) == (2, 3)


def _make_stratified_rows(rng: random.Random) -> list[tuple]:
    """Build (text, language, label) rows. Good texts in the "table" language would be junk in any other stratum."""
    rows = [
        (prose(rng, 40), lang, 1)
        for lang in ["en"] * 800 + [None] * 500 + ["rare"] * 20
    ]
    rows += [
        (junk(rng, 40), lang, 0) for lang in ["en"] * 160 + [None] * 100 + ["rare"] * 10
    ]
    return rows + [(" | ".join(words(prose(rng, 40))), "table", 1) for _ in range(500)]


def test_per_stratum_cutoffs_keep_good_documents(spark):
    rows = _make_stratified_rows(random.Random(1))
    docs_df = documents(
        spark, [(i, text, lang) for i, (text, lang, _) in enumerate(rows)]
    )
    rules = QualityRules(
        docs_df, labels(spark, [(i, row[2]) for i, row in enumerate(rows) if i % 2])
    )
    cutoffs = {row.stratum: row for row in rules.cutoffs.collect()}
    assert set(cutoffs) == {"all", "lang = en", "lang = table", "lang is null"}
    english = cutoffs["lang = en"]
    assert english.false_rejection_bound == pytest.approx(
        clopper_pearson_upper_bound(english.n_lost, english.n_good, 0.05 / 5)
    )
    assert all(row.false_rejection_bound <= 0.05 for row in cutoffs.values())
    for verdict in rules.verdicts().collect():
        _, lang, label = rows[verdict.doc_id]
        assert (verdict.false_rejection_bound is None) == (lang == "rare")
        assert verdict.kept == bool(label) or (lang, label) == ("rare", 0)


def test_rule_exceeding_false_rejection_limit_is_not_certified(spark):
    rng = random.Random(2)
    rows = [(prose(rng, 20), 1) for _ in range(400)] + [
        (junk(rng, 20), int(i < 40)) for i in range(3000)
    ]
    docs_df = documents(spark, [text for text, _ in rows])
    labels_df = labels(spark, enumerate(label for _, label in rows))
    assert QualityRules(docs_df, labels_df).kept_documents().count() > 1400
    assert (
        QualityRules(
            docs_df, labels_df, guarantee=CertificationConfig(false_rejection=0.2)
        )
        .kept_documents()
        .count()
        == 400
    )


@pytest.mark.parametrize("borrow", [True, False])
def test_handles_edge_case_rows_and_unlabeled_stratum(spark, borrow):
    rng = random.Random(3)
    good_texts = [prose(rng, 30) for _ in range(300)]
    bad_texts = [junk(rng, 30) for _ in range(60)]
    extra_rows = [
        (None, good_texts[0], "en"),
        (0, good_texts[0], "en"),
        (900, bad_texts[0], "new"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*good_texts, *bad_texts, *EDGE_CASE_TEXTS, *extra_rows])
    )
    labels_df = labels(
        spark,
        [
            *((i, int(i < 300)) for i in range(360)),
            (0, 1),
            (1, 0),
            (2, None),
            (None, 1),
            (3, 7),
        ],
    )
    filtered_df = QualityRules(
        docs_df, labels_df, guarantee=CertificationConfig(borrow=borrow)
    ).kept_documents()
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        [row[:1] for row in filtered_df.collect()],
        zip([*range(300), None, 0, *[900] * (not borrow)]),
    )


@pytest.mark.parametrize(
    "texts, kept",
    [([], []), (["too short", junk(random.Random(4), 30)], [False, True])],
)
def test_only_base_rules_apply_without_labels(spark, texts, kept):
    verdicts_df = QualityRules(documents(spark, texts), labels(spark, [])).verdicts()
    assert [row.kept for row in sorted(verdicts_df.collect())] == kept


def test_quality_verdicts_query(spark, medium_dir):
    actual = queries.quality_verdicts(spark, medium_dir).collect()
    expected = [
        (row["doc_id"], *expected_base_metrics(row["text"]))
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row.kept for row in actual if row.base_failed)
    quality_by_doc = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    confusion = Counter(
        (quality_by_doc.get(row.doc_id), row.kept)
        for row in actual
        if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
