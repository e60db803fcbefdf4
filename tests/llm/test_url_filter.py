"""Tests for the URL filter. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.frames import create_local_df
from tabrisk.llm import markov, queries, rows
from tabrisk.llm.markov import (
    MarkovModel,
    count_ngrams,
    compute_ngram_probabilities,
    with_log_ratio,
)
from tabrisk.llm.queries import URL_RULES
from tabrisk.llm.tables import SCHEMAS
from tabrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows


def _run_url_filter(spark, urls: list, rules=URL_RULES) -> list:
    pages_df = with_conflicting_columns(
        create_local_df(spark, enumerate(urls), SCHEMAS["pages"])
    )
    return sorted(classify_urls(pages_df, rules).collect())


def _counts(spark, strings: list[str], order: int):
    df = create_local_df(
        spark,
        [(string, i % 2) for i, string in enumerate(strings)],
        "string STRING, part INT",
    )
    return count_ngrams(df, order)


def test_markov_model_matches_reference_witten_bell(spark):
    def extract_trigrams(string: str):
        symbols = ["start", "start", *string.encode(), "end"]
        return [(tuple(symbols[i - 2 : i]), symbols[i]) for i in range(2, len(symbols))]

    train_strings = ["abracadabra", "", "añejo", "abba", "abba"]
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        trigram for string in train_strings for trigram in extract_trigrams(string)
    ):
        for start in range(3):
            counts_by_context[context[start:]][symbol] += 1

    def compute_probability(context: tuple, symbol) -> float:
        backoff_prob = compute_probability(context[1:], symbol) if context else 1 / 257
        counts = counts_by_context[context]
        return (
            (counts[symbol] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    test_strings = ["abra", "", "zñz\x00", "abba"]
    expected = [
        np.mean(
            [
                math.log(compute_probability(*trigram))
                for trigram in extract_trigrams(string)
            ]
        )
        for string in test_strings
    ]
    model = MarkovModel.of(
        compute_ngram_probabilities(
            _counts(spark, train_strings, 3).selectExpr("*", "0 AS model")
        ).toArrow(),
        3,
    )
    assert model.mean_log_likelihoods(pa.array(test_strings)) == pytest.approx(expected)


def test_scores_match_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    rng = random.Random(0)
    counts_df = _counts(
        spark, ["common"] * 9 + [str(rng.random()) for _ in range(100)], order=6
    )
    counts_df = counts_df.withColumnRenamed("part", "model")
    test_strings = [
        "",
        "añejo\x00",
        "0.1" * 5000,
        *["common"] * 400,
        *(str(rng.random()) for _ in range(200)),
    ]
    urls_df = create_local_df(
        spark, enumerate(test_strings), "id INT, url STRING"
    ).repartition(3)
    broadcast_scores = with_log_ratio(urls_df, "url", counts_df, 6).collect()

    monkeypatch.setattr(markov, "BROADCAST_GRAMS", 150)
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(markov, "MarkovModel")
    assert (
        len(broadcast_scores) == len(test_strings)
        and len({row.log_ratio for row in broadcast_scores}) > 200
    )
    assert_same_rows(
        with_log_ratio(urls_df, "url", counts_df, 6).collect(),
        broadcast_scores,
        tolerance=1e-10,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "x://net/es/a\nb://c.com/": ("net", "/es/a\nb://c.com/", "net/es/", BLOCK),
        "http://É.net/fr/"
        + "x" * 10**6: ("É.net", "/fr/" + "x" * 10**6, "net/fr/", BLOCK),
        "http://a.com?next=/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "http://a.net/es": ("a.net", "/es", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    for row, expected in zip(
        _run_url_filter(spark, [*cases] * 2), [*cases.values()] * 2, strict=True
    ):
        assert (
            row[1 : 1 + len(expected)] == expected
            and row.verdict in (ALLOW, BLOCK)
            and 0 <= row.p_block <= 1
        )


def test_unmatched_urls_get_verdict_of_similar_rule_matched_urls(spark):
    rng = random.Random(1)
    topics = {
        BLOCK: "casino poker jackpot bonus spins".split(),
        ALLOW: "library science garden history music".split(),
    }

    def make_url(verdict: str, tld: str) -> str:
        host, *path = rng.choices(topics[verdict], k=rng.randint(2, 8))
        return f"https://{host}{rng.randrange(99)}.{tld}/{'/'.join(path)}"

    expected = [ALLOW, BLOCK] * 100
    matched_urls = [make_url(verdict, verdict) for verdict in expected * 3]
    rules = [UrlRule(verdict, verdict, "/") for verdict in topics]
    actual = _run_url_filter(
        spark, [make_url(verdict, "org") for verdict in expected] + matched_urls, rules
    )[: len(expected)]
    assert [row.verdict for row in actual] == expected and not any(
        row.rule for row in actual
    )
    assert np.mean([abs(row.p_block - (row.verdict == BLOCK)) for row in actual]) < 0.05


@pytest.mark.parametrize(
    "urls, rules",
    [([], URL_RULES), (["x://a.org/"], []), (["x://a.org/", "x://net/es/"], URL_RULES)],
)
def test_unmatched_urls_are_allowed_when_training_data_lacks_a_class(
    spark, urls, rules
):
    actual = _run_url_filter(spark, urls, rules)
    assert [(row.verdict, row.p_block) for row in actual] == [
        (ALLOW, None),
        (BLOCK, None),
    ][: len(urls)]


def test_url_verdicts_query(spark, medium_dir):
    urls = {row["page_id"]: row["url"] for row in read_table_rows(medium_dir, "pages")}
    actual = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(urls)
    for row in actual:
        assert (
            urls[row.page_id].split("://")[1].replace("#", "?").split("?")[0]
            == row.host + row.path
        )
        matching_rules = [
            r
            for r in URL_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert row[3:5] == (
            (rule.name, rule.verdict)
            if rule
            else (None, BLOCK if row.p_block >= 0.5 else ALLOW)
        )
