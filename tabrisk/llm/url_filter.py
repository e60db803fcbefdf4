"""Allow or block URLs by rule, falling back to a classifier trained on the URLs that match a rule.

One character n-gram model is fitted on the allowed URLs and another on the blocked URLs. The difference between a
URL's two per-character log-likelihoods is converted to a probability by logistic calibration. The calibration is
fitted on a 20% holdout of the rule-matched URLs, scored by models trained on the remaining 80%.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ifnull, lit, regexp_extract, translate

from tabrisk.frames import named
from tabrisk.functions.arithmetic import linear_combination, sigmoid
from tabrisk.functions.literals import literal, map_values
from tabrisk.llm.markov import count_ngrams, with_log_ratio
from tabrisk.operators.newton import Penalty, fit_in_memory
from tabrisk.sources.storage import checkpoint_to_storage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bit flags that split the rule-matched URLs into four subsets.
_REJECTED, _HELD_OUT = 1, 2
_CALIBRATION_PENALTY = Penalty(100.0, "l2")


class UrlRule(NamedTuple):
    """Matches URLs on the lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = ifnull("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    when_clauses = (
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN {literal(rule.name)}"
        for rule in reversed(sorted_rules)
    )
    with_rule_df = parsed_df.withColumn(
        "rule", expr(f"CASE {' '.join(when_clauses)} END" if rules else "string(NULL)")
    )
    return with_rule_df.withColumn(
        "verdict",
        map_values(
            "rule", {rule.name: rule.verdict for rule in sorted_rules}, "string(NULL)"
        ),
    )


def _fit_calibration(holdout_df: DataFrame) -> tuple[Sequence[float], float]:
    """Fit the slope and intercept of the block log-odds on ``log_ratio``, or use 1 and 0 if a class is missing."""
    # Mean log-likelihoods are at most a few tens in magnitude, which bounds the number of bins collected.
    grouped_by_bin = holdout_df.select(
        F.round("log_ratio", 3).alias("ratio"), "verdict"
    ).groupBy("ratio")
    bin_counts = grouped_by_bin.agg(
        *named(
            blocked=f"count_if(verdict = '{BLOCK}')",
            allowed=f"count_if(verdict = '{ALLOW}')",
        )
    )
    ratios, n_blocked, n_allowed = (
        np.array(sorted(bin_counts.collect()), float).reshape(-1, 3).T
    )
    if not (n_blocked.any() and n_allowed.any()):
        return [1.0], 0.0
    return fit_in_memory(ratios[:, None], n_blocked, n_allowed, _CALIBRATION_PENALTY)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_threshold: float = 0.5,
    order: int = 6,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_block`` per (``page_id``, ``url``) row.

    The longest matching rule applies, with ties broken by the longer host and then in favour of blocking. A URL that
    matches no rule is blocked if ``p_block`` is at least ``block_threshold``. The models are trained on all distinct
    rule-matched URLs and keep every n-gram of up to ``order`` characters.

    The host is parsed after the first ``://``, with ASCII letters lowercased. A URL that is null or lacks ``://`` has
    an empty host and path and is classified by the models. Training requires at least one URL allowed and one blocked
    by the rules; otherwise both scores are null and unmatched URLs are allowed.
    """
    with_rule_df = _with_matching_rule(pages, rules)
    part_expr = f"if(verdict = '{BLOCK}', {_REJECTED}, 0) + if(pmod(xxhash64(url), 5) = 0, {_HELD_OUT}, 0) AS part"
    labelled_df = checkpoint_to_storage(
        with_rule_df.filter("rule IS NOT NULL")
        .select("url", "verdict")
        .distinct()
        .selectExpr("*", part_expr)
    )

    scored_df = with_rule_df.withColumn("log_ratio", lit(None).cast("double"))
    calibration = ([1.0], 0.0)
    if labelled_df.select("verdict").distinct().count() == 2:
        ngram_counts = checkpoint_to_storage(
            count_ngrams(labelled_df.withColumnRenamed("url", "string"), order)
        )
        ngram_counts = ngram_counts.selectExpr("*", f"part & {_REJECTED} AS model")
        is_holdout = col("part") >= _HELD_OUT
        holdout_df = with_log_ratio(
            labelled_df.filter(is_holdout),
            "url",
            ngram_counts.filter(~is_holdout),
            order,
        )
        scored_df = with_log_ratio(with_rule_df, "url", ngram_counts, order)
        calibration = _fit_calibration(holdout_df)

    verdict_expr = f"coalesce(verdict, if(p_block >= {literal(block_threshold)}, '{BLOCK}', '{ALLOW}')) AS verdict"
    calibrated_df = scored_df.withColumn(
        "margin", linear_combination(["log_ratio"], *calibration)
    ).withColumn("p_block", sigmoid("margin"))
    return calibrated_df.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "log_ratio", "p_block"
    )
