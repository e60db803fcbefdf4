"""Quality filters with cutoffs calibrated to bound the false rejection rate.

A rule rejects a document when one of its text ratios exceeds a cutoff. Cutoffs are selected with "Learn then
Test" (Angelopoulos et al., 2021). One third of the labelled texts is used to generate candidate sets of cutoffs,
ordered from lenient to strict. The other two thirds are used to test them in that order with an exact binomial
bound, stopping at the first failure. Fixed-sequence testing needs no multiple-testing correction within a stratum;
a Bonferroni correction is applied across strata.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabrisk.frames import named
from tabrisk.functions.literals import literal
from tabrisk.llm.binomial import clopper_pearson_upper_bound
from tabrisk.llm.rows import build_lookup, get_valid_labels
from tabrisk.llm.statistics import COUNT_FIELDS, RATIO_EXPRESSIONS, compute_text_counts
from tabrisk.sources.storage import checkpoint_to_storage

# Applied regardless of the labels: reject texts with too few words or over 20% of their words in repeated n-grams.
BASE_RULES_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
POOLED_STRATUM = "all"

# Ratios and cutoffs are integer percentages, so a cutoff of 100 rejects nothing.
_DISABLED_CUTOFF = 100
# Candidate settings in testing order: the cost of a false rejection relative to a true rejection, and the relative
# position of the cutoff in the gap between good and bad documents.
_CANDIDATE_GRID = tuple(product((64, 16, 8, 4, 2), (1 / 2, 1 / 4)))
_EXCEEDS_CUTOFF_SQL = (
    "zip_with(percentages, cutoffs, (share, cutoff) -> share > cutoff)"
)


@dataclass(frozen=True)
class CertificationConfig:
    """Settings for the false rejection guarantee.

    With probability ``confidence``, no certified stratum has a false rejection rate above ``false_rejection``.

    A stratum with too few labels to certify falls back to the pooled cutoffs, certified on all strata together,
    and has no bound of its own. If ``borrow`` is false, only the base rules apply to it.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    borrow: bool = True


def _measured(
    documents: DataFrame, stratum: str, *passthrough_cols: str | Column
) -> DataFrame:
    stratum_name = coalesce(
        concat(lit(f"{stratum} = "), col(stratum).cast("string")),
        lit(f"{stratum} is null"),
    )
    counts_df = documents.select(
        *passthrough_cols,
        stratum_name.alias("stratum"),
        xxhash64("text").alias("text_hash"),
        compute_text_counts("text").alias("counts"),
    )
    percentages_sql = f"array({', '.join(f'int(ceil(100 * {ratio}))' for ratio in RATIO_EXPRESSIONS.values())})"
    return counts_df.select("*", "counts.*").select(
        "*", *named(base_failed=f"({BASE_RULES_SQL})", percentages=percentages_sql)
    )


def _generate_candidate_cutoffs(histogram: pd.DataFrame) -> pd.DataFrame:
    """Generate a stratum's candidate cutoffs from its counts of good and bad texts by rule and percentage."""
    good_counts, bad_counts = np.zeros(
        (2, len(RATIO_EXPRESSIONS), _DISABLED_CUTOFF + 1), np.int64
    )
    good_counts[histogram["rule"], histogram["percentage"]] = histogram["good"]
    bad_counts[histogram["rule"], histogram["percentage"]] = histogram["bad"]
    good_rejected, bad_rejected = (
        counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        for counts in (good_counts, bad_counts)
    )

    def select_cutoff(gain: np.ndarray, gap_fraction: float) -> int:
        best_cutoffs = np.flatnonzero(gain == gain.max())
        return (
            int(best_cutoffs[int(gap_fraction * len(best_cutoffs))])
            if gain.max() > 0
            else _DISABLED_CUTOFF
        )

    # Add one false rejection per rule, so rules that reject few bad texts are enabled only in later candidates.
    candidates = [
        [
            select_cutoff(gain, gap_fraction)
            for gain in bad_rejected - cost * (good_rejected + 1)
        ]
        for cost, gap_fraction in _CANDIDATE_GRID
    ]
    return pd.DataFrame(
        [(histogram["stratum"][0], candidates, (good_counts + bad_counts)[0].sum())]
    )


def _select_certified_cutoffs(
    trials: pd.DataFrame, max_rate: float, alpha: float
) -> pd.DataFrame:
    """Return the stratum's certified candidate with the fewest errors, or no rows if it has too few labels."""
    stratum = trials["stratum"][0]
    n_good = int(trials["n_good"][0])
    if clopper_pearson_upper_bound(0, n_good, alpha) > max_rate:
        return pd.DataFrame()
    best_row = (stratum, [_DISABLED_CUTOFF] * len(RATIO_EXPRESSIONS), n_good, 0, 0.0)
    min_errors = np.inf
    for trial in trials.sort_values("step").itertuples():
        bound = clopper_pearson_upper_bound(trial.n_lost, n_good, alpha)
        if bound > max_rate:
            break
        if (n_errors := trial.n_lost + trial.n_missed) < min_errors:
            best_row = (stratum, trial.cutoffs, n_good, trial.n_lost, bound)
            min_errors = n_errors
    return pd.DataFrame([best_row])


def _fit_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, guarantee: CertificationConfig
) -> DataFrame:
    labelled_df = metrics_df.where("NOT base_failed").join(
        get_valid_labels(labels), "doc_id"
    )
    strata = explode(array("stratum", lit(POOLED_STRATUM))).alias("stratum")
    # Deduplicate texts because duplicates are not independent trials.
    examples_df = checkpoint_to_storage(
        labelled_df.select(strata, "text_hash", "label", "percentages").distinct()
    )
    is_train = pmod("text_hash", 3) == 0

    by_rule_df = examples_df.where(is_train).selectExpr(
        "stratum", "label", "posexplode(percentages) AS (rule, percentage)"
    )
    histogram = by_rule_df.groupBy("stratum", "rule", "percentage").agg(
        *named(good="sum(label)", bad="sum(1 - label)")
    )
    schema = "stratum STRING, candidates ARRAY<ARRAY<INT>>, n BIGINT"
    candidate_lookup = build_lookup(
        histogram.groupBy("stratum").applyInPandas(_generate_candidate_cutoffs, schema),
        "stratum",
    )

    calibration_df = candidate_lookup.attach(
        examples_df.where(~is_train), "inner"
    ).selectExpr("*", "posexplode(candidates) AS (step, cutoffs)")
    is_rejected_sql = f"array_max({_EXCEEDS_CUTOFF_SQL})"
    trials_df = calibration_df.groupBy("stratum", "step", "cutoffs").agg(
        *named(
            n_good="sum(label)",
            n_lost=f"count_if(label = 1 AND {is_rejected_sql})",
            n_missed=f"count_if(label = 0 AND NOT {is_rejected_sql})",
        )
    )
    max_rate = guarantee.false_rejection
    alpha = (1 - guarantee.confidence) / max(candidate_lookup.size, 1)

    def certify_stratum(trials: pd.DataFrame) -> pd.DataFrame:
        return _select_certified_cutoffs(trials, max_rate, alpha)

    schema = "stratum STRING, cutoffs ARRAY<INT>, n_good BIGINT, n_lost BIGINT, false_rejection_bound DOUBLE"
    return checkpoint_to_storage(
        trials_df.groupBy("stratum").applyInPandas(certify_stratum, schema)
    )


class QualityRules:
    """Quality filter fitted to documents (``doc_id``, ``text``, stratum column) and labels (``doc_id``, ``label``).

    Label 1 marks a good document. ``cutoffs`` has one row per certified stratum: the percentage cutoffs in
    ``RATIO_EXPRESSIONS`` order, the numbers of good texts held out and falsely rejected, and the upper bound on the
    false rejection rate among good texts that pass the base rules.

    A null or empty text has no words and fails the base rules. Null stratum values form their own stratum. Each row
    is evaluated on its own text and stratum, regardless of its id. Without valid labels, only the base rules apply.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        guarantee: CertificationConfig = CertificationConfig(),
    ):
        self._documents = documents
        self._stratum = stratum
        self._measured = checkpoint_to_storage(
            _measured(documents, stratum, "doc_id").drop("counts")
        )
        self.cutoffs = _fit_cutoffs(self._measured, labels, guarantee)
        pooled_rows = (
            self.cutoffs.where(col("stratum") == POOLED_STRATUM).collect()
            if guarantee.borrow
            else []
        )
        self._fallback = (
            pooled_rows[0].cutoffs
            if pooled_rows
            else [_DISABLED_CUTOFF] * len(RATIO_EXPRESSIONS)
        )
        stratum_sizes_df = self._measured.groupBy("stratum").agg(*named(n="count(*)"))
        self._by_stratum = build_lookup(
            stratum_sizes_df.join(self.cutoffs, "stratum", "left"), "stratum"
        )

    def _judged(self, metrics_df: DataFrame) -> DataFrame:
        cutoffs = expr(f"ifnull(cutoffs, {literal(self._fallback)})")
        failed_rules = expr(
            f"filter({literal(list(RATIO_EXPRESSIONS))}, (name, rule) -> {_EXCEEDS_CUTOFF_SQL}[rule])"
        )
        evaluated_df = (
            self._by_stratum.attach(metrics_df)
            .withColumn("cutoffs", cutoffs)
            .withColumn("broken_rules", failed_rules)
        )
        return evaluated_df.withColumn(
            "kept", expr("NOT base_failed AND size(broken_rules) = 0")
        )

    def verdicts(self) -> DataFrame:
        """Return each row's text counts, ``base_failed``, ``kept``, failed calibrated rules and stratum bound."""
        columns = (
            "doc_id",
            *COUNT_FIELDS,
            "base_failed",
            "kept",
            "broken_rules",
            "false_rejection_bound",
        )
        return self._judged(self._measured).select(*columns)

    def kept_documents(self) -> DataFrame:
        """Return the passing rows with all their columns. Metrics are recomputed to avoid shuffling the texts."""
        metrics_df = _measured(self._documents, self._stratum, struct("*").alias("row"))
        return self._judged(metrics_df).where("kept").select("row.*")
