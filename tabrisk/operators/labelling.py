"""Cleaning, scoring, labelling and encoding of raw answers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.errors import MissingFeatureError
from tabrisk.frames import count_rows
from tabrisk.functions.literals import literal, quoted
from tabrisk.operators import cleaning
from tabrisk.operators.encoding import Encoder, FeatureEncoding, Scaler
from tabrisk.operators.profiling import Histogram, Profile, profile
from tabrisk.rules import HIGH, LEVEL_COLUMN, LOW, FeatureSet, Rules
from tabrisk.sources.storage import checkpoint_to_storage


def derive_flags(rules: Rules) -> dict[str, Column]:
    """Return the flag columns derived from cleaned answers. They overwrite any values supplied in the input."""
    conditions = {}
    if rules.threshold:
        conditions[rules.threshold.name] = (
            f"{quoted(rules.threshold.column)} > {literal(rules.threshold.above)}"
        )
    if rules.indicator:
        conditions[rules.indicator.name] = (
            f"{quoted(rules.indicator.column)} = {literal(rules.indicator.value)}"
        )
    return {
        name: expr(f"if({condition}, 1, 0)") for name, condition in conditions.items()
    }


def with_score(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the derived flags and ``score``, the sum of the flags in ``rules.score_parts``."""
    score_sql = " + ".join(("0", *map(quoted, rules.score_parts)))
    return df.withColumns(derive_flags(rules)).withColumn("score", expr(score_sql))


def with_possible_scores(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Score rows before imputation: ``score`` assumes a null adds no point, ``raised_score`` assumes it adds one."""
    threshold_affects_score = (
        rules.threshold and rules.threshold.name in rules.score_parts
    )
    null_indicator = (
        f"int({quoted(rules.threshold.column)} IS NULL)"
        if threshold_affects_score
        else "0"
    )
    return with_score(parsed, rules).withColumn(
        "raised_score", expr(f"score + {null_indicator}")
    )


def resolve_score_sql(rules: Rules, fill_value: float | None) -> str:
    """Return the score column that applies once the threshold column is imputed with ``fill_value``."""
    return (
        "raised_score"
        if fill_value is not None and fill_value > rules.threshold.above
        else "score"
    )


def level(
    score_col: str, cutoffs: Sequence[float | None], names: Sequence[str] = (LOW, HIGH)
) -> Column:
    """Bucket the score into the first of ``names`` whose cutoff it does not exceed. The last name has no cutoff."""
    when_clauses = " ".join(
        f"WHEN {score_col} <= {literal(cutoff)} THEN {literal(name)}"
        for cutoff, name in zip(cutoffs, names)
    )
    return expr(f"CASE {when_clauses} ELSE {literal(names[-1])} END")


@dataclass(frozen=True)
class FittedPreprocessor:
    """Cleaning rules fitted to a whole table.

    A single scan computes every statistic. That includes the median score, which depends on the median age, because
    scores are counted for an imputed age on either side of the threshold. The output DataFrames are then projections
    of the input. Rules for columns missing from the input are skipped, and ``absent`` lists those columns.
    """

    rules: Rules
    absent: tuple[str, ...]
    parsed: DataFrame
    profile: Profile

    @classmethod
    def fit(
        cls,
        records_df: DataFrame,
        rules: Rules,
        counted: bool = False,
        levelled: bool = True,
    ) -> FittedPreprocessor:
        """Fit the rules. If ``counted``, identical parsed records are aggregated into one row with a count ``n``.

        Pre-aggregating suits reports, which need no individual records, and means the input is read only once.
        Cleaning-only jobs can disable ``levelled`` to skip profiling the scores.
        """
        missing_cols = tuple(
            column for column in rules.columns if column not in records_df.columns
        )
        rules = rules.restricted_to(records_df.columns)
        parsed = cleaning.parse_answers(records_df, rules)
        if counted:
            parsed = checkpoint_to_storage(count_rows(parsed, *parsed.columns))
        stats = profile(
            with_possible_scores(parsed, rules),
            texts=[rule.column for rule in rules.categories],
            numbers=(
                [*rules.numbers, "score", "raised_score"] if levelled else rules.numbers
            ),
            weight="n" if counted else "1",
        )
        return cls(rules, missing_cols, parsed, stats)

    @cached_property
    def medians(self) -> dict[str, float | None]:
        return {
            name: self.profile.numbers[name].median() for name in self.rules.numbers
        }

    @cached_property
    def encoders(self) -> dict[str, Encoder]:
        """The encoder for each categorical column, holding its cleaned values with their codes and counts."""
        value_counts = self.profile.texts
        return {
            rule.column: cleaning.fit_category_collapse(value_counts[rule.column], rule)
            for rule in self.rules.categories
        }

    @cached_property
    def scores(self) -> Histogram:
        fill_value = (
            self.medians[self.rules.threshold.column] if self.rules.threshold else None
        )
        return self.profile.numbers[resolve_score_sql(self.rules, fill_value)]

    @cached_property
    def level_counts(self) -> dict[str, int]:
        cutoff = self.scores.median()
        n_high = sum(bin_.n for bin_ in self.scores.bins if bin_.low > cutoff)
        return {HIGH: n_high, LOW: self.profile.total - n_high}

    @cached_property
    def imputed(self) -> DataFrame:
        """Parsed rows with missing numeric values imputed with the median."""
        imputed_cols = {
            name: expr(f"coalesce({quoted(name)}, {literal(median)})")
            for name, median in self.medians.items()
        }
        return self.parsed.withColumns(imputed_cols)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Imputed rows with rare category values collapsed."""
        df = self.imputed
        for rule in self.rules.categories:
            df = cleaning.collapse_categories(df, rule, self.encoders[rule.column])
        return df

    def labelled(
        self, names: Sequence[str] = (LOW, HIGH), into: str = LEVEL_COLUMN
    ) -> DataFrame:
        """Return the cleaned rows with their score, bucketed into the named levels at evenly spaced quantiles."""
        cutoffs = self.scores.quantiles(
            *(Fraction(i, len(names)) for i in range(1, len(names)))
        )
        return with_score(self.cleaned, self.rules).withColumn(
            into, level("score", cutoffs, names)
        )

    def encoding(self, features: FeatureSet) -> FeatureEncoding:
        """Build the feature encoding (encoders and scaler) for the labelled rows."""
        available_cols = (*self.rules.columns, *derive_flags(self.rules))
        if missing := [name for name in features.names if name not in available_cols]:
            raise MissingFeatureError(missing, self.parsed.columns)
        scaler = Scaler(0.0, 1.0)
        if features.number:
            scaler = Scaler.fit(
                self.profile.numbers[features.number].filled(
                    self.medians[features.number]
                )
            )
        return FeatureEncoding(
            features,
            {name: self.encoders[name] for name in features.categories},
            scaler,
        )
