"""Declarative configuration that specifies which columns the operators process and how."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from tabrisk.functions.literals import literal, to_safe_identifier, quoted

LEVEL_COLUMN = "nivel"
HIGH, MIDDLE, LOW = "Alto", "Medio", "Bajo"
# Ordered by label index. The last level is the positive class unless a model is given a different ``Target``.
LEVELS = (HIGH, LOW)
DISPLAY_CLASSES = {HIGH: "Vulnerable", LOW: "No Vulnerable"}
MISSING_CATEGORY = "NAN"
SEED = 42


@dataclass(frozen=True)
class Target:
    """The label column and classes of a binary classifier. The model's margin is the log-odds of ``positive``."""

    column: str = LEVEL_COLUMN
    negative: str = HIGH
    positive: str = LOW

    @property
    def levels(self) -> tuple[str, str]:
        return self.negative, self.positive

    @property
    def is_positive(self) -> str:
        return f"{quoted(self.column)} = {literal(self.positive)}"

    @property
    def score(self) -> str:
        return self.probability(self.positive)

    @staticmethod
    def probability(level: str) -> str:
        """Return the name of the probability column for a level."""
        return f"p_{to_safe_identifier(level)}"


TARGET = Target()


@dataclass(frozen=True)
class CategoryRule:
    """Rule for normalising a free-text column into a categorical column.

    If ``allowed`` is non-empty, rows with any other value are dropped. A value is replaced with ``other`` if it is
    not among the ``keep_top`` most frequent values or if it occurs in fewer than ``min_count`` rows.
    """

    column: str
    synonyms: Mapping[str, str] = field(default_factory=dict)
    allowed: tuple[str, ...] = ()
    keep_top: int | None = None
    min_count: int = 1
    other: str | None = None

    def __post_init__(self):
        if (self.keep_top is not None or self.min_count > 1) and self.other is None:
            raise ValueError(
                f"category {self.column} collapses values, so it needs an 'other' value"
            )


@dataclass(frozen=True)
class ThresholdRule:
    """Defines a flag ``name`` that is 1 where the numeric ``column`` is strictly greater than ``above``."""

    name: str
    column: str
    above: float


@dataclass(frozen=True)
class IndicatorRule:
    """Defines a flag ``name`` that is 1 where the cleaned categorical ``column`` equals ``value``."""

    name: str
    column: str
    value: str


@dataclass(frozen=True)
class Rules:
    """Rules for cleaning manually entered answers and computing an additive score for each row."""

    categories: tuple[CategoryRule, ...] = ()
    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    threshold: ThresholdRule | None = None
    indicator: IndicatorRule | None = None
    score_parts: tuple[str, ...] = ()

    def __post_init__(self):
        if invalid_parts := set(self.score_parts) - {
            *self.flags,
            self.threshold and self.threshold.name,
        }:
            raise ValueError(
                f"only the flags and the threshold can earn points, not {sorted(invalid_parts)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *(category.column for category in self.categories),
            *self.numbers,
            *self.flags,
        )

    def restricted_to(self, columns: Collection[str]) -> Rules:
        """Return the subset of rules that applies to a table with only the given columns."""
        threshold, indicator = (
            rule if rule and rule.column in columns else None
            for rule in (self.threshold, self.indicator)
        )
        flags = tuple(flag for flag in self.flags if flag in columns)
        available_parts = (*flags, threshold.name) if threshold else flags
        return replace(
            self,
            categories=tuple(
                category for category in self.categories if category.column in columns
            ),
            numbers=tuple(number for number in self.numbers if number in columns),
            flags=flags,
            threshold=threshold,
            indicator=indicator,
            score_parts=tuple(
                part for part in self.score_parts if part in available_parts
            ),
        )


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input columns: categorical features, at most one numeric feature, and binary flags."""

    names: tuple[str, ...]
    categories: tuple[str, ...]
    number: str | None

    @property
    def flags(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.names if name not in (*self.categories, self.number)
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        return (self.number,) if self.number else ()

    def chosen(self, names: Sequence[str]) -> FeatureSet:
        """Return a feature set of ``names`` in the given order. Unknown names are treated as flags."""
        if not names or len(set(names)) < len(names):
            raise ValueError(f"choose one feature or more, each once: {list(names)}")
        categories = tuple(name for name in self.categories if name in names)
        return FeatureSet(
            tuple(names), categories, self.number if self.number in names else None
        )


@dataclass(frozen=True)
class FileLayout:
    """The declared schema of delimited files: an integer ``key``, string columns, and a header-to-column mapping."""

    key: str
    texts: tuple[str, ...]
    headers: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.texts)
