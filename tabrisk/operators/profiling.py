"""Column statistics of bounded size: frequent values, moments and exact quantiles.

Spark's exact ``percentile`` collects every distinct value in one task. This module instead builds a histogram
with narrow logarithmic bins. Integers such as ages get one bin each, so a single scan determines their
quantiles. Otherwise, only the bins containing a requested rank are rescanned at about 1,000 times the resolution,
until one value remains. Every scan aggregates before the shuffle, and the input is never sorted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, expr

from tabrisk.frames import named
from tabrisk.functions.literals import literal, quoted, stack_rows
from tabrisk.operators.ordering import top_per_group

HEAD_SIZE = 1000
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Doubles span 2,098 powers of two, which bounds the number of bins regardless of the data.
_BINS_PER_DOUBLING = 64
_LOWEST_EXPONENT = -1075
_REFINEMENT = 1024
# A span with at most _REFINEMENT rows fills at most that many bins, so it can use a much higher resolution.
_LAST_REFINEMENT = 2**30


class Bin(NamedTuple):
    low: float
    high: float
    n: int
    mean: float
    variance: float


@dataclass(frozen=True)
class ValueCounts:
    """Value counts of a string column. ``head`` holds the most frequent in order; ``table()`` computes them all."""

    rows: DataFrame
    column: str
    head: dict[str, int]
    total: int
    weight: str = "1"

    @property
    def is_complete(self) -> bool:
        return sum(self.head.values()) == self.total

    def table(self) -> DataFrame:
        return self.rows.groupBy(col(self.column).alias("value")).agg(
            *named(n=f"sum({self.weight})")
        )


@dataclass(frozen=True)
class Histogram:
    """Histogram of a finite numeric column, over the rows matching the SQL predicate ``scope``."""

    rows: DataFrame
    column: str
    bins: tuple[Bin, ...]
    nulls: int
    scope: str = "true"
    weight: str = "1"

    @property
    def n(self) -> int:
        return sum(bin_.n for bin_ in self.bins)

    def quantiles(self, *probabilities: Fraction) -> list[float | None]:
        return quantiles([self], probabilities)[0]

    def median(self) -> float | None:
        return self.quantiles(Fraction(1, 2))[0]

    @property
    def mean(self) -> float:
        return _merge_bins(self.bins).mean

    @cached_property
    def variance(self) -> float:
        """The population variance. Spark's ``var_pop`` does not support weights, so weighted rows need another scan."""
        if self.weight == "1":
            return _merge_bins(self.bins).variance
        sum_squares_sql = (
            f"sum({self.weight} * pow({self.column} - {literal(self.mean)}, 2))"
        )
        return (
            self.rows.filter(self.scope).selectExpr(sum_squares_sql).head()[0] / self.n
        )

    def filled(self, fill_value: float | None) -> Histogram:
        """Return the histogram with nulls imputed as ``fill_value``, without another scan."""
        if fill_value is None or not self.nulls:
            return self
        containing_bins = [
            bin_ for bin_ in self.bins if bin_.low <= fill_value <= bin_.high
        ]
        merged_bin = _merge_bins(
            [*containing_bins, Bin(fill_value, fill_value, self.nulls, fill_value, 0.0)]
        )
        bins = tuple(
            sorted(
                [
                    merged_bin,
                    *(bin_ for bin_ in self.bins if bin_ not in containing_bins),
                ]
            )
        )
        return replace(
            self, rows=self.rows.fillna({self.column: fill_value}), bins=bins, nulls=0
        )


def _merge_bins(bins: Sequence[Bin]) -> Bin:
    total = sum(bin_.n for bin_ in bins)
    components = [
        (
            (b.n / total, b.low, 0.0)
            if b.low == b.high
            else (b.n / total, b.mean, b.variance)
        )
        for b in bins
    ]
    # Centre on the largest bin's mean, so that the mean of a constant column has no rounding error.
    origin = max(components)[1]
    mean = origin + sum(
        weight * (bin_mean - origin) for weight, bin_mean, _ in components
    )
    variance = sum(
        weight * (bin_var + (bin_mean - mean) * (bin_mean - mean))
        for weight, bin_mean, bin_var in components
    )
    return Bin(
        min(bin_.low for bin_ in bins),
        max(bin_.high for bin_ in bins),
        total,
        mean,
        variance,
    )


class Profile(NamedTuple):
    total: int
    texts: dict[str, ValueCounts]
    numbers: dict[str, Histogram]


def _coarse_bin(value: str) -> Column:
    exponent = f"log2(abs(double({value}))) - {literal(_LOWEST_EXPONENT)}"
    return expr(
        f"if({value} = 0, 0, int(signum({value}) * floor(({exponent}) * {_BINS_PER_DOUBLING}))) AS bin"
    )


def _linear_bin(key: str) -> Column:
    return expr(f"int(shiftright({key}, {64 - int(math.log2(_REFINEMENT))})) AS bin")


def _bin_aggregates(value: str, weight: str) -> list[Column]:
    mean = f"sum(double({value}) * {weight}) / sum({weight})"
    return named(
        low=f"min({value})",
        high=f"max({value})",
        n=f"sum({weight})",
        mean=mean,
        variance=f"var_pop({value})",
    )


def _rows_to_bins(bin_stats: Iterable[Row]) -> tuple[Bin, ...]:
    return tuple(
        sorted(
            Bin(*(row[name] for name in Bin._fields))
            for row in bin_stats
            if row.bin is not None
        )
    )


def _count_nulls(bin_stats: Iterable[Row]) -> int:
    return sum(row.n for row in bin_stats if row.bin is None)


def _collect_grouped(rows: DataFrame, key: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows.collect():
        groups[row[key]].append(row)
    return groups


def profile(
    rows: DataFrame,
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
    weight: str = "1",
) -> Profile:
    """Profile any number of non-null string columns and numeric columns in a single scan.

    ``weight`` is a SQL expression for each row's frequency weight.
    """
    # Histograms cover every row and so provide the total count; use an all-null one if there are no numeric columns.
    numeric_cols = list(map(quoted, numbers)) or ["NULL"]
    entries = [
        (str(i), quoted(column), "double(NULL)") for i, column in enumerate(texts)
    ]
    entries += [
        (str(i), "string(NULL)", f"double({column})")
        for i, column in enumerate(numeric_cols, len(texts))
    ]
    stats_df = (
        rows.select(
            stack_rows(entries, ["field", "text", "number"]), *named(weight=weight)
        )
        .groupBy("field", "text", _coarse_bin("number"))
        .agg(*_bin_aggregates("number", "weight"))
        # Keep the most frequent values of each string column. All bins are kept, since each is its own group.
        .transform(top_per_group, ["field", "bin"], [desc("n"), "text"], HEAD_SIZE)
    )
    field_stats = _collect_grouped(stats_df, "field")

    result = Profile(
        total=sum(row.n for row in field_stats[len(texts)]), texts={}, numbers={}
    )
    for i, name in enumerate(texts):
        top_counts = {
            row.text: row.n for row in sorted(field_stats[i], key=lambda row: row.rank)
        }
        result.texts[name] = ValueCounts(
            rows, quoted(name), top_counts, result.total, weight
        )
    for i, name in enumerate(numbers, len(texts)):
        result.numbers[name] = Histogram(
            rows,
            quoted(name),
            _rows_to_bins(field_stats[i]),
            _count_nulls(field_stats[i]),
            weight=weight,
        )
    return result


def compute_histogram(rows: DataFrame, column: str, weight: str = "1") -> Histogram:
    """Compute the histogram of one column, weighting each row by ``weight``."""
    bin_stats = (
        rows.groupBy(_coarse_bin(column))
        .agg(*_bin_aggregates(column, weight))
        .collect()
    )
    return Histogram(
        rows, column, _rows_to_bins(bin_stats), _count_nulls(bin_stats), weight=weight
    )


def compute_class_histograms(
    rows: DataFrame, column: str, label: str, weight: str = "1", is_hash: bool = False
) -> dict[str, Histogram]:
    """Compute a histogram of ``column`` for each value of the low-cardinality ``label`` column.

    Set ``is_hash`` for a uniformly distributed 64-bit column to use equal-width bins, which it fills evenly.
    """
    bin_col = _linear_bin(column) if is_hash else _coarse_bin(column)
    stats_df = rows.groupBy(label, bin_col).agg(*_bin_aggregates(column, weight))
    return {
        value: Histogram(
            rows,
            column,
            _rows_to_bins(bin_stats),
            _count_nulls(bin_stats),
            f"{label} = {literal(value)}",
            weight,
        )
        for value, bin_stats in sorted(_collect_grouped(stats_df, label).items())
    }


class _RankLocation(NamedTuple):
    """The location of an order statistic: its ``rank`` among the ``n`` values from ``low`` to ``high``."""

    scope: str
    low: float
    high: float
    n: int
    rank: int

    @property
    def span(self) -> tuple:
        return self.scope, self.low, self.high, self.n


def _locate_rank(scope: str, bins: Sequence[Bin], rank: int) -> _RankLocation:
    for bin_ in bins:
        if rank < bin_.n:
            return _RankLocation(scope, bin_.low, bin_.high, bin_.n, rank)
        rank -= bin_.n
    raise ValueError(
        "a rank lies beyond the counted values; did the input change while it was being read?"
    )


def _narrow(source: Histogram, spots: list[_RankLocation]) -> list[_RankLocation]:
    """Refine the rank locations by splitting every span with several distinct values into finer bins, in one scan."""
    column = source.column
    spans = sorted({loc.span for loc in spots if loc.low != loc.high})
    when_clauses = " ".join(
        f"WHEN {scope} AND {column} BETWEEN {literal(low)} AND {literal(high)} THEN named_struct('span', {i}, "
        f"'bin', int(({column} - {literal(low)}) / {literal(float(high - low))} "
        f"* {_REFINEMENT if n > _REFINEMENT else _LAST_REFINEMENT}))"
        for i, (scope, low, high, n) in enumerate(spans)
    )
    stats_df = (
        source.rows.withColumn("_spot", expr(f"CASE {when_clauses} END"))
        .groupBy("_spot.span", "_spot.bin")
        .agg(*_bin_aggregates(column, source.weight))
    )
    span_stats = _collect_grouped(stats_df, "span")
    bins = {span: _rows_to_bins(span_stats[i]) for i, span in enumerate(spans)}
    return [
        _locate_rank(loc.scope, bins[loc.span], loc.rank) if loc.span in bins else loc
        for loc in spots
    ]


def compute_order_statistics(
    histograms: Sequence[Histogram], ranks: Sequence[Sequence[int]]
) -> list[list]:
    """Return the exact values at 0-based ranks, one list per histogram. All histograms must be of the same column."""
    locations = [
        _locate_rank(h.scope, h.bins, rank)
        for h, hist_ranks in zip(histograms, ranks)
        for rank in hist_ranks
    ]
    while any(loc.low != loc.high for loc in locations):
        locations = _narrow(histograms[0], locations)
    resolved = iter(locations)
    return [[next(resolved).low for _ in hist_ranks] for hist_ranks in ranks]


def _interpolate_quantile(below: float, above: float, place: Fraction) -> float:
    return float(
        Fraction(below)
        + (Fraction(above) - Fraction(below)) * (place - math.floor(place))
    )


def quantiles(
    histograms: Sequence[Histogram], probabilities: Sequence[Fraction]
) -> list[list[float | None]]:
    """Return exact quantiles, linearly interpolated between adjacent ranks, or None for an empty histogram."""
    positions = [
        [p * (hist.n - 1) for p in probabilities] if hist.n else []
        for hist in histograms
    ]
    ranks = [
        [rank for pos in hist_positions for rank in (math.floor(pos), math.ceil(pos))]
        for hist_positions in positions
    ]
    return [
        (
            list(map(_interpolate_quantile, values[::2], values[1::2], hist_positions))
            if hist_positions
            else [None] * len(probabilities)
        )
        for hist_positions, values in zip(
            positions, compute_order_statistics(histograms, ranks)
        )
    ]
