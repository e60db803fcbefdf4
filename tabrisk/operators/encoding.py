"""Feature encoding: sorted label encoding for categorical columns and population z-scores for numeric ones."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tabrisk.frames import create_local_df, union_all
from tabrisk.functions import arithmetic, cells
from tabrisk.functions.literals import literal, index_in_list, quoted
from tabrisk.operators import profiling
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.ordering import number_rows
from tabrisk.operators.profiling import Histogram, ValueCounts
from tabrisk.rules import MISSING_CATEGORY, FeatureSet

UNDEFINED_CLASS = "Clase Indefinida"
_SCALER_DIGITS = 11


@dataclass(frozen=True)
class InlineEncoder:
    """Low-cardinality label encoder, applied as a column expression. A class's code is its index in ``classes``."""

    classes: tuple[str, ...]
    counts: Mapping[str, int] = field(default_factory=dict, compare=False)

    @classmethod
    def fit(cls, counts: Mapping[str, int]) -> InlineEncoder:
        return cls(tuple(sorted(value for value, n in counts.items() if n)), counts)

    @property
    def size(self) -> int:
        return len(self.classes)

    def encode(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Add the code for ``column`` as ``into``. Unseen values are encoded as null."""
        return df.withColumn(into, index_in_list(quoted(column), self.classes))

    def restrict(self, df: DataFrame, column: str, fallback: str) -> DataFrame:
        """Replace unseen values in ``column`` with ``fallback``."""
        is_known = (
            f"array_contains({literal([*self.classes, fallback])}, {quoted(column)})"
        )
        return df.withColumn(
            column, expr(f"if({is_known}, {quoted(column)}, {literal(fallback)})")
        )

    def decode(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Add the class label for the code in ``column`` as ``into``."""
        label_sql = f"get({literal(self.classes)}, {quoted(column)})"
        return df.withColumn(into, expr(f"coalesce({label_sql}, '{UNDEFINED_CLASS}')"))


class TableEncoder:
    """Label encoder for any cardinality, applied by joining a (value, code, n) lookup table."""

    def __init__(self, codes_df: DataFrame):
        self._by_value = Lookup(codes_df, ["value"])
        self.codes, self.size = self._by_value.table, self._by_value.size

    @classmethod
    def fit(cls, counts_df: DataFrame) -> TableEncoder:
        indexed_df = number_rows(counts_df, ["value"], into="code", start=0).rows
        return cls(indexed_df.selectExpr("value", "int(code) AS code", "n"))

    def encode(self, df: DataFrame, column: str, into: str) -> DataFrame:
        return self._by_value.attach(df, value=column, code=into).select(
            *map(quoted, [*df.columns, into])
        )

    def restrict(self, df: DataFrame, column: str, fallback: str) -> DataFrame:
        value = expr(f"if(_class IS NULL, {literal(fallback)}, {quoted(column)})")
        return (
            self.encode(df, column, "_class").withColumn(column, value).drop("_class")
        )

    def decode(self, df: DataFrame, column: str, into: str) -> DataFrame:
        decoded_df = Lookup(self.codes, ["code"]).attach(df, code=column, value=into)
        return decoded_df.select(*map(quoted, [*df.columns, into])).fillna(
            UNDEFINED_CLASS, [quoted(into)]
        )


Encoder = InlineEncoder | TableEncoder


def fit_encoder(counts: ValueCounts) -> Encoder:
    """Fit an encoder that maps each distinct value to its 0-based rank in code point order."""
    return (
        InlineEncoder.fit(counts.head)
        if counts.is_complete
        else TableEncoder.fit(counts.table())
    )


def encoders_to_table(
    spark: SparkSession, encoders: Mapping[str, Encoder]
) -> DataFrame:
    """Serialise the encoders to a single (field, value, code, n) table."""
    inline_rows, code_dfs = [], []
    for name, encoder in encoders.items():
        if isinstance(encoder, InlineEncoder):
            inline_rows += [
                (name, value, code, encoder.counts.get(value))
                for code, value in enumerate(encoder.classes)
            ]
        else:
            code_dfs.append(encoder.codes.withColumn("field", lit(name)))
    return union_all(
        [
            create_local_df(
                spark, inline_rows, "field STRING, value STRING, code INT, n BIGINT"
            ),
            *code_dfs,
        ]
    )


def encoders_from_table(
    codes_df: DataFrame, fields: Sequence[str]
) -> dict[str, Encoder]:
    """Rebuild the encoders from a table produced by ``encoders_to_table``."""
    head_rows = (
        codes_df.filter(col("code") <= profiling.HEAD_SIZE)
        .select("code", "field", "value")
        .collect()
    )
    encoders = {}
    for name in fields:
        classes = tuple(row.value for row in sorted(head_rows) if row.field == name)
        field_codes_df = codes_df.filter(col("field") == name).drop("field")
        encoders[name] = (
            InlineEncoder(classes)
            if len(classes) <= profiling.HEAD_SIZE
            else TableEncoder(field_codes_df)
        )
    return encoders


@dataclass(frozen=True)
class Scaler:
    """Standard scaler using the mean and population standard deviation. A deviation of 0 is treated as 1."""

    mean: float
    std: float

    @classmethod
    def fit(cls, histogram: Histogram) -> Scaler:
        if not histogram.n:
            return cls(0.0, 0.0)
        mean = histogram.mean
        std = math.sqrt(histogram.variance)
        if not 0 < std < math.inf:
            return cls(mean, std)
        # The last digits of a distributed sum depend on row order, so round to keep reruns deterministic.
        digits = _SCALER_DIGITS - math.floor(math.log10(std))
        return cls(round(mean, digits), round(std, digits))

    def scale(self, column: str) -> Column:
        return expr(
            f"({quoted(column)} - {literal(self.mean)}) / {literal(self.std or 1.0)}"
        )

    def unscale(self, column: str) -> Column:
        """Convert a z-score back to the original scale, rounding off the floating-point error from scaling."""
        rounding_factor = 10.0 ** (
            _SCALER_DIGITS - math.floor(math.log10(max(abs(self.mean), self.std, 1)))
        )
        unscaled = (
            f"({quoted(column)} * {literal(self.std or 1.0)} + {literal(self.mean)})"
        )
        return expr(
            f"rint({unscaled} * {literal(rounding_factor)}) / {literal(rounding_factor)}"
        )


def normalise_inputs(features: FeatureSet, prefix: str = "") -> dict[str, Column]:
    """Normalise categorical features to standard text and the numeric one to a finite double, with null if missing."""
    parsers = dict.fromkeys(features.categories, cells.standard) | dict.fromkeys(
        features.numbers, arithmetic.finite
    )
    return {
        prefix + name: parse(quoted(prefix + name)) for name, parse in parsers.items()
    }


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted encoders and scaler for normalised features. ``fills`` holds the values used to impute nulls."""

    features: FeatureSet
    encoders: Mapping[str, Encoder]
    scaler: Scaler
    fills: Mapping[str, str | float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> FeatureEncoding:
        """Fit on normalised rows. Missing categories get their own class; missing numbers are imputed with the median."""
        fill_values = dict.fromkeys(features.categories, MISSING_CATEGORY)
        filled_df = df.fillna(MISSING_CATEGORY, list(map(quoted, fill_values)))
        stats = profiling.profile(filled_df, features.categories, [features.number])
        histogram = stats.numbers[features.number]
        median = histogram.median()
        if median is not None:
            fill_values[features.number] = median
        encoders = {name: fit_encoder(counts) for name, counts in stats.texts.items()}
        return cls(
            features, encoders, Scaler.fit(histogram.filled(median)), fill_values
        )

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Encode the normalised feature columns, named ``prefix`` + feature, in place and add ``was_unknown``.

        Unseen categories, and nulls with no fill value, become 0.
        """
        if self.fills:
            df = df.fillna(
                {quoted(prefix + name): value for name, value in self.fills.items()}
            )
        code_cols = {
            name: f"_code_{i}" for i, name in enumerate(self.features.categories)
        }
        for name, code_col in code_cols.items():
            df = self.encoders[name].encode(df, prefix + name, code_col)
        source_cols = {
            name: code_cols.get(name, quoted(prefix + name))
            for name in self.features.names
        }
        return (
            df.withColumns(
                {
                    prefix + name: self.scaler.scale(prefix + name)
                    for name in self.features.numbers
                }
            )
            .withColumns(
                {
                    prefix + name: expr(f"coalesce({source_col}, 0)")
                    for name, source_col in source_cols.items()
                }
            )
            .withColumn(
                "was_unknown",
                expr(
                    " OR ".join(
                        f"{code_col} IS NULL" for code_col in code_cols.values()
                    )
                    or "false"
                ),
            )
            .drop(*code_cols.values())
        )

    @property
    def discrete_features(self) -> list[str]:
        """The integer-valued features: categories by descending cardinality, then flags."""
        categories = sorted(
            self.features.categories, key=lambda name: -self.encoders[name].size
        )
        return [*categories, *self.features.flags]

    @property
    def coordinates(self) -> tuple[list[str], str]:
        """SQL for an encoded row's coordinates: its discrete features, and its numeric feature (0 if there is none)."""
        return list(map(quoted, self.discrete_features)), (
            quoted(self.features.number) if self.features.number else "0D"
        )
