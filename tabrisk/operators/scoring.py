"""An immutable model bundle, and scoring implemented as a plain projection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.errors import UnusableBundleError
from tabrisk.frames import computed_once
from tabrisk.functions import arithmetic, cells
from tabrisk.functions.literals import literal, map_values, quoted
from tabrisk.operators.encoding import FeatureEncoding, normalise_inputs
from tabrisk.operators.logistic import FittedModel
from tabrisk.rules import DISPLAY_CLASSES, TARGET, FeatureSet, Target

VALUE_PREFIX = "_value_"


@dataclass(frozen=True)
class ModelBundle:
    """A logistic regression model with its target and training-time feature encoding, validated on construction."""

    encoding: FeatureEncoding
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    target: Target = TARGET

    def __post_init__(self):
        scaler = self.encoding.scaler
        if not self.terms or None in self.terms:
            raise UnusableBundleError("the bundle lacks feature names")
        if len(self.terms) != len(self.weights):
            raise UnusableBundleError(
                f"the bundle has {len(self.weights)} weights for {len(self.terms)} features"
            )
        if any(
            x is None or not math.isfinite(x)
            for x in (*self.weights, self.intercept, scaler.mean, scaler.std)
        ):
            raise UnusableBundleError(
                "the bundle holds a number that is null or not finite"
            )
        if missing := [
            name
            for name in self.encoding.features.categories
            if name not in self.encoding.encoders
        ]:
            raise UnusableBundleError(f"the bundle has no encoder for {missing}")

    @classmethod
    def of(
        cls, encoding: FeatureEncoding, model: FittedModel, target: Target = TARGET
    ) -> ModelBundle:
        """Create a bundle from a model fitted on all of the encoding's features."""
        return cls(
            encoding, encoding.features.names, model.weights, model.intercept, target
        )

    @property
    def term_values(self) -> list[str]:
        """SQL for each term's value in the output of ``with_encoded_features``. Terms not in the feature set are 0."""
        return [
            quoted(VALUE_PREFIX + term) if term in self.encoding.features.names else "0"
            for term in self.terms
        ]

    @property
    def value_columns(self) -> list[str]:
        return [VALUE_PREFIX + name for name in self.encoding.features.names]

    def margin(self) -> Column:
        return arithmetic.linear_combination(
            self.term_values, self.weights, self.intercept
        )


def _with_normalised_features(
    rows: DataFrame,
    features: FeatureSet,
    inputs: Mapping[str, Column] | None,
    prefix: str,
) -> DataFrame:
    """Add a cast and normalised copy of each feature column, with ``prefix`` prepended to its name."""
    cast_exprs = []
    for name in features.names:
        source = quoted(name) if name in rows.columns else "NULL"
        sql_type = "STRING" if name in features.categories else "DOUBLE"
        cast_exprs.append(
            f"try_cast({source} AS {sql_type}) AS {quoted(prefix + name)}"
        )
    aligned_df = rows.selectExpr("*", *cast_exprs)
    if inputs:
        aligned_df = aligned_df.withColumns(
            {prefix + name: value for name, value in inputs.items()}
        )
    return aligned_df.withColumns(normalise_inputs(features, prefix))


def with_encoded_features(
    rows: DataFrame, bundle: ModelBundle, inputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the encoded value of each feature and the ``was_unknown`` column.

    Each feature is read from ``inputs`` if present, then from the column of the same name, and is otherwise null.
    """
    return bundle.encoding.apply(
        _with_normalised_features(rows, bundle.encoding.features, inputs, VALUE_PREFIX),
        VALUE_PREFIX,
    )


def with_margins(
    rows: DataFrame,
    features: FeatureSet,
    bundles: Mapping[str, ModelBundle],
    *keep_cols: str,
) -> DataFrame:
    """Return ``keep_cols`` and one margin column per bundle, named by its key. Strings are normalised only once."""
    normalised_cols = {name: quoted(f"_tidy_{name}") for name in features.names}
    rows = _with_normalised_features(rows, features, None, "_tidy_").select(
        *keep_cols, *normalised_cols.values()
    )
    alias_exprs = [
        f"{column} AS {quoted(VALUE_PREFIX + name)}"
        for name, column in normalised_cols.items()
    ]
    for column, bundle in bundles.items():
        encoded_df = bundle.encoding.apply(
            computed_once(rows).selectExpr("*", *alias_exprs), VALUE_PREFIX
        )
        rows = encoded_df.withColumn(column, bundle.margin()).drop(
            "was_unknown", *bundle.value_columns
        )
    return rows.select(*keep_cols, *bundles)


def with_verdict(rows: DataFrame, margin: Column, target: Target = TARGET) -> DataFrame:
    """Add ``margin``, both class probabilities (``p_bajo`` and ``p_alto`` by default) and ``prediction``."""
    scored_df = rows.withColumn("margin", margin).withColumn(
        target.score, arithmetic.sigmoid("margin")
    )
    negative_probability = {
        target.probability(target.negative): expr(f"1 - {target.score}")
    }
    return scored_df.withColumns(
        {**negative_probability, "prediction": prediction("margin", target)}
    )


def score(
    rows: DataFrame, bundle: ModelBundle, inputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the prediction columns and ``was_unknown`` to a batch or streaming DataFrame. Input columns are unchanged."""
    return with_verdict(
        with_encoded_features(rows, bundle, inputs), bundle.margin(), bundle.target
    ).drop(*bundle.value_columns)


def prediction(margin: str, target: Target = TARGET) -> Column:
    return expr(
        f"if({margin} > 0, {literal(target.positive)}, {literal(target.negative)})"
    )


def display_class(level: str) -> Column:
    """Map a class label to its display name on a result sheet, leaving other values unchanged."""
    return map_values(level, DISPLAY_CLASSES, otherwise=level)


def parse_text_inputs(features: FeatureSet, columns: list[str]) -> dict[str, Column]:
    """Return expressions that parse features from string columns, as found in survey files and legacy logs."""
    parsers = {
        **dict.fromkeys(features.categories, cells.present),
        features.number: cells.number,
    }
    return {
        name: parsers.get(name, cells.yes)(quoted(name))
        for name in features.names
        if name in columns
    }
