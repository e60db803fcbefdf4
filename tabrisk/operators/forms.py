"""Validation and parsing of submitted scoring forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.functions import cells
from tabrisk.functions.literals import literal, quoted
from tabrisk.operators import cleaning
from tabrisk.operators.encoding import Encoder, InlineEncoder
from tabrisk.operators.labelling import derive_flags
from tabrisk.operators.scoring import ModelBundle
from tabrisk.rules import FeatureSet, Rules


def with_rejection_reason(forms: DataFrame, features: FeatureSet) -> DataFrame:
    """Add ``reason``, naming the first missing or malformed required field in feature order, or null if valid."""
    when_clauses = []
    for name in features.names:
        if name not in features.flags:
            when_clauses.append(
                f"WHEN {quoted(name)} IS NULL THEN {literal(f'missing_{name}')}"
            )
        if name == features.number:
            when_clauses.append(f"WHEN _whole IS NULL THEN {literal(f'bad_{name}')}")
    parsed_df = forms.withColumn("_whole", cells.parse_integer(quoted(features.number)))
    return parsed_df.withColumn(
        "reason", expr(f"CASE {' '.join(when_clauses)} END")
    ).drop("_whole")


def filter_valid_forms(forms: DataFrame, features: FeatureSet) -> DataFrame:
    return (
        with_rejection_reason(forms, features).filter("reason IS NULL").drop("reason")
    )


def inputs(features: FeatureSet) -> dict[str, Column]:
    """Return expressions that parse the form's integer and checkbox fields as numbers."""
    checkboxes = {name: cells.parse_checkbox(quoted(name)) for name in features.flags}
    return {
        name: cells.parse_integer(quoted(name)) for name in features.numbers
    } | checkboxes


def get_form_options(bundle: ModelBundle) -> dict[str, Encoder]:
    """Return the options for each form field: the classes of a category, or '0' and '1' for a checkbox."""
    features = bundle.encoding.features
    encoders = bundle.encoding.encoders
    checkboxes = dict.fromkeys(features.flags, InlineEncoder(("0", "1")))
    return {name: encoders[name] for name in features.categories} | checkboxes


def folded(forms: DataFrame, rules: Rules) -> DataFrame:
    """Normalise categories and replace synonyms. Only null is missing in a form; empty strings and ``N/A`` are values."""
    normalised_df = forms.withColumns(
        {rule.column: cells.standard(quoted(rule.column)) for rule in rules.categories}
    )
    return cleaning.replace_synonyms(normalised_df, rules.categories)


def cleaned_as_in_training(
    forms: DataFrame, bundle: ModelBundle, rules: Rules
) -> DataFrame:
    """Normalise categories, collapse values unknown to the model bundle, and derive the rule-based flags."""
    df = folded(forms.withColumns(inputs(bundle.encoding.features)), rules)
    for rule in rules.categories:
        df = cleaning.collapse_categories(
            df, rule, bundle.encoding.encoders[rule.column]
        )
    return df.withColumns(derive_flags(rules))
