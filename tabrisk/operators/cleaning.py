"""Clean free-text answers: normalise, filter, collapse rare categories, impute, deduplicate and clip outliers."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    sha2,
    unhex,
    xxhash64,
)

from tabrisk.frames import computed_once
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, map_values, is_in, quoted
from tabrisk.operators.encoding import Encoder, InlineEncoder, TableEncoder
from tabrisk.operators.lookup import Lookup, split_by_key_filter
from tabrisk.operators.ordering import number_rows
from tabrisk.operators.profiling import ValueCounts, compute_histogram, profile
from tabrisk.rules import MISSING_CATEGORY, CategoryRule, Rules
from tabrisk.sources.storage import materialize_as_parquet


def fold(
    rows: DataFrame,
    categories: Sequence[CategoryRule],
    missing: str | None = MISSING_CATEGORY,
) -> DataFrame:
    """Convert category values to canonical form by normalising the text and replacing synonyms."""
    normalised_df = rows.withColumns(
        {
            rule.column: cells.normalise_or_default(quoted(rule.column), missing)
            for rule in categories
        }
    )
    return replace_synonyms(normalised_df, categories)


def replace_synonyms(rows: DataFrame, categories: Sequence[CategoryRule]) -> DataFrame:
    canonical_cols = {
        rule.column: map_values(quoted(rule.column), rule.synonyms, quoted(rule.column))
        for rule in categories
    }
    return rows.withColumns(canonical_cols)


def filter_allowed_values(
    rows: DataFrame, categories: Sequence[CategoryRule]
) -> DataFrame:
    """Drop raw rows whose canonical value is not among the category's allowed values."""
    for rule in categories:
        if rule.allowed:
            allowed_values = [
                *rule.allowed,
                *(
                    synonym
                    for synonym, value in rule.synonyms.items()
                    if value in rule.allowed
                ),
            ]
            normalised_df = rows.withColumn(
                "_spelling",
                cells.normalise_or_default(quoted(rule.column), MISSING_CATEGORY),
            )
            rows = normalised_df.filter(is_in("_spelling", allowed_values)).drop(
                "_spelling"
            )
    return rows


def parse_answers(rows: DataFrame, rules: Rules) -> DataFrame:
    """Apply the stateless rules: filter rows, normalise categories, and parse numeric and yes/no columns."""
    parsers = dict.fromkeys(rules.numbers, cells.number) | dict.fromkeys(
        rules.flags, cells.yes
    )
    parsed_cols = {name: parser(quoted(name)) for name, parser in parsers.items()}
    return fold(
        filter_allowed_values(rows, rules.categories), rules.categories
    ).withColumns(parsed_cols)


def collapsed_value(rule: CategoryRule) -> Column:
    """Map a rare ``value`` to ``rule.other``. Requires a count column ``n``, plus ``rank`` if ``keep_top`` is set."""
    keep_condition = f"n >= {rule.min_count}" + (
        f" AND rank <= {rule.keep_top}" if rule.keep_top is not None else ""
    )
    return expr(f"if({keep_condition}, value, {literal(rule.other)})")


def fit_category_collapse(counts: ValueCounts, rule: CategoryRule) -> Encoder:
    """Fit an encoder whose classes are the category values that remain after collapsing rare ones."""
    frequent_values = [
        (value, n) for value, n in counts.head.items() if n >= rule.min_count
    ]
    retained_counts = Counter(dict(frequent_values[: rule.keep_top]))
    if counts.is_complete or len(retained_counts) < len(counts.head):
        retained_counts[rule.other] += counts.total - retained_counts.total()
        return InlineEncoder.fit(retained_counts)

    counts_df = counts.table()
    if rule.keep_top is not None:
        counts_df = number_rows(counts_df, [desc("n"), "value"], into="rank").rows
    return TableEncoder.fit(
        counts_df.groupBy(collapsed_value(rule).alias("value")).agg(
            F.sum("n").alias("n")
        )
    )


def collapse_categories(
    rows: DataFrame, rule: CategoryRule, encoder: Encoder
) -> DataFrame:
    """Replace normalised values that are not among the encoder's classes with ``rule.other``."""
    return (
        rows if rule.other is None else encoder.restrict(rows, rule.column, rule.other)
    )


def drop_sparse_rows(
    rows: DataFrame, answer_cols: Sequence[str], max_share: float = 0.5
) -> DataFrame:
    """Add ``n_absent``, and drop rows in which more than ``max_share`` of the answers are missing or blank."""
    missing_count = expr(
        " + ".join(
            f"if({cells.is_non_blank_sql(quoted(name))}, 0, 1)" for name in answer_cols
        )
    )
    return computed_once(rows.withColumn("n_absent", missing_count)).filter(
        col("n_absent") <= max_share * len(answer_cols)
    )


def deduplicate_rows(
    rows: DataFrame, key: str, group_cols: Sequence[str], answer_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows within each ``group_cols`` group, keeping the row with the lowest ``key``.

    Answers are compared ignoring case, padding and missing-value markers. ``copies`` is the number of rows merged.
    Only candidate duplicates are shuffled, after map-side aggregation. The input is scanned three times, so pass a
    materialised table rather than an expensive query.
    """
    # Normalised text contains no lowercase letters, so "x" is a safe delimiter.
    row_text = concat_ws(
        "x", *(cells.normalise_or_default(quoted(name), "") for name in answer_cols)
    )
    candidates_df, unique_df = split_by_key_filter(
        rows,
        _find_candidate_duplicate_keys(
            rows, key, xxhash64(row_text, *map(quoted, group_cols))
        ),
        [quoted(key)],
    )

    # Group by a digest to keep sort keys short.
    grouped = candidates_df.groupBy(
        unhex(sha2(row_text, 256)), *map(quoted, group_cols)
    )
    min_key_row = expr(
        f"min_by(struct({', '.join(map(quoted, rows.columns))}), {quoted(key)}) AS survivor"
    )
    deduplicated_df = grouped.agg(min_key_row, count("*").alias("copies")).select(
        "survivor.*", "copies"
    )
    return deduplicated_df.union(unique_df.selectExpr("*", "1L AS copies"))


def _find_candidate_duplicate_keys(
    rows: DataFrame, key: str, row_hash: Column
) -> DataFrame:
    """Return the keys of all rows that share a hash with another row, plus any null keys."""
    hashes_df = materialize_as_parquet(
        rows.select(col(quoted(key)).alias("key"), row_hash.alias("hash"))
    )
    # Count null keys twice: deduplication never keeps such a row, so it must not be treated as unique.
    duplicate_hashes_df = (
        hashes_df.groupBy("hash")
        .agg(expr("sum(if(key IS NULL, 2, 1)) AS n"))
        .filter("n > 1")
    )
    return (
        Lookup(duplicate_hashes_df, ["hash"], is_from_rows=True)
        .attach(hashes_df, "left_semi")
        .select(col("key").alias(key))
    )


def fill_with_mean_and_mode(
    rows: DataFrame, categories: Sequence[CategoryRule], numeric_cols: Sequence[str]
) -> DataFrame:
    """Impute missing values in raw columns with the mean or the normalised mode; ``n_gaps`` counts them per row."""
    category_cols = [rule.column for rule in categories]
    parsed_df = fold(rows, categories, missing="").withColumns(
        {name: cells.number(quoted(name)) for name in numeric_cols}
    )
    stats = profile(parsed_df, category_cols, numeric_cols)
    fill_values = {
        name: next(filter(None, counts.head), None)
        for name, counts in stats.texts.items()
    }
    fill_values |= {
        name: summary.mean if summary.n else None
        for name, summary in stats.numbers.items()
    }
    missing_conditions = {name: f"{quoted(name)} = ''" for name in category_cols} | {
        name: f"{quoted(name)} IS NULL" for name in numeric_cols
    }
    imputed_cols = {
        name: expr(f"if({is_missing}, {literal(fill_values[name])}, {quoted(name)})")
        for name, is_missing in missing_conditions.items()
    }
    return parsed_df.withColumns(
        {
            **imputed_cols,
            "n_gaps": expr(
                " + ".join(
                    f"int({is_missing})" for is_missing in missing_conditions.values()
                )
            ),
        }
    )


def winsorise(
    rows: DataFrame, column: str, tail: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Add ``winsorised``, the value clipped to the exact ``tail`` and ``1 - tail`` quantiles, and ``is_outlier``."""
    column = quoted(column)
    low, high = map(literal, compute_histogram(rows, column).quantiles(tail, 1 - tail))
    return rows.selectExpr(
        "*",
        f"CASE WHEN {column} < {low} THEN {low} WHEN {column} > {high} THEN {high} ELSE {column} END AS winsorised",
        f"{column} < {low} OR {column} > {high} AS is_outlier",
    )
