"""Per-group cleaning and labelling, using each group's own top values and medians.

The statistics come from a single aggregation and stay in lookup tables that are joined back to the rows. The rows
themselves are never collected by group.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, desc, expr

from tabrisk.frames import count_rows, named, sums
from tabrisk.functions.literals import literal, quoted, stack_rows
from tabrisk.operators import cleaning
from tabrisk.operators.labelling import with_possible_scores, with_score
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.ordering import medians, top_per_group
from tabrisk.rules import HIGH, LEVEL_COLUMN, LOW, CategoryRule, Rules
from tabrisk.session import run_concurrently
from tabrisk.sources.storage import checkpoint_to_storage


def _count_values(parsed_df: DataFrame, rules: Rules, group: str) -> DataFrame:
    """Count, per group, the values of each collapsible category and of the numeric column with its possible scores."""
    numeric_col = rules.threshold.column
    columns = ["field", "text", "number", "score", "raised_score"]
    collapsible_cols = (rule.column for rule in rules.categories if rule.other)
    unpivot_rows = [
        (literal(name), quoted(name), "NULL", "NULL", "NULL")
        for name in collapsible_cols
    ]
    unpivot_rows.append(
        (literal(numeric_col), "NULL", quoted(numeric_col), "score", "raised_score")
    )
    return count_rows(
        with_possible_scores(parsed_df, rules).select(
            group, stack_rows(unpivot_rows, columns)
        ),
        group,
        *columns,
    )


def _filter_by_field(counts: DataFrame, field_name: str) -> DataFrame:
    return counts.filter(col("field") == field_name)


def _build_group_stats_lookup(counts: DataFrame, rules: Rules, group: str) -> Lookup:
    """Build a lookup of each group's numeric median (``_fill``), median score (``_cut``) and top category values."""
    numeric_counts_df = _filter_by_field(counts, rules.threshold.column)
    non_null_counts_df = (
        numeric_counts_df.filter("number IS NOT NULL")
        .groupBy(group, "number")
        .agg(*sums("n"))
    )
    score_sql = f"if(_fill > {literal(rules.threshold.above)}, raised_score, score)"
    stats_df = (
        numeric_counts_df.groupBy(group, "score", "raised_score")
        .agg(*sums("n"))
        .join(
            medians(non_null_counts_df, [group], "number").withColumnRenamed(
                "median", "_fill"
            ),
            group,
            "left",
        )
        # Each group has only a few distinct scores, so Spark's built-in exact percentile is safe here.
        .groupBy(group, "_fill")
        .agg(*named(_cut=f"percentile({score_sql}, 0.5, n)", n="sum(n)"))
    )
    for rule in rules.categories:
        if rule.keep_top is not None:
            top_values_df = top_per_group(
                _filter_by_field(counts, rule.column),
                [group],
                [desc("n"), "text"],
                rule.keep_top,
            )
            stats_df = stats_df.join(
                top_values_df.groupBy(group).agg(
                    collect_list("text").alias(f"_top_{rule.column}")
                ),
                group,
                "left",
            )
    return Lookup(stats_df, [group])


def _build_frequent_values_lookup(
    counts: DataFrame, rule: CategoryRule, group: str
) -> Lookup:
    frequent_df = _filter_by_field(counts, rule.column).filter(
        col("n") >= rule.min_count
    )
    return Lookup(
        frequent_df.select(
            group, *named(**{rule.column: "text"}, _frequent="true"), "n"
        ),
        [group, rule.column],
    )


def _collapse_unless(
    df: DataFrame, rule: CategoryRule, keep_condition: str
) -> DataFrame:
    return df.withColumn(
        rule.column,
        expr(f"if({keep_condition}, {quoted(rule.column)}, {literal(rule.other)})"),
    )


def label_within_groups(records_df: DataFrame, rules: Rules, group: str) -> DataFrame:
    """Filter, clean, score and label the records separately for each value of the non-null column ``group``."""
    rules = rules.restricted_to(records_df.columns)
    df = cleaning.parse_answers(records_df, rules)
    counts = checkpoint_to_storage(_count_values(df, rules, group))
    min_count_rules = [rule for rule in rules.categories if rule.min_count > 1]
    stats_lookup, *frequent_lookups = run_concurrently(
        records_df.sparkSession,
        partial(_build_group_stats_lookup, counts, rules, group),
        *(
            partial(_build_frequent_values_lookup, counts, rule, group)
            for rule in min_count_rules
        ),
    )

    for rule, lookup in zip(min_count_rules, frequent_lookups):
        df = _collapse_unless(lookup.attach(df), rule, "_frequent").drop("_frequent")
    df = stats_lookup.attach(df)
    for rule in rules.categories:
        if rule.keep_top is not None:
            top_values_col = quoted(f"_top_{rule.column}")
            df = _collapse_unless(
                df, rule, f"array_contains({top_values_col}, {quoted(rule.column)})"
            )
    numeric_col = rules.threshold.column
    return (
        with_score(
            df.withColumn(numeric_col, coalesce(quoted(numeric_col), "_fill")), rules
        )
        .withColumn(LEVEL_COLUMN, expr(f"if(score > _cut, '{HIGH}', '{LOW}')"))
        .drop("_fill", "_cut", *(f"_top_{rule.column}" for rule in rules.categories))
    )
