"""Descriptive reports on the surveyed sellers."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, first, lit, try_divide

from tabrisk.frames import build_schema_ddl, count_rows, create_local_df, named, sums
from tabrisk.functions import cells
from tabrisk.functions.literals import literal, stack_rows
from tabrisk.operators import labelling
from tabrisk.operators.metrics import ConfusionMatrix
from tabrisk.operators.ordering import top_per_group
from tabrisk.operators.profiling import QUARTILES, Histogram, compute_histogram
from tabrisk.operators.segments import with_segments
from tabrisk.plans.inputs import (
    prepare_aggregated_survey,
    load_filtered_records,
    prepare_survey,
)
from tabrisk.rules import HIGH, LEVEL_COLUMN, LEVELS
from tabrisk.sellers import (
    FEATURES,
    GENDER,
    LEVEL_INPUT_COLUMNS,
    MONTHS,
    PRODUCT,
    RULES,
)
from tabrisk.sources.releases import new_release
from tabrisk.sources.tables import read_table

CHARTS = {
    LEVEL_COLUMN: LEVELS,
    "genero": GENDER.allowed,
    "pertenece_asociacion": (0, 1),
    "lgbtiq": (0, 1),
    "discapacidad": (0, 1),
}

_IS_HIGH = f"{LEVEL_COLUMN} = '{HIGH}'"


def _count_sellers_where(condition: str) -> str:
    """Return a SQL aggregate that sums the pre-aggregated count ``n`` over rows matching ``condition``."""
    return f"coalesce(sum(if({condition}, n, 0)), 0)"


def publish_survey_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sellers by level, gender, association, LGBTIQ+ identity and disability. Writes one table per chart."""
    survey = prepare_aggregated_survey(
        spark, data_dir, *LEVEL_INPUT_COLUMNS, "pertenece_asociacion", "lgbtiq"
    )
    field_values = [
        (field, value) for field, values in CHARTS.items() for value in values
    ]
    count_exprs = (
        _count_sellers_where(f"{field} = {literal(value)}")
        for field, value in field_values
    )
    counts = survey.labelled().selectExpr(*count_exprs).head()
    rows = [(field, str(value), n) for (field, value), n in zip(field_values, counts)]
    report_df = create_local_df(spark, rows, "field STRING, value STRING, n BIGINT")
    report_df = report_df.withColumn(
        "share", try_divide("n", lit(survey.profile.total))
    )
    with new_release(spark, out_dir) as release:
        release.write(
            **{chart: report_df.filter(col("field") == chart) for chart in CHARTS}
        )
    return report_df


def _summary_stats(hist: Histogram) -> tuple:
    if not hist.n:
        return (0, *[None] * 7)
    std = math.sqrt(hist.variance * hist.n / (hist.n - 1)) if hist.n > 1 else None
    return (
        hist.n,
        hist.mean,
        std,
        hist.bins[0].low,
        *hist.quantiles(*QUARTILES),
        hist.bins[-1].high,
    )


def describe_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for age before and after median imputation."""
    raw_hist = compute_histogram(load_filtered_records(spark, data_dir, "edad"), "edad")
    rows = [
        ("raw", *_summary_stats(raw_hist)),
        ("imputed", *_summary_stats(raw_hist.filled(raw_hist.median()))),
    ]
    stats_ddl = build_schema_ddl(
        "DOUBLE", ("mean_age", "std_age", "min_age", "p25", "p50", "p75", "max_age")
    )
    return create_local_df(spark, rows, f"stage STRING, n BIGINT, {stats_ddl}")


def age_histogram(
    spark: SparkSession, data_dir: str, edges: range = range(0, 101, 10)
) -> DataFrame:
    """Count sellers by age bin. The first and last bins are open-ended."""
    cumulative_counts_sql = ", ".join(
        _count_sellers_where(f"edad < {edge}") for edge in edges
    )
    total_sql = _count_sellers_where("edad IS NOT NULL")
    bins = [
        (str(i), literal(low), literal(high), f"below[{i + 1}] - below[{i}]")
        for i, (low, high) in enumerate(pairwise([None, *edges, None]))
    ]
    return (
        prepare_aggregated_survey(spark, data_dir, "edad")
        .cleaned.agg(
            *named(
                below=f"array(0, {cumulative_counts_sql}, {total_sql})", total=total_sql
            )
        )
        .select(stack_rows(bins, ["bin", "bin_lo", "bin_hi", "n"]), "total")
        .withColumn("share", try_divide("n", "total"))
        .drop("total")
    )


def approx_age_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate each municipality's age quartiles, with a relative rank error of at most 1/``accuracy``."""
    quartiles_sql = f"percentile_approx(edad, array(0.25, 0.5, 0.75), {accuracy})"
    return (
        load_filtered_records(spark, data_dir, "edad")
        .groupBy("municipio_id")
        .agg(
            *named(
                n="count(edad)",
                min_age="min(edad)",
                q=quartiles_sql,
                max_age="max(edad)",
            )
        )
        .filter("n > 0")
        .selectExpr(
            "municipio_id",
            "n",
            "min_age",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
            "max_age",
        )
    )


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each municipality's registrations by filing month. Unparseable months are reported as month 0."""
    month = cells.ordinal("mes_de_radicacion", MONTHS).alias("month_no")
    # After aggregation, each window partition has at most 13 rows.
    return count_rows(
        read_table(spark, data_dir, "survey_records"), "municipio_id", month
    ).selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY municipio_id ORDER BY month_no) AS running_n",
        "n / sum(n) OVER (PARTITION BY municipio_id) AS share",
    )


def top_products_by_municipality(
    spark: SparkSession, data_dir: str, k: int = PRODUCT.keep_top
) -> DataFrame:
    """Return the top ``k`` products in each municipality by number of sellers."""
    counts_df = count_rows(
        load_filtered_records(spark, data_dir, PRODUCT.column),
        "municipio_id",
        PRODUCT.column,
    )
    totals_df = counts_df.groupBy("municipio_id").agg(F.sum("n").alias("total"))
    return (
        top_per_group(counts_df, ["municipio_id"], [desc("n"), PRODUCT.column], k)
        .join(totals_df, "municipio_id")
        .selectExpr("municipio_id", "rank", PRODUCT.column, "n", "n / total AS share")
    )


def vulnerability_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vulnerability by municipality, by province and overall, to show where aid is needed most."""
    labelled_df = prepare_aggregated_survey(
        spark, data_dir, "municipio_id", *LEVEL_INPUT_COLUMNS
    ).labelled()
    agg_exprs = named(
        n="sum(n)", n_alto=_count_sellers_where(_IS_HIGH), points="sum(n * score)"
    )
    municipality_totals_df = labelled_df.groupBy("municipio_id").agg(*agg_exprs)
    # A placeholder row makes the rollup emit a grand total even when every record is filtered out.
    placeholder_df = create_local_df(
        spark,
        [(None, 0, 0, 0)],
        build_schema_ddl("BIGINT", municipality_totals_df.columns),
    )
    scope = expr(
        "CASE grouping_id() WHEN 0 THEN 'municipio' WHEN 1 THEN 'provincia' ELSE 'all' END AS scope"
    )
    ratios = named(
        alto_share="try_divide(n_alto, n)", mean_score="try_divide(points, n)"
    )
    return (
        municipality_totals_df.unionByName(placeholder_df)
        .join(read_table(spark, data_dir, "municipalities"), "municipio_id", "left")
        .rollup("provincia", "municipio_id")
        .agg(scope, *sums("n", "n_alto", "points"))
        .filter("n > 0 OR scope = 'all'")
        .select("scope", "provincia", "municipio_id", "n", "n_alto", *ratios)
    )


def vulnerability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seller counts and vulnerability by gender, nationality and product, with all subtotals."""
    labelled_df = prepare_aggregated_survey(
        spark, data_dir, *FEATURES.categories, *LEVEL_INPUT_COLUMNS
    ).labelled()
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    return (
        labelled_df.groupBy(*FEATURES.categories)
        .agg(
            *named(
                n="sum(n)", n_alto=_count_sellers_where(_IS_HIGH), years="sum(n * edad)"
            )
        )
        .cube(*FEATURES.categories)
        .agg(*sums("n", "n_alto", "years"))
        .selectExpr(
            *FEATURES.categories,
            "n",
            "n_alto",
            "n_alto / n AS alto_share",
            "years / n AS mean_age",
        )
    )


def compare_score_rules(
    spark: SparkSession, data_dir: str, extra_flag: str = "lgbtiq"
) -> DataFrame:
    """Cross-tabulate sellers by their current level and their level if ``extra_flag`` were added to the score."""
    labelled_df = prepare_aggregated_survey(
        spark, data_dir, *LEVEL_INPUT_COLUMNS, extra_flag
    ).labelled()
    rescored_df = labelled_df.withColumn("wider_score", col("score") + col(extra_flag))
    threshold = compute_histogram(rescored_df, "wider_score", weight="n").median()
    relabelled_df = rescored_df.withColumn(
        "wider_nivel", labelling.level("wider_score", [threshold])
    )
    confusion_matrix = ConfusionMatrix(prediction="wider_nivel")
    return confusion_matrix.matrix(relabelled_df.agg(*confusion_matrix.counts("n")))


def _describe_segments(sellers_df: DataFrame) -> DataFrame:
    stats_df = sellers_df.groupBy("segment").agg(
        *named(
            n="count(*)",
            alto_share=f"avg(int({_IS_HIGH}))",
            typical_age="percentile_approx(edad, 0.5)",
        ),
        *(avg(flag).alias(f"{flag}_share") for flag in FEATURES.flags),
    )
    modes_df = (
        sellers_df.unpivot("segment", FEATURES.categories, "field", "value")
        .transform(count_rows, "segment", "field", "value")
        .transform(top_per_group, ["segment", "field"], [desc("n"), "value"], 1)
        .groupBy("segment")
        .pivot("field", list(FEATURES.categories))
        .agg(first("value"))
    )
    return stats_df.join(modes_df, "segment")


def segment_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster sellers into ``k`` segments with similar features, to guide support programmes.

    Writes ``sellers`` with the assignments, and ``segments`` with each segment's size, typical values and flag rates.
    """
    segmented_df = with_segments(
        prepare_survey(spark, data_dir, *RULES.columns), FEATURES, k
    )
    with new_release(spark, out_dir) as release:
        release.write(
            sellers=segmented_df.select(
                "record_id", "municipio_id", "segment", *FEATURES.names, LEVEL_COLUMN
            )
        )
        release.write(segments=_describe_segments(release.read("sellers")))
    return release.read("sellers")
