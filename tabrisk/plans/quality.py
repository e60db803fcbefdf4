"""Data quality jobs that profile the raw survey and audit the effects of cleaning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    isnull,
    lit,
    when,
)

from tabrisk.errors import TabriskError
from tabrisk.frames import count_rows, create_local_df, named
from tabrisk.functions import cells
from tabrisk.functions.literals import is_in
from tabrisk.operators import cleaning
from tabrisk.operators.labelling import derive_flags
from tabrisk.operators.ordering import number_rows
from tabrisk.plans.inputs import load_filtered_records, prepare_survey
from tabrisk.sellers import (
    ANSWER_COLUMNS,
    SELF_REPORTED_FLAGS,
    FEATURES,
    GENDER,
    NATIONALITY,
    PRODUCT,
    RULES,
)
from tabrisk.sources.tables import read_table

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.1%.
_REGISTER_BITS = 13
# The error of a frequent-items sketch is at most 4 / counters of the row count. Allocating this many counters per
# potentially frequent item keeps the error below a tenth of min_share. Spark allows at most one million counters.
_COUNTERS_PER_ITEM = 50
_MAX_COUNTERS = 1_000_000


def category_collapse_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every category value, and map it to its result under the top-five and minimum-count rules."""
    filtered_df = load_filtered_records(
        spark, data_dir, NATIONALITY.column, PRODUCT.column
    )
    counts_df = count_rows(
        filtered_df.unpivot([], FEATURES.categories, "field", "value"), "field", "value"
    )
    ranked_df = number_rows(
        counts_df, [desc("n"), "value"], into="rank", by="field"
    ).rows
    collapse_exprs = (
        when(col("field") == rule.column, cleaning.collapsed_value(rule))
        for rule in RULES.categories
    )
    return ranked_df.withColumn("cleaned", coalesce(*collapse_exprs))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped and values overwritten by each cleaning rule, per municipality."""
    encoders = prepare_survey(spark, data_dir, *FEATURES.categories).encoders
    df = cleaning.fold(read_table(spark, data_dir, "survey_records"), RULES.categories)
    for rule in (PRODUCT, NATIONALITY):
        df = df.withColumn(f"folded_{rule.column}", col(rule.column))
        df = cleaning.collapse_categories(df, rule, encoders[rule.column])
    change_exprs = {
        "n_product_collapsed": f"int({PRODUCT.column} != folded_{PRODUCT.column})",
        "n_nationality_collapsed": f"int({NATIONALITY.column} != folded_{NATIONALITY.column})",
        "n_age_imputed": "int(edad IS NULL)",
        "n_flags_defaulted": " + ".join(
            f"int({flag} IS NULL)" for flag in SELF_REPORTED_FLAGS
        ),
    }
    agg_exprs = {
        name: f"sum(if(kept, {expr}, 0))" for name, expr in change_exprs.items()
    }
    return (
        df.withColumns(
            {"kept": is_in(GENDER.column, GENDER.allowed), "edad": cells.number("edad")}
        )
        .withColumns({flag: cells.parse_yes_no(flag) for flag in SELF_REPORTED_FLAGS})
        .groupBy("municipio_id")
        .agg(*named(n_rows="count(*)", n_dropped="count_if(NOT kept)", **agg_exprs))
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values and cardinality of each answer column, to decide what to impute and what to drop."""
    unpivoted_df = read_table(spark, data_dir, "survey_records").unpivot(
        [], ANSWER_COLUMNS, "field", "cell"
    )
    counts_df = count_rows(
        unpivoted_df, "field", cells.normalise_or_default("cell", None).alias("value")
    )
    zero_counts_df = create_local_df(
        spark,
        [(name, None, 0) for name in ANSWER_COLUMNS],
        "field STRING, value STRING, n BIGINT",
    )
    mode_expr = "min(if(value != '', struct(-n AS minus_n, value), NULL))"
    agg_exprs = named(
        n_rows="sum(n)",
        n_missing="sum(if(value IS NULL, n, 0))",
        n_blank="sum(if(value = '', n, 0))",
        missing_share="try_divide(sum(if(value != '', 0, n)), sum(n))",
        n_distinct="count_if(value != '')",
        top_value=f"{mode_expr}.value",
        top_count=f"coalesce(-{mode_expr}.minus_n, 0)",
    )
    return counts_df.unionByName(zero_counts_df).groupBy("field").agg(*agg_exprs)


def older_adult_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose declared older-adult flag is overwritten by the age rule, with the reason."""
    preprocessor = prepare_survey(spark, data_dir, "edad", "adulto_mayor")
    reason = (
        when(isnull("edad"), "age_imputed")
        .when(col("edad") == RULES.threshold.above, "age_60")
        .otherwise("contradiction")
    )
    return (
        preprocessor.parsed.withColumns(
            {"reason": reason, "declared": cells.parse_yes_no("adulto_mayor")}
        )
        .withColumn("edad", coalesce("edad", lit(preprocessor.medians["edad"])))
        .withColumn("derived", derive_flags(preprocessor.rules)["adulto_mayor"])
        .filter("declared != derived")
        .select("record_id", "municipio_id", "edad", "declared", "derived", "reason")
    )


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products, nationalities and product details per municipality."""
    columns = {
        "n_products": PRODUCT.column,
        "n_nationalities": NATIONALITY.column,
        "n_details": "detalle_del_producto",
    }
    # The sketch ignores empty strings, so blank values are excluded just like nulls.
    sketches = (
        hll_sketch_agg(cells.normalise_or_default(column, None), _REGISTER_BITS).alias(
            name
        )
        for name, column in columns.items()
    )
    # Union each sketch with itself so that the estimate depends only on the values seen, not on their order.
    estimates = named(
        **{name: f"hll_sketch_estimate(hll_union({name}, {name}))" for name in columns}
    )
    return (
        read_table(spark, data_dir, "survey_records")
        .groupBy("municipio_id")
        .agg(count("*").alias("n_rows"), *sketches)
        .select("municipio_id", "n_rows", *estimates)
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find every product sold by at least ``min_share`` of sellers, using a frequent-items sketch sized to match."""
    if not _COUNTERS_PER_ITEM / _MAX_COUNTERS <= min_share <= 1:
        raise TabriskError(
            f"no sketch can serve a share of {min_share}; category_collapse_map counts exactly"
        )
    n_counters = math.ceil(_COUNTERS_PER_ITEM / min_share)
    top_k_expr = (
        f"approx_top_k({PRODUCT.column}, {n_counters}, {n_counters}) AS frequent"
    )
    top_k_df = load_filtered_records(spark, data_dir, PRODUCT.column).selectExpr(
        top_k_expr, "count(*) AS n_total"
    )
    estimates_df = top_k_df.selectExpr(
        f"inline(frequent) AS ({PRODUCT.column}, n_estimate)", "n_total"
    )
    return estimates_df.filter(
        col("n_estimate") >= (min_share - 4 / n_counters) * col("n_total")
    )
