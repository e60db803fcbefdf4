"""Jobs that split and oversample the caseworker-labelled cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabrisk.frames import count_rows
from tabrisk.operators.neighbours import NEIGHBOURS, find_nearest_neighbours
from tabrisk.operators.oversampling import ClassImbalance, synthesise_minority
from tabrisk.operators.splitting import (
    N_FOLDS,
    class_counts,
    assign_ordered_folds,
    random_split,
)
from tabrisk.plans.inputs import cases, load_encoded_cases
from tabrisk.rules import LEVEL_COLUMN, SEED
from tabrisk.sellers import FEATURES
from tabrisk.sources.releases import new_release


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out a random 20% of the cases as a test set, preserving the class proportions exactly.

    Writes ``cases``, partitioned by split, and ``class_counts``.
    """
    split = random_split(cases(spark, data_dir), ["case_id"], seed=seed)
    with new_release(spark, out_dir) as release:
        release.write_partitioned("cases", split.rows.drop("fold"), "split")
        release.write(
            class_counts=count_rows(release.read("cases"), "split", LEVEL_COLUMN)
        )
    return release.read("cases").select("case_id", LEVEL_COLUMN, "split")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = N_FOLDS
) -> DataFrame:
    """Assign the cases to stratified cross-validation folds in ``case_id`` order."""
    return assign_ordered_folds(
        cases(spark, data_dir).select("case_id", LEVEL_COLUMN), "case_id", folds
    )


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    tolerated_share: float = 0.0,
) -> DataFrame:
    """Find each minority case's ``k`` nearest neighbours within its class, as used for oversampling."""
    cases_df, encoding, label_counts = load_encoded_cases(spark, data_dir)
    minority_df = cases_df.filter(
        col(LEVEL_COLUMN) == ClassImbalance.of(label_counts).level
    )
    neighbours_df = find_nearest_neighbours(
        minority_df,
        *encoding.coordinates,
        tie_break="case_id",
        k=k,
        named_by="case_id",
        tolerated_share=tolerated_share
    )
    pairs_df = neighbours_df.selectExpr(
        "id AS case_id", "posexplode(neighbours) AS (place, neighbour)"
    )
    return pairs_df.selectExpr(
        "case_id",
        "place + 1 AS rank",
        "neighbour.id AS neighbour_id",
        "neighbour.distance",
    )


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find approximate nearest neighbours, limiting the most expensive 10% of cases to a search of their own block."""
    return minority_neighbours(spark, data_dir, k, tolerated_share=0.1)


def oversample_minority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Balance the classes by oversampling the minority class, and return the synthetic rows.

    Writes the union of real and synthetic rows as ``balanced``, and ``class_counts`` before and after oversampling.
    """
    cases_df, encoding, label_counts = load_encoded_cases(spark, data_dir)
    synthetic_df = synthesise_minority(
        cases_df, encoding, ClassImbalance.of(label_counts), "case_id", seed
    )
    real_df = cases_df.selectExpr(
        "case_id", "false AS is_synthetic", LEVEL_COLUMN, *FEATURES.names
    )
    flagged_synthetic_df = synthetic_df.withColumn("is_synthetic", lit(True))
    with new_release(spark, out_dir) as release:
        release.write(
            balanced=real_df.unionByName(flagged_synthetic_df, allowMissingColumns=True)
        )
        balanced_df = release.read("balanced")
        release.write(
            class_counts=class_counts(
                {"before": balanced_df.filter("NOT is_synthetic"), "after": balanced_df}
            )
        )
    return balanced_df.filter("is_synthetic").select(*synthetic_df.columns)
