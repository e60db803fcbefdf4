"""Jobs that fit logistic regression models to the labels assigned by caseworkers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from tabrisk.frames import computed_once, create_local_df, named
from tabrisk.functions import arithmetic
from tabrisk.operators import logistic, tuning
from tabrisk.operators.logistic import ModelSpec
from tabrisk.operators.metrics import ConfusionMatrix
from tabrisk.operators.newton import Penalty
from tabrisk.operators.one_hot import OneHotLayout
from tabrisk.operators.scoring import ModelBundle, with_verdict
from tabrisk.operators.splitting import assign_ordered_folds, validate_class_counts
from tabrisk.plans.inputs import cases, load_encoded_cases
from tabrisk.rules import HIGH, LEVEL_COLUMN, LOW, MIDDLE
from tabrisk.sellers import FEATURES
from tabrisk.sources.bundles import BundleStore
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import checkpoint_to_storage


def _fit_weights(spark: SparkSession, data_dir: str, penalty: Penalty) -> DataFrame:
    cases_df, _, counts = load_encoded_cases(spark, data_dir)
    validate_class_counts(counts)
    (model,) = logistic.fit(cases_df, FEATURES.names, [ModelSpec(penalty)])
    weights = [*zip(FEATURES.names, model.weights), ("intercept", model.intercept)]
    return create_local_df(spark, weights, "term STRING, weight DOUBLE").withColumn(
        "objective", lit(model.objective)
    )


def fit_logistic_l2(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit an L2-regularised model on all cases and return its weights."""
    return _fit_weights(spark, data_dir, Penalty(c, "l2"))


def fit_logistic_l1(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Fit an L1-regularised model on all cases and return its weights, which are exactly 0 for dropped features."""
    return _fit_weights(spark, data_dir, Penalty(c, "l1"))


def grid_search_cv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_as: str = "tuned",
) -> DataFrame:
    """Evaluate eight penalties with five-fold cross-validation and save the best model, refitted on all cases.

    Writes ``candidates`` and ``fold_scores``.
    """
    cases_df, encoding, counts = load_encoded_cases(spark, data_dir)
    validate_class_counts(counts)
    search = tuning.grid_search(
        assign_ordered_folds(cases_df, "case_id"), FEATURES.names
    )
    with new_release(spark, out_dir) as release:
        release.write(**search.tables(spark))
    BundleStore(spark, release.folder).save(
        save_as, ModelBundle.of(encoding, search.best.refit)
    )
    return release.read("candidates")


def fit_three_level_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a one-vs-rest classifier for the three-level label and score every case.

    Writes ``confusion_matrix`` and ``class_report``.
    """
    label_column = "nivel_tres"
    levels = (LOW, MIDDLE, HIGH)
    cases_df, _, counts = load_encoded_cases(spark, data_dir, label_column, levels)
    validate_class_counts(counts, levels)
    models = logistic.fit(
        cases_df,
        FEATURES.names,
        [ModelSpec(positive=f"{label_column} = '{level}'") for level in levels],
    )

    prob_columns = [f"p_{level.lower()}" for level in levels]
    margins = (
        model.margin(FEATURES.names).alias(column)
        for column, model in zip(prob_columns, models)
    )
    argmax_branches = " ".join(
        f"WHEN {column} THEN '{level}'"
        for level, column in sorted(zip(levels, prob_columns))
    )
    scored_df = (
        computed_once(cases_df.select("case_id", label_column, *margins))
        .withColumns({column: arithmetic.sigmoid(column) for column in prob_columns})
        .selectExpr(
            "case_id",
            label_column,
            *(
                f"{column} / ({' + '.join(prob_columns)}) AS {column}"
                for column in prob_columns
            ),
        )
        .withColumn(
            "prediction",
            expr(f"CASE greatest({', '.join(prob_columns)}) {argmax_branches} END"),
        )
    )
    confusion = ConfusionMatrix(levels, truth=label_column)
    confusion_counts = confusion.tally(scored_df)
    with new_release(spark, out_dir) as release:
        release.write(
            confusion_matrix=confusion.matrix(confusion_counts),
            class_report=confusion.report(confusion_counts),
        )
    return scored_df


def fit_one_hot_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a model on one-hot encoded categories, so the order of category codes has no effect. Writes ``weights``."""
    cases_df, encoding, _ = load_encoded_cases(spark, data_dir)
    model = OneHotLayout(encoding.encoders).fit(
        cases_df, [FEATURES.number, *FEATURES.flags]
    )
    with new_release(spark, out_dir) as release:
        release.write(weights=model.weights)
    return with_verdict(model.rows, col("margin")).select(
        "case_id", LEVEL_COLUMN, "p_bajo", "prediction"
    )


def fit_per_municipality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one model per municipality with at least two cases of each level. Writes the others to ``skipped``."""
    cases_df = load_encoded_cases(spark, data_dir).rows
    count_exprs = named(
        n="count(*)",
        n_alto=f"count_if({LEVEL_COLUMN} = '{HIGH}')",
        n_bajo=f"count_if({LEVEL_COLUMN} = '{LOW}')",
    )
    group_sizes_df = checkpoint_to_storage(
        cases(spark, data_dir).groupBy("municipio_id").agg(*count_exprs)
    )
    group_sizes_df = group_sizes_df.withColumn(
        "is_wanted", least("n_alto", "n_bajo") >= 2
    )
    with new_release(spark, out_dir) as release:
        release.write(skipped=group_sizes_df.filter("NOT is_wanted").drop("is_wanted"))
    models_df = logistic.fit_per_group(
        cases_df, FEATURES.names, "municipio_id", group_sizes_df
    )
    return models_df.withColumnRenamed("n", "n_cases")
