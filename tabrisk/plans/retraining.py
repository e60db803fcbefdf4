"""Jobs that train on caseworker-labelled cases and evaluate on held-out data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabrisk.frames import named, union_all
from tabrisk.functions import arithmetic
from tabrisk.functions.literals import literal
from tabrisk.operators import logistic, scoring, tuning
from tabrisk.operators.encoding import FeatureEncoding, normalise_inputs
from tabrisk.operators.evaluation import measure_groups
from tabrisk.operators.logistic import ModelSpec
from tabrisk.operators.metrics import CONFUSION_MATRIX, METRIC_NAMES
from tabrisk.operators.oversampling import (
    ClassImbalance,
    synthesise_minority,
    synthesise_minority_per_sample,
)
from tabrisk.operators.scoring import ModelBundle
from tabrisk.operators.splitting import N_FOLDS, random_split
from tabrisk.plans.inputs import cases, load_encoded_cases, load_bundle
from tabrisk.rules import LEVEL_COLUMN
from tabrisk.sellers import FEATURES
from tabrisk.session import run_concurrently
from tabrisk.sources.bundles import SERVED_BUNDLE_NAME, BundleStore
from tabrisk.sources.releases import new_release
from tabrisk.sources.storage import resolve_output_dir, checkpoint_to_storage


def train_without_leakage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_as: str = "cases",
) -> DataFrame:
    """Tune a model on the cases without leaking test or validation rows into encoding or oversampling.

    Each fold and the final refit is encoded and oversampled independently. Neighbour search and fitting
    are still batched across the six training sets. Writes ``candidates`` and ``fold_scores``.
    """
    split = random_split(
        cases(spark, data_dir).withColumns(normalise_inputs(FEATURES)),
        ["case_id"],
        N_FOLDS,
    )
    train_df = checkpoint_to_storage(
        split.train.select("case_id", *FEATURES.names, LEVEL_COLUMN, "fold")
    )

    # Sample i holds out fold i. The last sample matches no fold, so it is the full training set.
    sample_ids = range(N_FOLDS + 1)
    encodings = run_concurrently(
        spark,
        *(
            partial(FeatureEncoding.fit, train_df.filter(f"fold != {i}"), FEATURES)
            for i in sample_ids
        ),
    )
    encoded_df = union_all(
        encodings[i].apply(train_df).withColumn("sample", lit(i)) for i in sample_ids
    )
    real_df = encoded_df.filter("fold != sample")
    validation_df = encoded_df.filter("fold = sample")
    imbalances = {i: ClassImbalance.of(split.counts_without(i)) for i in sample_ids}
    synthetic_df = synthesise_minority_per_sample(
        real_df, encodings[-1], imbalances, tie_break="case_id"
    )
    balanced_df = real_df.unionByName(synthetic_df, allowMissingColumns=True)
    search = tuning.grid_search_on_samples(balanced_df, validation_df, FEATURES.names)

    encoding, model = encodings[-1], search.best.refit
    with new_release(spark, out_dir) as release:
        release.write(**search.tables(spark))
    BundleStore(spark, release.folder).save(save_as, ModelBundle.of(encoding, model))
    scored_df = scoring.with_verdict(
        encoding.apply(split.rows), model.margin(FEATURES.names)
    )
    return scored_df.select("case_id", LEVEL_COLUMN, "split", "p_bajo", "prediction")


def oversampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of models trained with and without oversampling on the same split."""
    cases_df, encoding, label_counts = load_encoded_cases(spark, data_dir)
    split = random_split(cases_df, ["case_id"])
    imbalance = ClassImbalance.of(split.train_counts)
    synthetic_df = synthesise_minority(split.train, encoding, imbalance, "case_id")
    balanced_df = split.train.unionByName(synthetic_df, allowMissingColumns=True)

    n_real = sum(split.train_counts.values())
    train_sizes = {"plain": n_real, "oversampled": n_real + imbalance.shortfall}
    models = logistic.fit(
        balanced_df,
        FEATURES.names,
        [ModelSpec(among="synthetic_no IS NULL"), ModelSpec()],
    )
    minority_label = ClassImbalance.of(label_counts).level
    return (
        split.test.withColumns(
            {
                variant: model.margin(FEATURES.names)
                for variant, model in zip(train_sizes, models)
            }
        )
        .unpivot(LEVEL_COLUMN, list(train_sizes), "variant", "margin")
        .transform(scoring.with_verdict, col("margin"))
        .transform(measure_groups, ["variant"])
        .selectExpr(
            "variant",
            f"bigint({literal(train_sizes)}[variant]) AS n_train",
            f"{CONFUSION_MATRIX.total} AS n_test",
            f"{CONFUSION_MATRIX.measure('precision', minority_label)} AS minority_precision",
            f"{CONFUSION_MATRIX.measure('recall', minority_label)} AS minority_recall",
            f"{CONFUSION_MATRIX.weighted('f1')} AS weighted_f1",
            "auc",
        )
    )


def _test_metrics(margins_df: DataFrame, model_names: list[str]) -> DataFrame:
    weighted_metrics = {
        f"weighted_{name}": CONFUSION_MATRIX.weighted(name) for name in METRIC_NAMES
    }
    return (
        margins_df.unpivot(LEVEL_COLUMN, model_names, "model", "margin")
        .withColumn("prediction", scoring.prediction("margin"))
        .groupBy("model")
        .agg(*CONFUSION_MATRIX.counts())
        .select("*", *named(accuracy=CONFUSION_MATRIX.accuracy, **weighted_metrics))
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | ModelBundle = SERVED_BUNDLE_NAME,
) -> DataFrame:
    """Retrain on the cases and promote the new model only if its weighted test F1 beats the current model's.

    The current model is the one the serving pointer in ``out_dir`` refers to, or ``bundle`` on the first run.
    Writes ``test_metrics`` for both models and saves both under run-specific names. The pointer is updated
    last and atomically, so it always refers to a fully written model.
    """
    store = BundleStore(spark, resolve_output_dir(spark, out_dir))
    served_name = store.served_name()
    current_bundle = (
        store.load(served_name) if served_name else load_bundle(spark, data_dir, bundle)
    )

    normalised_df = cases(spark, data_dir).withColumns(normalise_inputs(FEATURES))
    encoding, split = run_concurrently(
        spark,
        lambda: FeatureEncoding.fit(normalised_df, FEATURES),
        lambda: random_split(normalised_df, ["case_id"]),
    )
    (model,) = logistic.fit(encoding.apply(split.train), FEATURES.names)
    bundles = {"current": current_bundle, "new": ModelBundle.of(encoding, model)}

    with new_release(spark, store.folder) as release:
        for name, model_bundle in bundles.items():
            store.save(f"{name}_{release.name}", model_bundle)
        if not served_name:
            store.serve(f"current_{release.name}")
        test_margins_df = scoring.with_margins(
            split.test, FEATURES, bundles, LEVEL_COLUMN
        )
        release.write(test_metrics=_test_metrics(test_margins_df, list(bundles)))
    f1_by_model = dict(
        release.read("test_metrics").select("model", "weighted_f1").collect()
    )
    promoted = f1_by_model["new"] > f1_by_model["current"]
    if promoted:
        store.serve(f"new_{release.name}")

    margins_df = scoring.with_margins(
        split.rows, FEATURES, bundles, "case_id", LEVEL_COLUMN, "split"
    )
    probabilities = (
        arithmetic.sigmoid(name).alias(f"p_bajo_{name}") for name in bundles
    )
    return margins_df.select(
        "case_id",
        LEVEL_COLUMN,
        "split",
        *probabilities,
        lit(promoted).alias("promoted"),
    )
