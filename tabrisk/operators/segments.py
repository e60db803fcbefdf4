"""K-means clustering of labelled rows into segments with similar features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tabrisk.frames import computed_once, count_rows
from tabrisk.functions.literals import literal, quoted
from tabrisk.operators.labelling import FittedPreprocessor
from tabrisk.operators.one_hot import OneHotLayout
from tabrisk.operators.profiling import QUARTILES
from tabrisk.rules import SEED, FeatureSet
from tabrisk.sources.storage import checkpoint_to_storage


def _robust_scale_sql(preprocessor: FittedPreprocessor, column: str) -> str:
    """Return SQL that scales by median and IQR, then clips outliers such as a birth year entered as an age."""
    q1, median, q3 = (
        value or 0.0
        for value in preprocessor.profile.numbers[column].quantiles(*QUARTILES)
    )
    scaled = f"coalesce(({quoted(column)} - {literal(median)}) / {literal(q3 - q1 or 1.0)}, 0D)"
    return f"greatest(-2D, least(2D, {scaled}))"


def with_segments(
    preprocessor: FittedPreprocessor, features: FeatureSet, k: int, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``segment`` column, numbered from 1 to at most ``k``.

    Cleaned categorical values are one-hot encoded as sparse vectors. A different category, a flipped flag and one
    interquartile range of the numeric feature all contribute the same distance. K-means is fitted on the distinct
    feature combinations, weighted by their counts, as there are far fewer of them than rows.
    """
    labelled_df = preprocessor.labelled().withColumn(
        "_scaled", expr(_robust_scale_sql(preprocessor, features.number))
    )
    one_hot = OneHotLayout(
        {name: preprocessor.encoders[name] for name in features.categories}
    )
    numeric_cols = ["_scaled", *map(quoted, features.flags)]
    coordinates = [f"sqrt(2D) * {column}" for column in numeric_cols]

    patterns_df = count_rows(
        labelled_df, *map(quoted, features.categories), *numeric_cols
    )
    patterns_df = checkpoint_to_storage(
        one_hot.with_vectors(patterns_df, coordinates, "_point").select("_point", "n")
    )
    k = min(k, patterns_df.count())
    if k < 2:
        return labelled_df.drop("_scaled").withColumn("segment", lit(1))
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        weightCol="n",
        k=k,
        seed=seed,
        tol=0.01,
    )
    clustered_df = k_means.fit(patterns_df).transform(
        one_hot.with_vectors(computed_once(labelled_df), coordinates, "_point")
    )
    return clustered_df.drop("_scaled", "_point").withColumn(
        "segment", col("segment") + 1
    )
