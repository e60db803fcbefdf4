"""One-hot encoding of categorical columns, and logistic regression on the encoded features."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tabrisk.frames import create_local_df, named
from tabrisk.functions.arithmetic import linear_combination
from tabrisk.functions.literals import literal, quoted
from tabrisk.operators import sparse_logistic
from tabrisk.operators.encoding import Encoder, encoders_to_table
from tabrisk.operators.logistic import ModelSpec
from tabrisk.operators.lookup import Lookup
from tabrisk.rules import TARGET, Target

_WEIGHTS_SCHEMA = "slot INT, field STRING, value STRING, weight DOUBLE"


class OneHotModel(NamedTuple):
    """Fitted ``weights`` for the slots, dense features and intercept, and the ``rows`` scored with a ``margin``."""

    weights: DataFrame
    rows: DataFrame


class OneHotLayout:
    """Assigns consecutive zero-based slots (vector indices) to the indicators, ordered by encoder, then by code."""

    def __init__(self, encoders: Mapping[str, Encoder]):
        self.encoders = encoders
        *offsets, self.width = accumulate(
            (encoder.size for encoder in encoders.values()), initial=0
        )
        self._starts = dict(zip(encoders, offsets))
        self._codes = [f"_code_{i}" for i in range(len(encoders))]

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the field and category value for each slot."""
        codes_df = encoders_to_table(spark, self.encoders)
        return codes_df.selectExpr(
            f"{literal(self._starts)}[field] + code AS slot", "field", "value"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode the raw category values and add ``hot_slots``, the slots that are set to 1 in each row."""
        encoded_df = self._with_codes(df)
        slots_sql = ", ".join(
            f"{offset} + {code_col}"
            for offset, code_col in zip(self._starts.values(), self._codes)
        )
        return encoded_df.withColumn("hot_slots", expr(f"array({slots_sql})")).drop(
            *self._codes
        )

    def with_vectors(
        self, df: DataFrame, dense_exprs: Sequence[str], into: str
    ) -> DataFrame:
        """Add a sparse MLlib vector that one-hot encodes the raw category values, followed by ``dense_exprs``."""
        encoded_df = self._with_codes(df)
        vector_cols = [f"{code_col}_hot" for code_col in self._codes]
        for code_col, encoder in zip(self._codes, self.encoders.values()):
            # MLlib drops the last category, so declare one extra in the metadata.
            encoded_df = encoded_df.withMetadata(
                code_col,
                {"ml_attr": {"type": "nominal", "num_vals": max(encoder.size, 1) + 1}},
            )
        one_hot_df = (
            OneHotEncoder(inputCols=self._codes, outputCols=vector_cols)
            .fit(encoded_df)
            .transform(encoded_df)
        )
        dense_cols = {f"_other_{i}": expr(sql) for i, sql in enumerate(dense_exprs)}
        assembled_df = VectorAssembler(
            inputCols=[*vector_cols, *dense_cols], outputCol=into
        ).transform(one_hot_df.withColumns(dense_cols))
        # Clear MLlib's per-slot metadata, which would otherwise be serialised with every task of every iteration.
        return assembled_df.drop(*self._codes, *vector_cols, *dense_cols).withMetadata(
            into, {}
        )

    def fit(
        self,
        df: DataFrame,
        dense_features: Sequence[str],
        c: float = 1.0,
        target: Target = TARGET,
    ) -> OneHotModel:
        """Fit an L2-penalised model on the indicators and ``dense_features`` of already encoded rows.

        Rows with identical features are aggregated into class counts before fitting.
        """
        slot_exprs = [
            f"{offset} + {quoted(name)}" for name, offset in self._starts.items()
        ]
        dense_cols = list(map(quoted, dense_features))
        positives, negatives = ModelSpec(positive=target.is_positive).class_counts("1")
        grouped = df.groupBy(*map(quoted, self.encoders), *dense_cols)
        counts_df = grouped.agg(
            *named(positives=f"sum({positives})", negatives=f"sum({negatives})")
        )
        weights = sparse_logistic.fit(
            counts_df, [*dense_cols, "1"], slot_exprs, self.width, c
        )
        dense_weights = weights[: len(dense_cols) + 1].tolist()
        slot_weights = weights[len(dense_cols) + 1 :]

        spark = df.sparkSession
        slot_weights_df = spark.createDataFrame(
            pa.table(
                {"slot": np.arange(self.width, dtype=np.int32), "weight": slot_weights}
            )
        )
        lookup = Lookup(slot_weights_df.withColumn("n", lit(1)), ["slot"])
        scored_df = df
        for slot_expr, weight_col in zip(slot_exprs, self._codes):
            scored_df = lookup.attach(
                scored_df.withColumn("_slot", expr(slot_expr)),
                slot="_slot",
                weight=weight_col,
            ).drop("_slot")
        margin = sum(
            map(col, self._codes),
            linear_combination(dense_cols, dense_weights[:-1], dense_weights[-1]),
        )

        dense_rows = [
            (self.width + i, name, None, dense_weights[i])
            for i, name in enumerate([*dense_features, "intercept"])
        ]
        weights_df = (
            self.slots(spark)
            .join(lookup.table.drop("n"), "slot")
            .unionByName(create_local_df(spark, dense_rows, _WEIGHTS_SCHEMA))
        )
        return OneHotModel(
            weights_df, scored_df.withColumn("margin", margin).drop(*self._codes)
        )

    def _with_codes(self, df: DataFrame) -> DataFrame:
        for code_col, (name, encoder) in zip(self._codes, self.encoders.items()):
            df = encoder.encode(df, name, code_col)
        return df
