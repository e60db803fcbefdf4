"""Synthetic minority oversampling (SMOTE; Chawla et al., JAIR 16, 2002).

Each synthetic row is interpolated, by a random fraction ``gap``, between a random minority row and one of its
nearest neighbours. Integer features are truncated. Random draws are hashes of the synthetic row's number, so
they are deterministic across reruns and task retries.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod

from tabrisk.frames import sums, union_all
from tabrisk.functions.arithmetic import random_fraction, random_key
from tabrisk.functions.literals import literal, map_values, quoted
from tabrisk.operators.encoding import FeatureEncoding
from tabrisk.operators.neighbours import NEIGHBOURS, find_nearest_neighbours
from tabrisk.operators.ordering import with_running_totals
from tabrisk.rules import LEVEL_COLUMN, SEED, TARGET, Target
from tabrisk.sources.storage import checkpoint_to_storage

logger = logging.getLogger(__name__)

# Rows drawn more often than this are salted, so that a tiny minority class does not cause key skew.
DRAWS_PER_SALT = 10_000

_DRAW = ("sample", "synthetic_no")
_DRAWS_PER_TASK = 1_000_000


class ClassImbalance(NamedTuple):
    """The minority class, its row count, and the number of synthetic rows to generate."""

    level: str
    size: int
    shortfall: int

    @classmethod
    def of(cls, counts: Mapping[str, int], target: Target = TARGET) -> ClassImbalance:
        (size, level), (majority_size, _) = sorted(
            (counts.get(level, 0), level) for level in target.levels
        )
        return cls(level, size, majority_size - size if size >= 2 else 0)

    @property
    def salts(self) -> int:
        return self.shortfall // (DRAWS_PER_SALT * max(self.size, 1)) + 1

    def warn_if_hopeless(self) -> None:
        if self.size < 2:
            logger.warning(
                "nothing is oversampled: level %s has %d row(s)", self.level, self.size
            )


def _explode_salts(rows: DataFrame, n_salts: int) -> DataFrame:
    return rows.withColumn("salt", expr(f"explode(sequence(0L, {n_salts - 1}))"))


def _interpolate_draws(
    draws_df: DataFrame, encoding: FeatureEncoding, seed: int, label: str
) -> DataFrame:
    """Interpolate each draw between its base row (``id``, ``point``) and a random one of its ``neighbours``."""
    features = encoding.features
    discrete = encoding.discrete_features
    parent_ids = ("id AS base_id", "partner.id AS neighbour_id")
    neighbour_index = pmod(
        random_key(seed, "neighbour", *_DRAW), F.size("neighbours")
    ).cast("int")

    def interpolate_sql(name: str) -> str:
        i, sql_type = (
            (discrete.index(name), "int")
            if name in discrete
            else (len(discrete), "double")
        )
        return f"{sql_type}(point[{i}] + gap * (partner.point[{i}] - point[{i}])) AS {quoted(name)}"

    return (
        draws_df.withColumn("partner", get("neighbours", neighbour_index))
        .withColumn("gap", random_fraction(seed, "gap", *_DRAW))
        .selectExpr(
            *_DRAW,
            quoted(label),
            *parent_ids,
            "gap",
            *map(interpolate_sql, features.names),
        )
    )


def _sample_base_rows(
    spark: SparkSession, sample: int, imbalance: ClassImbalance, seed: int, label: str
) -> DataFrame:
    """Return one row per synthetic row, with the ``position`` of its base row in the minority class."""
    level, size, shortfall = imbalance
    imbalance.warn_if_hopeless()
    return (
        spark.range(1, shortfall + 1, numPartitions=shortfall // _DRAWS_PER_TASK + 1)
        .selectExpr(
            f"{sample} AS sample",
            "id AS synthetic_no",
            f"{literal(level)} AS {quoted(label)}",
        )
        .withColumn("position", pmod(random_key(seed, "base", *_DRAW), size))
    )


def synthesise_minority_per_sample(
    rows: DataFrame,
    encoding: FeatureEncoding,
    imbalances: Mapping[int, ClassImbalance],
    tie_break: str,
    named_by: str = "position",
    seed: int = SEED,
    label: str = LEVEL_COLUMN,
) -> DataFrame:
    """Generate synthetic rows for several training sets at once, keyed by the ``sample`` column.

    ``tie_break`` orders rows with equal features; ``base_id`` and ``neighbour_id`` are taken from ``named_by``.
    """
    minority_levels = {
        sample: imbalance.level for sample, imbalance in imbalances.items()
    }
    minority_df = rows.filter(
        col(quoted(label)) == map_values("sample", minority_levels)
    )
    neighbours_df = find_nearest_neighbours(
        minority_df,
        *encoding.coordinates,
        tie_break,
        named_by=named_by,
        sample="sample",
        with_points=True,
    )
    n_salts = max(imbalance.salts for imbalance in imbalances.values())
    # Force a sort-merge join: both sides grow with the data, and Spark underestimates them and might broadcast one.
    draws_df = (
        union_all(
            _sample_base_rows(rows.sparkSession, sample, imbalance, seed, label)
            for sample, imbalance in imbalances.items()
        )
        .withColumn("salt", col("synthetic_no") % n_salts)
        .join(
            _explode_salts(neighbours_df, n_salts).hint("merge"),
            ["sample", "position", "salt"],
        )
    )
    return _interpolate_draws(draws_df, encoding, seed, label)


def synthesise_minority(
    rows: DataFrame,
    encoding: FeatureEncoding,
    imbalance: ClassImbalance,
    key: str,
    seed: int = SEED,
    label: str = LEVEL_COLUMN,
) -> DataFrame:
    """Return the synthetic rows that balance encoded ``rows``. Each references its two parents by unique ``key``."""
    single_sample_df = rows.withColumn("sample", lit(0))
    return synthesise_minority_per_sample(
        single_sample_df, encoding, {0: imbalance}, key, key, seed, label
    ).drop("sample")


def synthesise_minority_weighted(
    patterns_df: DataFrame,
    encoding: FeatureEncoding,
    imbalance: ClassImbalance,
    folds: int,
    seed: int = SEED,
    label: str = LEVEL_COLUMN,
) -> DataFrame:
    """Oversample rows weighted by their count ``n``. The result is weighted too, and assigned to folds round-robin.

    All draws are allocated by systematic sampling: the minority rows are shuffled using the seed, then sampled at
    equal intervals from a seeded offset. Every row therefore has the same selection probability.

    If a row has many duplicates, all its neighbours are duplicates, so interpolation yields another duplicate. Only the
    first few copies of each pattern therefore go through the neighbour search; draws from the rest are just counted.
    """
    level, size, shortfall = imbalance
    imbalance.warn_if_hopeless()
    feature_cols = list(map(quoted, encoding.features.names))
    max_copies = NEIGHBOURS + 1
    offset = random.Random(seed).randrange(max(size, 1))

    def first_draw_sql(position: str) -> str:
        return f"((CAST({position} AS DECIMAL(19)) * {shortfall} + {offset}) div {max(size, 1)})"

    minority_df = (
        patterns_df.filter(col(quoted(label)) == level)
        .groupBy(*feature_cols)
        .agg(*sums("n"))
    )
    cumulative_df = checkpoint_to_storage(
        with_running_totals(
            minority_df,
            [],
            [random_key(seed, "line", *feature_cols), *feature_cols],
            ["n"],
        )
    )

    positions_sql = (
        f"sequence(running_n - n, running_n - n + least(n, {max_copies}) - 1)"
    )
    candidates_df = cumulative_df.selectExpr(
        *feature_cols, f"explode({positions_sql}) AS place"
    )
    neighbours_df = find_nearest_neighbours(
        candidates_df,
        *encoding.coordinates,
        "place",
        named_by="place",
        with_points=True,
    )
    first = f"{first_draw_sql('id')} + salt"
    last = f"{first_draw_sql('id + 1')} - 1"
    n_salts = imbalance.salts
    base_df = _explode_salts(neighbours_df, n_salts).filter(f"{first} <= {last}")
    if n_salts > 1:
        base_df = base_df.repartition(shortfall // _DRAWS_PER_TASK + 1, "id", "salt")
    draws_df = base_df.selectExpr(
        "*", f"explode(sequence({first}, {last}, {n_salts})) AS synthetic_no"
    )
    synthetic_df = _interpolate_draws(
        draws_df.withColumn(label, lit(level)), encoding, seed, label
    )

    def fold_draws_before_sql(position: str) -> str:
        return f"({first_draw_sql(position)} + {folds - 1} - fold) div {folds}"

    by_fold_df = cumulative_df.filter(f"n > {max_copies}").selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS fold"
    )
    n_copies_sql = f"{fold_draws_before_sql('running_n')} - {fold_draws_before_sql(f'running_n - n + {max_copies}')} AS n"
    duplicates_df = by_fold_df.selectExpr(
        f"{literal(level)} AS {quoted(label)}", *feature_cols, "fold", n_copies_sql
    )
    interpolated_df = synthetic_df.selectExpr(
        quoted(label), *feature_cols, f"int(synthetic_no % {folds}) AS fold", "1L AS n"
    )
    return duplicates_df.unionByName(interpolated_df)
