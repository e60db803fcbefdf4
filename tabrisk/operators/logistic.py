"""Fit L1- and L2-penalised logistic regression models on Spark.

MLlib fits one model per call, needs dozens of passes over the data per model, and never penalises the
intercept. A grid search needs dozens of models with only a dozen weights each. Each pass here therefore
aggregates the gradient and Hessian for all models at once, without shuffling the rows, so the whole grid
converges to its exact optimum in five to twenty passes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tabrisk.frames import iter_row_batches, create_local_df, named, union_all
from tabrisk.functions import arithmetic
from tabrisk.functions.literals import is_in, index_in_list, quoted
from tabrisk.operators import newton
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.newton import Penalty
from tabrisk.rules import TARGET
from tabrisk.sources.storage import checkpoint_to_storage

# Groups with at most this many rows are fitted in a single task.
TASK_ROWS = 20_000
# Maximum number of partial sums collected to the driver per sample, regardless of the number of tasks.
FAN_IN = 32
_LARGE_GROUPS_AT_ONCE = 1000
_BLOCKS = "sample INT, numbers BINARY"

Batches = Iterator[pa.RecordBatch]


class ModelSpec(NamedTuple):
    """A model to fit. The SQL predicates ``among`` and ``positive`` select its training rows and positive class."""

    penalty: Penalty = Penalty(1.0, "l2")
    positive: str = TARGET.is_positive
    among: str = "true"

    def class_counts(self, weight: str) -> tuple[str, str]:
        """Return SQL expressions for a row's weight as a positive and as a negative example of this model."""
        return (
            f"if(({self.among}) AND ({self.positive}), {weight}, 0)",
            f"if(({self.among}) AND NOT ({self.positive}), {weight}, 0)",
        )


class FittedModel(NamedTuple):
    weights: tuple[float, ...]
    intercept: float
    objective: float

    def margin(self, columns: Sequence[str]) -> Column:
        return arithmetic.linear_combination(
            list(map(quoted, columns)), self.weights, self.intercept
        )


def _table_to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in table.columns]).astype(
        float
    )


def _make_block(sample: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"sample": pa.array([sample], pa.int32()), "numbers": [numbers.tobytes()]}
    )


def _pack_blocks(batches: Batches) -> Batches:
    """Serialise rows into matrix blocks once, to avoid row-by-row conversion on every pass."""
    for batch in batches:
        matrix = _table_to_matrix(batch)
        for sample_rows in np.split(matrix, np.flatnonzero(np.diff(matrix[:, 0])) + 1):
            yield _make_block(int(sample_rows[0, 0]), sample_rows[:, 1:])


def _unpack_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for sample, payload in zip(batch["sample"].to_pylist(), batch["numbers"]):
            yield sample, np.frombuffer(payload.as_buffer())


def _sum_by_sample(batches: Batches) -> Batches:
    totals = defaultdict(float)
    for sample, values in _unpack_blocks(batches):
        totals[sample] = totals[sample] + values
    return (_make_block(sample, total) for sample, total in totals.items())


@contextmanager
def packed(numbers: DataFrame) -> Iterator[DataFrame]:
    """Pack a ``sample`` column and the numeric columns after it into blocks, cached for repeated passes."""
    blocks = checkpoint_to_storage(numbers.mapInArrow(_pack_blocks, _BLOCKS)).persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def aggregate_blocks(
    blocks: DataFrame,
    block_fn: Callable[[int, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``block_fn`` to each block's flattened values and sum the results per sample, in a single pass."""

    def aggregate_partition(batches: Batches) -> Batches:
        return _sum_by_sample(
            _make_block(sample, block_fn(sample, values))
            for sample, values in _unpack_blocks(batches)
        )

    partial_sums = blocks.mapInArrow(aggregate_partition, _BLOCKS)
    if blocks.rdd.getNumPartitions() > FAN_IN:
        salted_df = partial_sums.withColumn("salt", spark_partition_id() % FAN_IN)
        partial_sums = salted_df.repartition("sample", "salt").mapInArrow(
            _sum_by_sample, _BLOCKS
        )
    totals = np.zeros(shape)
    for sample, payload in partial_sums.collect():
        totals[sample] += np.frombuffer(payload)
    return totals


def _aggregate_loss_sums(
    blocks: DataFrame, count_columns: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Compute each model's loss sums at its trial weights. ``count_columns`` indexes each spec's class counts."""
    n_weights = trials.shape[1]
    n_columns = count_columns.max() + 1
    weights = trials.reshape(-1, len(count_columns), n_weights)

    def compute_block_loss_sums(sample: int, numbers: np.ndarray) -> np.ndarray:
        matrix = numbers.reshape(-1, n_columns)
        positives, negatives = (matrix[:, columns] for columns in count_columns.T)
        return newton.loss_sums(
            matrix[:, :n_weights], positives, negatives, weights[sample]
        )

    shape = (len(weights), len(count_columns) * (1 + n_weights + n_weights * n_weights))
    return aggregate_blocks(blocks, compute_block_loss_sums, shape).reshape(
        len(trials), -1
    )


def fit_samples(
    rows: DataFrame,
    features: Sequence[str],
    problems: Sequence[ModelSpec],
    n_samples: int,
    weight: str = "1",
) -> list[tuple[FittedModel, ...]]:
    """Fit every model spec separately on each sample, identified by the zero-based ``sample`` column."""
    input_exprs = [*map(quoted, features), "1"]
    class_counts = [spec.class_counts(weight) for spec in problems]
    distinct_counts = list(
        dict.fromkeys(count for pair in class_counts for count in pair)
    )
    count_columns = len(input_exprs) + np.array(
        [[distinct_counts.index(count) for count in pair] for pair in class_counts]
    )

    numeric_df = rows.selectExpr(
        "sample",
        *(f"{sql} AS _{i}" for i, sql in enumerate(input_exprs + distinct_counts)),
    )
    if n_samples > 1:
        numeric_df = numeric_df.sortWithinPartitions("sample")
    penalties = [spec.penalty for spec in problems] * n_samples
    with packed(numeric_df) as blocks:
        solvers = newton.minimise(
            partial(_aggregate_loss_sums, blocks, count_columns),
            penalties,
            len(input_exprs),
        )
    return list(
        batched((FittedModel(*solver.result()) for solver in solvers), len(problems))
    )


def fit(
    rows: DataFrame,
    features: Sequence[str],
    problems: Sequence[ModelSpec] = (ModelSpec(),),
    weight: str = "1",
) -> tuple[FittedModel, ...]:
    """Fit any number of models in shared passes, weighting rows by ``weight``. Features must be non-null numbers."""
    return fit_samples(
        rows.withColumn("sample", lit(0)), features, problems, 1, weight
    )[0]


def fit_per_group(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str,
    group_sizes: DataFrame,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Fit one model per value of the BIGINT column ``group_col``.

    ``group_sizes`` holds each group's row count ``n`` and an ``is_wanted`` flag that selects the groups to fit.
    Small groups are fitted in parallel, each within a single task. Large groups stay distributed across the
    cluster and are fitted in shared passes.
    """
    schema = f"{group_col} BIGINT, n BIGINT, weights ARRAY<DOUBLE>, intercept DOUBLE, objective DOUBLE"
    penalty = spec.penalty
    n_weights = len(features) + 1

    def fit_small_group(key: tuple, table: pa.Table) -> pa.Table:
        x, positives, negatives = np.hsplit(
            _table_to_matrix(table.drop_columns(group_col)), [n_weights, n_weights + 1]
        )
        (solver,) = newton.minimise(
            partial(newton.loss_sums, x, positives, negatives), [penalty], n_weights
        )
        model_row = (key[0].as_py(), len(x), *solver.result())
        return pa.table(
            [[value] for value in model_row],
            [group_col, "n", "weights", "intercept", "objective"],
        )

    group_lookup = Lookup(
        group_sizes.selectExpr(
            group_col, "n", f"is_wanted AND n <= {TASK_ROWS} AS _in_task"
        ),
        [group_col],
    )
    positives, negatives = spec.class_counts("1")
    numeric_df = rows.select(
        group_col,
        *map(quoted, features),
        *named(_one="1", _pos=positives, _neg=negatives),
    )
    small_groups = group_lookup.attach(numeric_df).filter("_in_task").drop("_in_task")
    model_dfs = [small_groups.groupBy(group_col).applyInArrow(fit_small_group, schema)]

    large_groups = group_sizes.filter(f"is_wanted AND n > {TASK_ROWS}").select(
        group_col, "n"
    )
    for batch in iter_row_batches(large_groups, _LARGE_GROUPS_AT_ONCE):
        keys = [row[group_col] for row in batch]
        samples_df = rows.filter(is_in(group_col, keys)).withColumn(
            "sample", index_in_list(group_col, keys)
        )
        fits = fit_samples(samples_df, features, [spec], len(keys))
        model_dfs.append(
            create_local_df(
                rows.sparkSession,
                [(*row, *model) for row, (model,) in zip(batch, fits)],
                schema,
            )
        )
    return union_all(model_dfs)
