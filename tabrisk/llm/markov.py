"""Character-level variable-order Markov models for short strings, with Witten-Bell smoothing.

A string is encoded as its UTF-8 bytes plus an end marker. An n-gram is packed into one integer, with nine bits per
symbol and the predicted symbol in the lowest bits, so a mask drops the oldest symbol and a shift extracts the context.

Models are not pruned, so they grow with their input. Small models are broadcast; larger ones remain DataFrames and
are joined to the strings. Both strategies produce the same scores.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, md5, unhex

from tabrisk.frames import count_rows, named
from tabrisk.llm.rows import build_lookup
from tabrisk.llm.words import (
    get_bytes_and_offsets,
    iter_chunk_bounds,
    counts_to_offsets,
    make_text_udf,
)
from tabrisk.sources.storage import checkpoint_to_storage, materialize_as_parquet

CHUNK_BYTES = 2**19
MAX_ORDER = 7
# Two models with this many n-grams in total use at most 32 MB.
BROADCAST_GRAMS = 1_000_000

_BITS = 9
_END, _START = 257, 258
_ALPHABET = 257
_CONTEXT = f"gram >> {_BITS}"


def _ngram_masks(order: int) -> list[int]:
    return [(1 << _BITS * length) - 1 for length in range(1, order + 1)]


def _explode_ngram_suffixes(order: int) -> Column:
    """Explode ``longest`` into one ``gram`` per suffix. Longer suffixes have larger packed values."""
    return explode(
        array(*(col("longest").bitwiseAND(mask) for mask in _ngram_masks(order)))
    ).alias("gram")


def extract_longest_ngrams(
    strings: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of length ``order`` that ends at each symbol, and the index of the string it belongs to."""
    data, offsets = get_bytes_and_offsets(strings)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _END)
    string_indices = np.repeat(np.arange(len(strings)), np.diff(offsets) + 1)
    positions = np.arange(len(symbols)) - offsets[string_indices] - string_indices
    ngrams = symbols
    for lag in range(1, order):
        ngrams = (
            ngrams
            | np.where(positions >= lag, np.roll(symbols, lag), _START) << _BITS * lag
        )
    return ngrams, string_indices


def count_ngrams(strings: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of length up to ``order`` in each part.

    Expects a ``string`` column and an integer ``part`` column. Returns ``part``, ``gram`` and the count ``n``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pc.unique(batch["part"]):
                part_strings = batch["string"].filter(pc.equal(batch["part"], part))
                for start, stop in iter_chunk_bounds(part_strings, CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        extract_longest_ngrams(part_strings[start:stop], order)[0],
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "part": pa.repeat(part, len(counts)),
                            "longest": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = strings.select("string", "part").mapInArrow(
        count_longest_ngrams, "part INT, longest BIGINT, n BIGINT"
    )
    return (
        partial_counts.select("part", "n", _explode_ngram_suffixes(order))
        .groupBy("part", "gram")
        .agg(*named(n="sum(n)"))
    )


def compute_ngram_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the discounted probability (``share``) of each ``gram`` given its context, per ``model``.

    A context has at most one row per symbol of the alphabet, so the window partitions stay small.
    """
    totals = counts.groupBy("model", "gram").agg(*named(n="sum(n)"))
    return totals.selectExpr(
        "model",
        "gram",
        f"n / sum(n + 1) OVER (PARTITION BY model, {_CONTEXT}) AS share",
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, otherwise: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), otherwise)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], otherwise)


class MarkovModel(NamedTuple):
    """An interpolated n-gram model stored as sorted arrays.

    P(symbol | context) = discounted probability + backoff weight * P(symbol | context without its oldest symbol).
    ``shares`` holds the discounted probabilities and ``left_over`` the backoff weights.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, order: int) -> "MarkovModel":
        """Build the lookup arrays from one model's rows of ``compute_ngram_probabilities``."""
        ngrams, shares = (
            column.to_numpy()
            for column in table.select(["gram", "share"]).sort_by("gram").columns
        )
        contexts, context_indices = np.unique(ngrams >> _BITS, return_inverse=True)
        return cls(
            order, ngrams, shares, contexts, 1 - np.bincount(context_indices, shares)
        )

    def mean_log_likelihoods(self, strings: pa.Array) -> np.ndarray:
        """Return the mean log-likelihood per symbol of each string."""
        ngrams, string_indices = extract_longest_ngrams(strings, self.order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        probabilities = np.full(len(unique_ngrams), 1 / _ALPHABET)
        for mask in _ngram_masks(self.order):
            probabilities *= _lookup_sorted(
                self.contexts, self.left_over, (unique_ngrams & mask) >> _BITS, 1.0
            )
            probabilities += _lookup_sorted(
                self.grams, self.shares, unique_ngrams & mask, 0.0
            )
        return np.bincount(
            string_indices, np.log(probabilities)[inverse]
        ) / np.bincount(string_indices)


def _score_with_udf(
    rows: DataFrame, column: str, shares: DataFrame, order: int
) -> DataFrame:
    table = shares.toArrow()
    model_arrays = [
        tuple(MarkovModel.of(table.filter(pc.equal(table["model"], model)), order))
        for model in (0, 1)
    ]
    broadcast_models = rows.sparkSession.sparkContext.broadcast(model_arrays)

    def score(strings: pa.Array) -> pa.Array:
        scores_0, scores_1 = (
            MarkovModel(*model).mean_log_likelihoods(strings)
            for model in broadcast_models.value
        )
        return pa.array(scores_1 - scores_0)

    return rows.withColumn(
        "log_ratio", make_text_udf(score, "DOUBLE", CHUNK_BYTES)(column)
    )


def _with_symbol_log_ratios(
    ngram_counts: DataFrame, shares: DataFrame, order: int
) -> DataFrame:
    """Add the log-probability ``ratio`` between the two models for the last symbol of each ``longest`` n-gram."""

    def sum_per_model(prefix: str) -> list[Column]:
        return named(
            **{
                f"{prefix}_{model}": f"sum(if(model = {model}, share, 0))"
                for model in (0, 1)
            }
        )

    def log_probability_expr(model: int) -> str:
        interpolation = f"ending.share_{model} + (1 - ending.used_{model}) * chance"
        return f"ln(aggregate(endings, 1D / {_ALPHABET}, (chance, ending) -> {interpolation}))"

    ngram_probs = shares.groupBy("gram").agg(*sum_per_model("share")).hint("merge")
    context_totals = (
        shares.groupBy(*named(context=_CONTEXT))
        .agg(*sum_per_model("used"))
        .hint("merge")
    )
    suffixes = ngram_counts.select(
        "longest", col("n").alias("uses"), _explode_ngram_suffixes(order)
    )
    unique_suffixes = count_rows(suffixes, "gram").select("*", *named(context=_CONTEXT))
    suffix_probs = (
        unique_suffixes.join(ngram_probs, "gram", "left")
        .join(context_totals, "context", "left")
        .drop("context")
        .fillna(0)
    )
    suffixes_by_length = named(
        endings="sort_array(collect_list(struct(gram, share_0, share_1, used_0, used_1)))"
    )
    grouped = (
        build_lookup(suffix_probs, "gram")
        .attach(suffixes)
        .groupBy("longest", "uses")
        .agg(*suffixes_by_length)
    )
    return grouped.select(
        "longest",
        *named(
            n="uses", ratio=f"{log_probability_expr(1)} - {log_probability_expr(0)}"
        ),
    )


def _score_with_joins(
    rows: DataFrame, column: str, shares: DataFrame, order: int
) -> DataFrame:
    """Score each distinct n-gram and each distinct string once, salting hot keys when joining the scores back."""

    def extract_ngram_lists(strings: pa.Array) -> pa.Array:
        ngrams, string_indices = extract_longest_ngrams(strings, order)
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(string_indices)), ngrams
        )

    digest = unhex(md5(column)).alias("_digest")
    ngrams_udf = make_text_udf(extract_ngram_lists, "ARRAY<BIGINT>", CHUNK_BYTES)
    strings = materialize_as_parquet(count_rows(rows, column, into="copies")).select(
        digest, "copies", ngrams_udf(column).alias("grams")
    )
    symbols = strings.selectExpr("_digest", "copies", "explode(grams) AS longest")
    ratio_lookup = build_lookup(
        _with_symbol_log_ratios(
            materialize_as_parquet(count_rows(symbols, "longest")), shares, order
        ),
        "longest",
    )
    mean_ratios = (
        ratio_lookup.attach(symbols)
        .groupBy("_digest")
        .agg(*named(log_ratio="avg(ratio)", n="max(copies)"))
    )
    return (
        build_lookup(mean_ratios, "_digest")
        .attach(rows.select("*", digest))
        .drop("_digest")
    )


def with_log_ratio(
    rows: DataFrame, column: str, counts: DataFrame, order: int
) -> DataFrame:
    """Add ``log_ratio``, the log-likelihood ratio of model 1 to model 0 for ``column``, in nats per symbol.

    ``column`` must not contain nulls. ``counts`` is the output of ``count_ngrams`` with an added ``model`` column.
    """
    shares = checkpoint_to_storage(compute_ngram_probabilities(counts))
    score_fn = (
        _score_with_udf if shares.count() <= BROADCAST_GRAMS else _score_with_joins
    )
    return score_fn(rows, column, shares, order)
