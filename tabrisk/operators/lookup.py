"""Skew-resistant joins between a large table and a per-key lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tabrisk.frames import count_rows, create_local_df
from tabrisk.sources.storage import checkpoint_to_storage

BROADCAST_BYTES = 32 * 2**20
# A key is salted once it exceeds a quarter of an average partition. This is the minimum target rows per salt bucket.
SMALLEST_PIECE = 100
_PIECES_PER_TASK = 4
_FILTER_WORDS = 2**20


class Lookup:
    """A lookup table with one row per key, where column ``n`` is the key's row count when the table was built.

    The table is broadcast if its size is at most ``broadcast_bytes`` (default ``BROADCAST_BYTES``). Otherwise
    both sides are shuffled and hot keys are salted, so only a few key hashes per task are broadcast.
    Hot keys are counted on the rows being joined, which also detects null keys and keys missing from the table.
    Set ``is_from_rows`` to skip that pass if ``n`` was computed from exactly the rows being joined.
    Streaming DataFrames cannot be counted in advance, so they also fall back to ``n``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        is_from_rows: bool = False,
        broadcast_bytes: int | None = None,
    ):
        self.table = checkpoint_to_storage(table)
        self.keys = list(keys)
        self._is_from_rows = is_from_rows
        stats_df = self.table.selectExpr(
            "count(*)", "sum(n)", "max(n)", "sum(octet_length(to_json(struct(*))))"
        )
        self.size, self._total, self._most, n_bytes = (
            stat or 0 for stat in stats_df.collect()[0]
        )
        self.is_broadcast = n_bytes <= (
            BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )

    def attach(
        self, rows: DataFrame, how: str = "left", **column_mapping: str
    ) -> DataFrame:
        """Join the lookup table to ``rows``, first renaming the table's columns according to ``column_mapping``."""
        join_keys = [column_mapping.get(key, key) for key in self.keys]
        lookup_df = self.table.drop("n").withColumnsRenamed(column_mapping)
        if self.is_broadcast:
            return rows.join(broadcast(lookup_df), join_keys, how)
        hot_keys = self._heavy_keys(rows, join_keys)
        if not hot_keys:
            return rows.join(lookup_df.hint("merge"), join_keys, how)

        bucket_counts_df = broadcast(
            create_local_df(rows.sparkSession, hot_keys, "_hash BIGINT, _pieces INT")
        )

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined_df = df.withColumn("_hash", self._hash(join_keys)).join(
                bucket_counts_df, "_hash", "left"
            )
            return joined_df.withColumn("_salt", expr(salt_sql)).drop(
                "_hash", "_pieces"
            )

        replicated_df = add_salt(
            lookup_df, "explode(sequence(0, ifnull(_pieces, 1) - 1))"
        )
        salted_df = add_salt(rows, "spark_partition_id() % ifnull(_pieces, 1)")
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")

    def _hash(self, columns: Sequence[str]) -> Column:
        key_types = (self.table.schema[key].dataType for key in self.keys)
        return xxhash64(
            *(
                col(column).cast(data_type)
                for column, data_type in zip(columns, key_types)
            )
        )

    def _heavy_keys(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> list[tuple[int, int]]:
        """Return the hash and the number of salt buckets for each hot key."""
        if self._is_from_rows or rows.isStreaming:
            key_counts, total, max_count = (
                self.table.select(self._hash(self.keys), "n"),
                self._total,
                self._most,
            )
        else:
            key_counts = checkpoint_to_storage(
                count_rows(rows, self._hash(keys).alias("hash"))
            )
            total, max_count = (
                stat or 0
                for stat in key_counts.selectExpr("sum(n)", "max(n)").collect()[0]
            )
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_size = max(
            SMALLEST_PIECE, math.ceil(total / (_PIECES_PER_TASK * n_partitions))
        )
        if max_count <= bucket_size:
            return []
        bucket_counts = {
            key: math.ceil(n / bucket_size)
            for key, n in sorted(key_counts.filter(f"n > {bucket_size}").collect())
        }
        return list(bucket_counts.items())


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are missing from ``keys_df`` ahead of a join, without shuffling ``rows``.

    Matching rows are never dropped. The keys are hashed into a bitmap of 2**26 bits, so the broadcast size is
    bounded regardless of the number of keys. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), _FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(broadcast(bitmap), might_match, "left_semi")


def split_by_key_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those ``prefilter_by_keys`` keeps and definite non-matches.

    Both outputs come from the same join, so a plan that uses both computes ``keys_df`` and its bitmap only once.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_FILTER_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = expr("ifnull(_bits, 0)").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(*bitmap.columns), joined_df.filter(
        ~might_match
    ).drop(*bitmap.columns)
