"""Helpers for keying documents and joining results computed on narrow tables back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tabrisk.functions.arithmetic import random_fraction
from tabrisk.operators.lookup import Lookup
from tabrisk.operators.ordering import top_per_group

# Lookup tables derived from a corpus tend to grow with it, so only very small ones are worth broadcasting.
BROADCAST_BYTES = 2**20


def document_key() -> Column:
    """Return the non-null key column ``doc``, which sorts by ``doc_id`` with null ids last.

    Rows with the same id and text share a key. Rows with the same id but different text are distinct documents.
    """
    return expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text, text IS NULL) AS text_hash) AS doc"
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each document's key ``doc``, with its columns nested in the struct ``row`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def replicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Repeat each document according to the total ``copies`` for its ``doc`` key in ``decisions``."""
    copy_counts_df = (
        decisions.filter("copies > 0").groupBy("doc").agg(expr("sum(copies) AS copies"))
    )
    deduplicated_df = top_per_group(
        with_document_key(documents), ["doc"], [expr("xxhash64(string(row))")], 1
    )
    return (
        deduplicated_df.join(copy_counts_df, "doc")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def build_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Build a lookup for joining per-key aggregates, including the row count ``n``, back to their source rows."""
    return Lookup(table, keys, is_from_rows=True, broadcast_bytes=BROADCAST_BYTES)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_df = labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        expr("int(min(label)) AS label"), expr("max(label) AS highest")
    )
    return label_range_df.filter("label = highest").drop("highest")


def bounded_sample(rows: DataFrame, size: int, seed: int, *key_cols: str) -> DataFrame:
    """Sample up to ``size`` rows, chosen and ordered by a hash of ``key_cols``. Sorts only about twice that many."""
    hash_fraction = random_fraction(seed, "sample", *key_cols)
    return (
        rows.filter(hash_fraction < 2 * size / max(rows.count(), 1))
        .orderBy(hash_fraction, *key_cols)
        .limit(size)
    )
