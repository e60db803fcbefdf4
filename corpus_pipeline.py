"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. Every stage except the last
preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabrisk.llm.line_dedup import remove_repeated_runs
from tabrisk.llm.mixing import mix_documents
from tabrisk.llm.near_duplicates import drop_near_duplicates
from tabrisk.llm.packing import pack_pieces
from tabrisk.llm.quality_rules import QualityRules
from tabrisk.llm.queries import END_ID, SOURCE_WEIGHTS, get_default_tokenizer_path
from tabrisk.llm.tables import read_labels, read_table
from tabrisk.sources.storage import materialize_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or certified per-language thresholds, including null and empty texts."""
    return QualityRules(docs, read_labels(spark, sf_dir, "quality")).kept_documents()


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated run of lines, drop documents left empty and recompute ``n_chars``.

    Texts that were already null or empty pass through unchanged.
    """
    deduped_df = remove_repeated_runs(docs, drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on 5-word shingles). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, preserving the total word count.

    A document appears once per epoch in which it is sampled. Documents with no words are dropped.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token IDs of every row, including duplicates, into pieces packed into 2,048-token sequences."""
    return pack_pieces(docs, get_default_tokenizer_path(), END_ID)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
