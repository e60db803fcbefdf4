"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from tabrisk.llm.chat import format_conversations
from tabrisk.llm.line_dedup import remove_repeated_runs
from tabrisk.llm.minhash import MinHashConfig
from tabrisk.llm.mixing import plan_mix, compute_size_and_quality
from tabrisk.llm.near_duplicates import find_near_duplicate_groups
from tabrisk.llm.neighbours import top_k_by_inner_product
from tabrisk.llm.packing import pack_pieces
from tabrisk.llm.quality_rules import QualityRules
from tabrisk.llm.rule_ensemble import score_quality
from tabrisk.llm.tables import read_labels, read_table
from tabrisk.llm.toxicity import score_toxicity
from tabrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in the directory given by ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scores_df: DataFrame, is_held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to similarity to URLs that match a rule."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with a checksum of their token ids."""
    pieces_df = pack_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
        END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out one of four folds from training."""
    is_held_out = _is_in_fold(2, of=4)
    train_labels_df = read_labels(spark, data_dir, "quality").filter(~is_held_out)
    return _select_predictions(
        score_quality(read_table(spark, data_dir, "documents"), train_labels_df),
        is_held_out,
        0.7,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network, holding out one of five folds from training."""
    is_held_out = _is_in_fold(0, of=5)
    train_labels_df = read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    return _select_predictions(scores_df, is_held_out, 0.5, "threshold", "flagged")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text with tagged turns, along with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized data mix, capped at three epochs."""
    plan_df = plan_mix(
        compute_size_and_quality(read_table(spark, data_dir, "documents")),
        SOURCE_WEIGHTS,
    )
    return plan_df.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=3, percent=85),
    )
    return groups_df.drop("doc")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and its language's certified cutoffs."""
    rules = QualityRules(
        read_table(spark, data_dir, "documents"),
        read_labels(spark, data_dir, "quality"),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("broken_rules", ", ").alias("broken_rules")
    return rules.verdicts().select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        failed_rules,
        "false_rejection_bound"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each document's text and the removed runs."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "length(text) AS chars_before"
    )
    deduplicated_df = remove_repeated_runs(documents, runs_into="runs")
    return deduplicated_df.selectExpr(
        "doc_id",
        "text",
        "bigint(ifnull(chars_before - length(text), 0)) AS removed_chars",
        "runs",
    )
