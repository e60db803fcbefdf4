"""Score documents for toxicity with a convolutional network and flag them using per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tabrisk.frames import count_rows, create_local_df, named, union_all
from tabrisk.functions.arithmetic import random_fraction
from tabrisk.llm.convnet import ConvNetConfig, Network, train
from tabrisk.llm.rows import bounded_sample, build_lookup, get_valid_labels
from tabrisk.llm.words import make_text_udf
from tabrisk.sources.storage import checkpoint_to_storage

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class LabelSplitConfig:
    """Settings for splitting labels between network training and threshold calibration.

    The network is trained on a sample of full texts, capped at ``max_per_label`` per class and ``max_bytes`` in total.
    ``calibration_share`` of the labels is held out from sampling. Thresholds are fitted on all labels outside the
    sample, and a language needs at least ``min_per_label`` examples per class to get its own threshold.
    """

    max_per_label: int = 4000
    max_bytes: int = 32 * 2**20
    calibration_share: float = 0.1
    min_per_label: int = 5
    seed: int = 0


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, use: LabelSplitConfig
) -> DataFrame:
    eligible_labels = labels.filter(
        random_fraction(use.seed, "calibration", "doc_id") >= use.calibration_share
    )
    sampled_labels = union_all(
        bounded_sample(
            eligible_labels.filter(f"label = {y}"),
            use.max_per_label,
            use.seed,
            "doc_id",
        )
        for y in (0, 1)
    )
    texts_df = documents.selectExpr(
        "doc_id", "make_valid_utf8(ifnull(text, '')) AS text"
    )
    # Deduplicate texts, since duplicates would count as independent evidence for their rare words.
    labelled_df = (
        texts_df.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*named(text="min(text)"))
    )
    sample_df = checkpoint_to_storage(
        labelled_df.groupBy("text", "label").agg(*named(doc_id="min(doc_id)"))
    )

    remaining_bytes, selected_ids = use.max_bytes, []
    for _, doc_id, n_bytes in sorted(
        sample_df.selectExpr(
            "xxhash64(doc_id)", "doc_id", "octet_length(text)"
        ).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
            selected_ids.append((doc_id,))
    selected_ids_df = broadcast(
        create_local_df(documents.sparkSession, selected_ids, "doc_id BIGINT")
    )
    return sample_df.join(selected_ids_df, "doc_id")


def _train_network(sample_df: DataFrame, architecture: ConvNetConfig) -> bytes:
    """Train on the bounded sample in a single task, so only the serialised network is collected to the driver."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "label": pa.int32()})

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(schema) for batch in batches), schema
        ).sort_by("doc_id")
        network = train(
            table["text"].combine_chunks(), table["label"].to_numpy(), architecture
        )
        yield pa.record_batch({"network": [network.to_bytes()]})

    result = (
        sample_df.select(*schema.names)
        .coalesce(1)
        .mapInArrow(fit_partition, "network BINARY")
        .toArrow()
    )
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    return (result if len(result) else next(fit_partition(iter(()))))["network"][
        0
    ].as_py()


def fit_language_thresholds(labelled_df: DataFrame, min_per_label: int) -> DataFrame:
    """Find the ``threshold`` that maximises F1 per ``language``, given ``score`` and ``label``, in steps of 0.01.

    Ties go to the threshold closest to 0.5. Languages with too few labels are omitted.
    """
    grouped_by_bin = labelled_df.groupBy(
        "language", expr(f"floor(score * {_THRESHOLD_STEPS}) AS bin")
    )
    bin_counts = grouped_by_bin.agg(*named(toxic="sum(label)", clean="sum(1 - label)"))
    grouped_by_step = bin_counts.selectExpr(
        "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS step"
    ).groupBy("language", "step")
    metrics_df = grouped_by_step.agg(
        *named(
            toxic="sum(toxic)",
            clean="sum(clean)",
            caught="sum(if(bin >= step, toxic, 0))",
            flagged="sum(if(bin >= step, toxic + clean, 0))",
        )
    )
    ranking_key = f"struct(2 * caught / (toxic + flagged), -abs(step - {_THRESHOLD_STEPS * DEFAULT_THRESHOLD}), step)"
    eligible_df = metrics_df.filter(f"least(toxic, clean) >= {max(min_per_label, 1)}")
    return eligible_df.groupBy("language").agg(
        *named(threshold=f"max_by(step, {ranking_key}) / {_THRESHOLD_STEPS}")
    )


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    use: LabelSplitConfig = LabelSplitConfig(),
    architecture: ConvNetConfig = ConvNetConfig(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 is toxic) and score ``documents`` (``doc_id``, ``text``, ``lang``).

    Returns one row per input row with ``doc_id``, ``score`` (the probability of label 1, based only on the full text),
    the language's ``threshold``, and ``flagged``. Null text is scored as an empty string, a null language forms its
    own group, and null IDs and duplicate rows are scored like any other row. Without valid labels, every score is 0.5.
    """
    labels = checkpoint_to_storage(get_valid_labels(labels))
    sample_df = _sample_training_data(documents, labels, use)
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        tuple(Network.from_bytes(_train_network(sample_df, architecture)))
    )

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(Network(*broadcast_params.value).predict(texts))

    # Wrap the language in a struct for a null-safe join key, so a null language also matches its threshold.
    score_col = make_text_udf(predict, "DOUBLE")("text")
    scored_df = checkpoint_to_storage(
        documents.select(
            "doc_id", struct("lang").alias("language"), score_col.alias("score")
        )
    )

    holdout_df = scored_df.distinct().join(
        labels.join(broadcast(sample_df.select("doc_id")), "doc_id", "left_anti"),
        "doc_id",
    )
    thresholds_df = count_rows(scored_df, "language").join(
        fit_language_thresholds(holdout_df, use.min_per_label), "language", "left"
    )
    result_df = (
        build_lookup(thresholds_df, "language")
        .attach(scored_df)
        .fillna(DEFAULT_THRESHOLD, "threshold")
    )
    return result_df.selectExpr(
        "doc_id", "score", "threshold", "score >= threshold AS flagged"
    )
