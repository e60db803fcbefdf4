"""Mix sources to target weights, using full epochs followed by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis (2006): each document draws an exponentially distributed key with its quality
as the rate, and each source's documents are selected in key order until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, greatest, lit, log1p

from tabrisk.frames import named
from tabrisk.functions.arithmetic import finite, random_fraction
from tabrisk.functions.literals import literal, map_values
from tabrisk.llm.rows import document_key, build_lookup, replicate_documents
from tabrisk.llm.statistics import RATIO_EXPRESSIONS, compute_text_counts
from tabrisk.operators.ordering import number_rows, with_running_totals
from tabrisk.sources.storage import checkpoint_to_storage

# Either a weight per source name, or a sequence of weights cycled over the sources in code point order, nulls last.
SourceWeights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 0.01


def compute_size_and_quality(documents: DataFrame) -> DataFrame:
    """Return each row's key ``doc``, ``source``, ``size`` in words, and a ``quality`` score that penalizes noise."""
    text_counts = documents.select(
        document_key(), "source", compute_text_counts("text").alias("counts")
    )
    quality = " * ".join(f"(1 - {ratio})" for ratio in RATIO_EXPRESSIONS.values())
    return text_counts.select("doc", "source", "counts.*").select(
        "doc", "source", *named(size="n_words", quality=quality)
    )


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError(f"weights must be given, finite and not negative: {weights}")
    if isinstance(weights, Mapping):
        weight = map_values(
            "source",
            weights,
            otherwise=f"if(source IS NULL, {literal(weights.get(None, 0))}, 0)",
        )
        return checkpoint_to_storage(
            sources.withColumn("weight", weight.cast("double"))
        )
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank", start=0).rows
    return ranked.withColumn(
        "weight", expr(f"double({literal(values)}[int(rank % {len(values)})])")
    )


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds ``max_epochs`` epochs."""
    capacity = f"{max_epochs} * source_size"
    budget_per_weight = 0.0
    while True:
        is_capped = f"{capacity} <= {literal(budget_per_weight)} * weight"
        total_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, {capacity}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).collect()[0]
        next_budget_per_weight = (
            ((total_size if budget is None else budget) - capped_size) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_budget_per_weight <= budget_per_weight:
            return sources.withColumn(
                "target",
                expr(
                    f"least(double({capacity}), {literal(budget_per_weight)} * weight)"
                ),
            )
        budget_per_weight = next_budget_per_weight


def plan_mix(
    doc_stats: DataFrame,
    weights: SourceWeights,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, given its ``doc``, ``source``, ``size`` and ``quality``.

    ``budget`` has the same unit as ``size`` and defaults to the total size. The result adds ``source_size``, the
    source's ``target``, ``copies`` and ``taken``. Documents are never split, so a source deviates from its target by at
    most half a document. The random keys depend only on ``seed`` and ``doc``, so results are reproducible.

    Null is treated as a source of its own, and sources missing from ``weights`` get weight 0. Rows with a null or zero
    size are never sampled. A quality that is null, non-finite or below ``MIN_QUALITY`` is replaced by ``MIN_QUALITY``.
    Duplicate rows are counted separately.
    """
    rate = greatest(finite("quality"), lit(MIN_QUALITY))
    sampling_key = -log1p(-random_fraction(seed, "mix", "doc")) / rate
    rows = checkpoint_to_storage(
        doc_stats.select(
            "doc",
            "source",
            expr("greatest(bigint(size), 0) AS size"),
            sampling_key.alias("key"),
        )
    )

    sources = _with_source_weights(
        rows.groupBy("source").agg(*named(source_size="sum(size)", n="count(*)")),
        weights,
    )
    # Struct equality is null-safe for fields, so wrapping the join key lets the null source match its target too.
    join_key = "struct(source) AS group"
    targets = _allocate_budget(sources, budget, max_epochs).selectExpr(
        join_key, "source_size", "target", "n"
    )
    running_totals = with_running_totals(
        rows, ["source"], ["key", "doc"], ["size"]
    ).selectExpr("*", join_key)

    full_epochs = "floor(target / source_size)"
    is_sampled = f"running_size - size / 2 < target - {full_epochs} * source_size"
    copies = f"if(size = 0, 0, {full_epochs} + int({is_sampled}))"
    plan_cols = named(copies=copies, taken=f"{copies} * size")
    return (
        build_lookup(targets, "group")
        .attach(running_totals)
        .select("doc", "source", "size", "source_size", "target", *plan_cols)
    )


def mix_documents(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with one row per sampled copy and all columns preserved. ``budget`` is in words."""
    return replicate_documents(
        documents,
        plan_mix(
            compute_size_and_quality(documents), weights, budget, max_epochs, seed
        ),
    )
