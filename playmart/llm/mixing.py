"""Weighted mixing of sources, where each contributes exactly its target number of words.

Each source's documents are shuffled by a seeded hash, and a cumulative word count determines where
the source's budget ends. A budget larger than the source is filled with full epochs first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    text_or_empty,
    join_verdicts,
)
from playmart.operators.joins import skew_aware_join
from playmart.sources.scratch import materialize, materialized

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def make_fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns the given weight to each listed source and 0 to the others."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def make_cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", F.lit(True))
        ranked = _with_exclusive_prefix_sum(
            single_group, "all", [F.asc_nulls_last("source")], F.lit(1)
        )
        weight = F.lit(list(weights))[F.col("before") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row.

    Returns ``document``, ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of
    its ``source``, and the words ``taken`` across all epochs. The total budget is ``share`` of all
    words, split between sources by weight. Targets are capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources. Each source contributes exactly its
    rounded target, which truncates at most one of its documents.

    Null is treated as a regular source. A text without words has size 0 and contributes nothing.
    Duplicate rows count as separate documents. The plan depends on the seed, not on partitioning.
    """
    word_counts = docs.select(
        document_key(),
        F.struct("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+"))
        .cast("long")
        .alias("size"),
    )
    with materialized(word_counts) as sizes:
        sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        with materialized(
            weight_fn(sources.withColumn("source", F.col("origin.source")))
        ) as weighted:
            targets = materialize(_compute_source_targets(weighted, share, max_epochs))
        shuffle_order = [F.xxhash64(F.lit(seed), "document"), F.col("document")]
        ordered = _with_exclusive_prefix_sum(
            sizes, "origin", shuffle_order, F.col("size")
        )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    remainder = budget % epoch_size
    last_epoch_words = F.least(
        F.greatest(remainder - F.col("before"), F.lit(0)), "size"
    )
    sampled_words = (full_epochs * F.col("size") + last_epoch_words).alias("taken")
    return skew_aware_join(ordered, targets, "origin").select(
        "document", "document.doc_id", "size", "source_size", "target", sampled_words
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which it is sampled.

    If a source's budget ends inside a text, that copy is truncated after the last sampled word, and
    its ``n_chars`` column is updated if present.
    """
    allocations = (
        plan.filter("taken > 0")
        .groupBy("document", "size")
        .agg(F.sum("taken").alias("taken"))
    )
    epoch_offsets = F.explode(F.sequence(F.lit(0), F.col("taken") - 1, "size"))
    copies = join_verdicts(docs, allocations).withColumn("start", epoch_offsets)
    remaining = F.col("taken") - F.col("start")
    words = F.split("row.text", f"(?<=[^{ASCII_WHITESPACE}])(?=[{ASCII_WHITESPACE}])")
    truncated_text = F.array_join(F.slice(words, 1, remaining.cast("int")), "")
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(remaining < F.col("size"), truncated_row).otherwise(F.col("row"))
    return copies.select(row.alias("row")).select("row.*")


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's word target by water-filling.

    The words per unit of weight are raised until the uncapped sources cover the remaining budget.
    """
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        required_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if required_per_weight <= words_per_weight:
            target = F.least(F.col("weight") * words_per_weight, cap).cast("double")
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = required_per_weight


def _with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_by: Sequence[Column], value: Column
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the preceding rows of the same group.

    Range partitioning splits large groups into evenly sized partitions (``stretch``). Rows are
    summed within each partition, so the group-wide window only processes partition totals. The
    partitioned data is materialized because range boundaries are sampled and could otherwise change.
    """
    repartitioned = df.repartitionByRange(F.col(group_col), *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("stretch", F.spark_partition_id())
    )
    totals = with_partition_id.groupBy(group_col, "stretch").agg(
        F.sum(value).alias("total")
    )
    offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stretch")
    ) - F.col("total")
    offsets = totals.select(group_col, "stretch", offset.alias("offset"))
    window = Window.partitionBy(group_col, "stretch").orderBy(*order_by)
    running_total = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = with_partition_id.join(offsets, [group_col, "stretch"])
    return joined.select(
        *df.columns, (F.col("offset") + running_total - value).alias("before")
    )
