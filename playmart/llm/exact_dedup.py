"""Exact deduplication using the naming technique of Karp, Miller and Rosenberg (1972).

Texts are split into blocks, which are dictionary-encoded by sorting so that two blocks share an
integer ID (``name``) only if they are equal. Adjacent IDs are paired and re-encoded until one
remains per text. Equality is never decided by a hash, so collisions cannot merge different texts,
and no shuffled row is larger than a block.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import ASCII_WHITESPACE, document_key, text_or_empty
from playmart.operators.joins import skew_aware_join
from playmart.operators.merge import union_all
from playmart.operators.skew import find_hot_key_hashes
from playmart.sources.scratch import materialize, materialized

# Blocks are wide rows, so it takes far fewer of them than usual to overload a task.
_HOT_BLOCK_LIMIT = 256


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 1024, buckets: int = 2**30
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one row per group as kept.

    Returns ``document``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for
    every row. ``text_sha256`` is a fingerprint of the whitespace-stripped text that is stable
    across runs. The row with the most code points is kept, with ties broken by the smallest ID,
    nulls last. Null, empty and blank texts form one group. Duplicate rows all count toward
    ``group_size``, and at most one is kept.

    The sort is partitioned into ``buckets``; neither that nor ``block_bytes`` affects the result.
    """
    content = F.regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", "").cast(
        "binary"
    )
    doc_metadata = docs.groupBy(
        document_key(),
        F.length(text_or_empty()).alias("length"),
        F.sha2(content, 256).alias("text_sha256"),
    ).agg(F.count("*").alias("repeats"))
    with ExitStack() as stack:
        blocks = _split_into_blocks(
            docs.select(document_key(), content.alias("content")), block_bytes
        )
        members = materialize(
            doc_metadata.join(_compute_content_ids(blocks, buckets, stack), "document")
        )
    groups = members.groupBy("identity").agg(
        F.min(F.struct(-F.col("length"), "document"))["document"].alias("keeper"),
        F.sum("repeats").alias("group_size"),
    )
    duplicate_index = F.explode(F.sequence(F.lit(1), "repeats"))
    return (
        skew_aware_join(members, groups, "identity")
        .withColumn("repeat", duplicate_index)
        .select(
            "document",
            "document.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            F.expr("document = keeper AND repeat = 1").alias("kept"),
            "text_sha256",
        )
    )


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``value`` and ``position``, plus its document's ``last`` position.

    Empty content produces one block.
    """
    last_position = F.expr(f"greatest(length(content) - 1, 0) div {block_bytes}")
    exploded = contents.select(
        "*", F.explode(F.sequence(F.lit(0), last_position)).alias("position")
    )
    value = F.substring(
        "content", (F.col("position") * block_bytes + 1).cast("int"), block_bytes
    )
    return exploded.select(
        "document", "position", last_position.alias("last"), value.alias("value")
    )


def _compute_content_ids(
    blocks: DataFrame, buckets: int, stack: ExitStack
) -> DataFrame:
    """Return each document's ``identity``: its final ID and the level at which it was assigned."""
    resolved = []
    for level in count():
        encoded = stack.enter_context(
            materialized(_dictionary_encode(blocks, buckets, stack))
        )
        content_id = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        resolved.append(encoded.filter("last = 0").select("document", content_id))
        pending = encoded.filter("last > 0")
        if pending.isEmpty():
            return union_all(resolved).distinct()
        blocks = _pair_adjacent_ids(pending)


def _dictionary_encode(blocks: DataFrame, buckets: int, stack: ExitStack) -> DataFrame:
    """Replace each ``value`` with an ID, ``name``, built from its bucket and its rank within it.

    To avoid skew, values in hot buckets are deduplicated before ranking and then joined back.
    """
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy("value"))
    value_id = rank.cast("long") * buckets + bucket
    hot_buckets = find_hot_key_hashes(blocks, bucket, _HOT_BLOCK_LIMIT)
    if not hot_buckets:
        return blocks.withColumn("name", value_id).drop("value")
    hot_rows = blocks.filter(bucket.isin(*hot_buckets))
    cold_rows = blocks.filter(~bucket.isin(*hot_buckets))
    id_lookup = hot_rows.select("value").distinct().withColumn("name", value_id)
    hot_encoded = skew_aware_join(
        hot_rows, stack.enter_context(materialized(id_lookup)), "value"
    )
    return cold_rows.withColumn("name", value_id).unionByName(hot_encoded).drop("value")


def _pair_adjacent_ids(encoded: DataFrame) -> DataFrame:
    """Group adjacent IDs into pairs. A trailing unpaired ID is paired with null."""

    def id_at(parity: int) -> Column:
        return F.max(F.when(F.col("position") % 2 == parity, F.col("name")))

    pair_positions = (
        F.expr(f"{column} div 2").alias(column) for column in ("position", "last")
    )
    pair = F.struct(id_at(0).alias("left"), id_at(1).alias("right"))
    return encoded.groupBy("document", *pair_positions).agg(pair.alias("value"))
