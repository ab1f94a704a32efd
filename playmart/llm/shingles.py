"""Word shingling with corpus-wide document frequencies.

One row per shingle would be several times larger than the texts. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block's shingle counts are packed into arrays
and shuffled to hash-range buckets, and each bucket returns a one-byte frequency level per shingle.
A shingle that occurs in every document therefore adds only one entry per block to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.batches import flatten_list_array, sorted_unique
from playmart.llm.corpus import document_key, text_or_empty
from playmart.operators.skew import get_shuffle_partitions

# A text's sorted shingle hashes and the quantized document frequency (level) of each.
ShinglesWithLevels = tuple[np.ndarray, np.ndarray]

_BLOCK_BYTES = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct ``width``-word shingles of a text as sorted 64-bit hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    return sorted_unique(hashes)


def quantize_document_frequency(doc_counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to three levels per doubling; a frequency of 1 is level 0."""
    return np.rint(3 * np.log2(doc_counts)).astype(np.int8)


def map_shingle_sets(
    docs: DataFrame,
    width: int,
    func: Callable[[Iterable[ShinglesWithLevels]], list[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block's shingle sets; return ``document`` and ``result_ddl`` columns.

    A shingle has the same frequency level in every document. The level is never underestimated,
    and is overestimated only on a 32-bit fingerprint collision within a bucket, which affects
    about one shingle in several thousand.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(get_shuffle_partitions(docs), ceil(total_bytes / _BLOCK_BYTES))
    keyed = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    blocks = keyed.withColumn(
        "block", F.pmod(F.xxhash64("document"), F.lit(n_partitions))
    )
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    output_schema = StructType([keyed.schema["document"], *result_schema])

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        return [hash_shingles(text, width) for text in block["text"].to_pylist()]

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles_by_bucket(
            np.concatenate(shingle_block(block)), block["block"][0], n_partitions
        )

    def map_block(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        shingle_sets = shingle_block(block)
        _, inverse_indices = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        levels = flatten_list_array(block_levels.sort_by("bucket")["levels"])[0][
            inverse_indices
        ]
        end_offsets = np.cumsum([len(shingles) for shingles in shingle_sets])
        result = pa.Table.from_pylist(
            func(zip(shingle_sets, np.split(levels, end_offsets))), arrow_schema
        )
        return result.add_column(0, "document", block["document"])

    counts_schema = (
        "block bigint, bucket bigint, fingerprints array<int>, counts array<int>"
    )
    levels_schema = "block bigint, bucket bigint, levels array<tinyint>"
    counts_df = blocks.groupBy("block").applyInArrow(count_shingles, counts_schema)
    levels_df = counts_df.groupBy("bucket").applyInArrow(
        _compute_levels_by_block, levels_schema
    )
    return (
        blocks.groupBy("block")
        .cogroup(levels_df.groupBy("block"))
        .applyInArrow(map_block, output_schema)
    )


def _count_shingles_by_bucket(
    shingles: np.ndarray, block_id: pa.Scalar, n_buckets: int
) -> pa.Table:
    """Count a block's shingles, returning one row per non-empty bucket.

    A hash's upper 32 bits select the bucket, preserving order; the lower 32 are its fingerprint.
    """
    distinct, counts = np.unique(shingles, return_counts=True)
    bucket_ids, starts = np.unique(
        (distinct >> 32) * np.uint64(n_buckets) >> 32, return_index=True
    )
    offsets = pa.array(np.append(starts, len(distinct)), pa.int32())
    return pa.table(
        {
            "block": pa.repeat(block_id, len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
            "fingerprints": pa.ListArray.from_arrays(
                offsets, distinct.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _compute_levels_by_block(bucket: pa.Table) -> pa.Table:
    fingerprints, offsets = flatten_list_array(bucket["fingerprints"])
    _, shingle_ids = np.unique(fingerprints, return_inverse=True)
    levels = quantize_document_frequency(
        np.bincount(shingle_ids, flatten_list_array(bucket["counts"])[0])
    )[shingle_ids]
    levels_by_block = pa.ListArray.from_arrays(offsets, levels)
    return bucket.select(["block", "bucket"]).append_column("levels", levels_by_block)
