"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

A code is an array of m segments. Two codes that differ in fewer than m * (r + 1) bits differ in at
most r bits of some segment, so probing a hash table per segment up to radius r finds them all. The
radius grows each round, and a query finishes once its k-th distance is covered. A larger corpus has
closer neighbours, so it needs fewer rounds.

Codes are hash-partitioned into shards by id, so that duplicate codes do not cause skew. Each round
cogroups every shard with every block of pending queries and merges the results into the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import flatten_list_array
from playmart.operators.ranking import filter_not_null, top_n_per_group
from playmart.sources.scratch import materialize, materialized

SEGMENT_BITS = 16

# In a full shard a probe returns a few codes on average, so probing costs less than verification.
_SHARD_ROWS = 2**18
_MIN_SHARD_SIZE = 2**10
_BLOCK_QUERIES = 2**14
_CANDIDATE_BATCH_SIZE = 2**21
_NEIGHBOUR_SCHEMA = "query_id bigint, neighbour_id bigint, distance int"


def binarize_embedding(vector: Column) -> Column:
    """Encode one bit per dimension, set for positive values. Null or empty vectors return null."""

    def pack_segment(start: Column) -> Column:
        def append_bit(acc: Column, offset: Column) -> Column:
            value = F.get(vector, start + offset)
            return acc * 2 + F.when((value > 0) & ~F.isnan(value), 1).otherwise(0)

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)), F.lit(0), append_bit
        )

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(SEGMENT_BITS))
    return F.when(F.size(vector) > 0, F.transform(starts, pack_segment))


def find_nearest_codes(queries: DataFrame, corpus: DataFrame, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours of each query by Hamming distance.

    Returns ``query_id``, a 1-based ``position``, ``neighbour_id`` and ``distance`` in bits.

    Both inputs have an integer ``id`` and a ``code``: an array of 16-bit segments, where null and
    missing segments count as 0. Ties go to the smaller id, and a query that is in the corpus matches
    itself. Rows without an id or a code are dropped, and duplicate ids keep their smallest code.
    If the corpus has fewer than k rows, all of them are returned.
    """
    spark = corpus.sparkSession
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        corpus, queries = materialize_scoped(_codes(corpus)), materialize_scoped(
            _codes(queries)
        )
        corpus_size = corpus.count()
        segments = corpus.union(queries).agg(F.max(F.size("code"))).first()[0]
        parallelism = min(
            spark.sparkContext.defaultParallelism, ceil(corpus_size / _MIN_SHARD_SIZE)
        )
        shards, k = max(parallelism, ceil(corpus_size / _SHARD_ROWS)), min(
            k, corpus_size
        )
        top_k = spark.createDataFrame([], f"{_NEIGHBOUR_SCHEMA}, position int")
        pending = queries.withColumn("bound", F.lit(None).cast("int"))
        radius = 0
        while k and (n_pending := pending.count()):
            blocks = ceil(n_pending / _BLOCK_QUERIES)
            candidates = _search_round(
                pending, corpus, blocks, shards, segments, radius, k
            )
            merged = top_k.drop("position").unionByName(candidates)
            top_k = materialize_scoped(
                top_n_per_group(merged, ["query_id"], ["distance", "neighbour_id"], k)
            )
            radius += 1
            bounds = top_k.filter(F.col("position") == k).select("query_id", "distance")
            bounded = queries.join(bounds.toDF("id", "bound"), "id", "left")
            pending = bounded.filter(
                F.isnull("bound") | (F.col("bound") >= segments * radius)
            )
        return materialize(
            top_k.select("query_id", "position", "neighbour_id", "distance")
        )


def _codes(df: DataFrame) -> DataFrame:
    code = F.transform("code", lambda segment: F.coalesce(segment, F.lit(0)))
    valid_df = filter_not_null(df, "id").filter(F.size("code") > 0)
    return valid_df.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(code).alias("code")
    )


def _search_round(
    queries: DataFrame,
    corpus: DataFrame,
    blocks: int,
    shards: int,
    segments: int,
    radius: int,
    k: int,
) -> DataFrame:
    """Return the top k codes per query and shard whose nearest segment differs in ``radius`` bits."""

    def group_by_tile(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumn(
            hash_col, F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.groupBy("block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = _ShardIndex(
            shard["id"].to_numpy(), _codes_to_matrix(shard["code"], segments), k
        )
        bounds = block["bound"].fill_null(segments * SEGMENT_BITS).to_numpy()
        hits = index.search(_codes_to_matrix(block["code"], segments), bounds, radius)
        query_idx, distances, neighbour_ids = np.hstack(
            [np.empty((3, 0), np.int64), *hits]
        )
        columns = [
            block["id"].take(query_idx),
            neighbour_ids,
            distances.astype(np.int32),
        ]
        return pa.table(columns, ["query_id", "neighbour_id", "distance"])

    grouped_queries = group_by_tile(queries, "block", blocks, "shard", shards)
    grouped_corpus = group_by_tile(corpus, "shard", shards, "block", blocks)
    return grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search_tile, _NEIGHBOUR_SCHEMA
    )


def _codes_to_matrix(codes: pa.ChunkedArray, segments: int) -> np.ndarray:
    values, offsets = flatten_list_array(codes)
    matrix = np.zeros((len(codes), segments), np.uint16)
    matrix[np.arange(segments) < np.diff(offsets)[:, None]] = values
    return matrix


class _ShardIndex:
    """An index over a shard's codes, with one lookup table per segment.

    Only the k smallest ids of each distinct code are indexed, since no others can be returned.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        _, code_groups = np.unique(codes, axis=0, return_inverse=True)
        keep_idx = _top_k_indices_per_group(k, code_groups.ravel(), ids)
        self._ids = ids[keep_idx]
        self._codes = codes[keep_idx]
        self._k = k
        self._rows = np.argsort(self._codes.T, axis=1, kind="stable")
        self._starts = [
            np.searchsorted(segment[rows], np.arange(2**SEGMENT_BITS + 1))
            for segment, rows in zip(self._codes.T, self._rows)
        ]

    def search(
        self, queries: np.ndarray, bounds: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield one array per query batch, with three rows: query index, distance and neighbour id."""
        values = np.arange(2**SEGMENT_BITS)
        flip_masks = values[np.bitwise_count(values) == radius]
        batch_size = max(
            1, _CANDIDATE_BATCH_SIZE // max(len(flip_masks), len(self._ids))
        )
        for start in range(0, len(queries), batch_size):
            batch_idx = np.arange(start, min(start + batch_size, len(queries)))
            hits = []
            for segment in range(queries.shape[1]):
                probe_idx, row_idx = self._probe(
                    segment, queries[batch_idx, segment, None] ^ flip_masks
                )
                query_idx = batch_idx[probe_idx // len(flip_masks)]
                segment_distances = np.bitwise_count(
                    queries[query_idx] ^ self._codes[row_idx]
                )
                distances = segment_distances.sum(axis=1, dtype=np.int64)
                # Emit a pair only for the first of its nearest segments, to avoid duplicates.
                keep = (segment_distances.argmin(axis=1) == segment) & (
                    distances <= bounds[query_idx]
                )
                hits.append(
                    np.stack(
                        [query_idx[keep], distances[keep], self._ids[row_idx[keep]]]
                    )
                )
            verified = np.hstack(hits)
            yield verified[:, _top_k_indices_per_group(self._k, *verified)]

    def _probe(self, segment: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``values`` in a segment's table and return each hit's value index and row index."""
        starts = self._starts[segment][values.ravel()]
        counts = self._starts[segment][values.ravel() + 1] - starts
        probe_idx = np.repeat(np.arange(len(counts)), counts)
        positions = (starts + counts - np.cumsum(counts))[probe_idx] + np.arange(
            len(probe_idx)
        )
        return probe_idx, self._rows[segment][positions]


def _top_k_indices_per_group(
    k: int, group: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the first k elements of each group, ordered by ``sort_keys``."""
    sorted_idx = np.lexsort((*reversed(sort_keys), group))
    sorted_groups = group[sorted_idx]
    return sorted_idx[
        np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
        < k
    ]
