"""Exact similarity self-join of documents by the Jaccard similarity of their word shingles.

1. Shingles are ranked by corpus frequency (``shingles``). A document with too many unique shingles
   cannot reach the threshold and is pruned. Identical sets are deduplicated into one *node*.
2. Nodes that share a prefix signature (``prefixes``) are candidates, but candidate pairs are never
   materialized. Each node is assigned to the cluster (``camp``) of its most frequent signature
   leader, which groups near-duplicates. Signatures only determine which clusters to compare.
3. Candidates are verified in tiles of bounded size (``tiles``).

For connected components, each cluster is first verified in overlapping slices, which connects a
group of near-duplicates at linear cost. All candidates that are still disconnected are then
verified too, so no match is missed.

Shingles are compared by 64-bit hashes: for two texts of a million words each, the chance that a
collision overcounts their overlap by one is about one in twenty million.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.prefixes import PrefixSignatureScheme
from playmart.llm.shingles import ShinglesWithLevels, map_shingle_sets
from playmart.llm.tiles import BOTH, LEFT, RIGHT, required_slice_count, verify_tiles
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize, materialized

FREQUENCY_CLASS_LIMITS = (32, 4096)

# Smaller components stay grouped by cluster, which limits the number of group pairs per signature.
LARGE_COMPONENT = 64

_PROFILE_SCHEMA = """
    size bigint, digest binary, tokens array<bigint>, signatures array<bigint>,
    indexed array<boolean>, commonness double
"""


class SimilarityEdges(NamedTuple):
    """Similar ``pairs`` of representatives (``a`` < ``b``) and each ``doc_id``'s ``representative``."""

    pairs: DataFrame
    members: DataFrame


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Group documents into the connected components of their Jaccard similarity graph.

    Returns one row per input row with ``document``, ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the component) and ``kept`` (whether the document represents its component).
    A text without words matches nothing. Null ids sort last, and duplicate rows get the same result.
    """
    with ExitStack() as stack:
        join = _SimilarityJoin(docs, width, threshold, class_limits, stack)
        grouped_docs = materialize(join.documents_by(join.components()))
    representative = F.coalesce("first", "document")
    return _with_first_document(grouped_docs).select(
        "document",
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == F.col("document")).alias("kept"),
    )


def find_jaccard_edges(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> SimilarityEdges:
    """Find all similar pairs of distinct shingle sets. Identical sets share one representative.

    Edge cases are handled as in ``find_jaccard_components``. Prefer that function if large groups
    of near-duplicates are expected, since their edge count grows quadratically with group size.
    """
    with ExitStack() as stack:
        join = _SimilarityJoin(docs, width, threshold, class_limits, stack)
        grouped_docs = _with_first_document(
            materialize(join.documents_by(join.each_alone()))
        )
        pairs = materialize(join.links())
    representative_ids = (
        filter_not_null(grouped_docs, "group")
        .select("group", "first.doc_id")
        .distinct()
    )
    for endpoint in "ab":
        pairs = skew_aware_join(
            pairs, representative_ids.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    return SimilarityEdges(
        pairs.selectExpr("least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b"),
        grouped_docs.selectExpr(
            "document.doc_id", "coalesce(first, document).doc_id AS representative"
        ),
    )


class _SimilarityJoin:
    """The materialized intermediate results of one join, valid until ``stack`` is closed."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        class_limits: Sequence[int],
        stack: ExitStack,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        self._scratch = stack
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        profile_fn = partial(
            _build_profiles, PrefixSignatureScheme(self._threshold, class_limits)
        )
        with materialized(
            map_shingle_sets(docs, width, profile_fn, _PROFILE_SCHEMA)
        ) as profiles:
            self._documents = self._stored(
                profiles.select("document", "size", "digest")
            )
            sets = (
                filter_not_null(profiles, "commonness")
                .drop("document")
                .dropDuplicates(["digest"])
            )
            self._sets = self._stored(
                sets.withColumn("node", F.monotonically_increasing_id())
            )
        self._entries = self._stored(_find_shared_signatures(self._sets))
        self._camps = self._stored(_camps(self._entries))

    def documents_by(self, groups: DataFrame) -> DataFrame:
        """Return each ``document`` with its ``size`` and its node's ``group`` (null without a node)."""
        digest_groups = (
            self._sets.select("digest", "node").join(groups, "node").drop("node")
        )
        grouped_docs = skew_aware_join(
            filter_not_null(self._documents, "digest"), digest_groups, "digest"
        )
        pruned_docs = self._documents.filter("digest IS NULL")
        return grouped_docs.unionByName(pruned_docs, allowMissingColumns=True).drop(
            "digest"
        )

    def each_alone(self) -> DataFrame:
        return self._sets.selectExpr("node", "node AS group")

    def links(self) -> DataFrame:
        candidate_groups = self._camps.selectExpr(
            "node", "camp AS party", "false AS settled"
        )
        edges = self._verify(self._contested_tiles(candidate_groups), spanning=False)
        return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def components(self) -> DataFrame:
        slice_counts = self._camps.groupBy("camp").agg(
            required_slice_count(F.col("size")).alias("slices")
        )
        clusters = skew_aware_join(self._camps, self._stored(slice_counts), "camp")
        local_components = connected_components(
            self._sets, self._verify(_build_intra_group_tiles(clusters), spanning=True)
        )
        is_large = F.col("size") >= LARGE_COMPONENT
        candidate_groups = local_components.join(clusters.drop("size"), "node").select(
            "node",
            F.when(is_large, F.col("component"))
            .otherwise(-1 - F.col("camp"))
            .alias("party"),
            (is_large | (F.col("slices") == 1)).alias("settled"),
        )
        groups = local_components.selectExpr("node", "component AS group")
        cross_edges = self._stored(
            self._verify(self._contested_tiles(candidate_groups), spanning=True)
        )
        for endpoint in "ab":
            cross_edges = skew_aware_join(
                cross_edges, groups.toDF(endpoint, f"{endpoint}_group"), endpoint
            )
        cross_edges = self._stored(
            cross_edges.selectExpr("a_group AS a", "b_group AS b").filter("a != b")
        )
        if cross_edges.isEmpty():
            return groups
        merged = connected_components(
            groups.selectExpr("group AS node").distinct(), cross_edges
        )
        group_mapping = merged.selectExpr("node AS group", "component")
        return skew_aware_join(groups, group_mapping, "group").selectExpr(
            "node", "component AS group"
        )

    def _contested_tiles(self, candidate_groups: DataFrame) -> DataFrame:
        """Build tiles for candidates across groups (``party``), or within one not yet ``settled``.

        Each group pair has an indexed side (``host``) and a probe side (``guest``). Each side
        contributes only the nodes that share a signature with the other.
        """
        entries = self._stored(
            self._entries.drop("leader").join(candidate_groups, "node")
        )
        any_indexed = F.max("indexed").alias("can_host")
        group_signatures = entries.groupBy("signature", "party", "settled").agg(
            any_indexed
        )
        indexed_groups = group_signatures.filter("can_host").selectExpr(
            "signature", "party AS host"
        )
        matches = group_signatures.join(indexed_groups, "signature").filter(
            "party != host OR NOT settled"
        )
        group_pairs = self._stored(
            matches.selectExpr("signature", "host", "party AS guest")
        )

        def join_side(nodes: DataFrame, group_col: str, side: int) -> DataFrame:
            keyed_pairs = group_pairs.withColumn("party", F.col(group_col))
            joined = skew_aware_join(nodes, keyed_pairs, ["signature", "party"])
            return joined.select(
                "host", "guest", "node", "size", F.lit(side).alias("side")
            )

        left_nodes = join_side(entries.filter("indexed"), "host", LEFT)
        candidates = self._stored(
            left_nodes.union(join_side(entries, "guest", RIGHT)).distinct()
        )
        return _build_cross_group_tiles(candidates)

    def _verify(self, tile_assignments: DataFrame, spanning: bool) -> DataFrame:
        return verify_tiles(tile_assignments, self._sets, self._threshold, spanning)

    def _stored(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(materialized(df))


def _build_profiles(
    scheme: PrefixSignatureScheme, sets: Iterable[ShinglesWithLevels]
) -> list[dict]:
    """Build one profile row per document.

    Every row has a size, and documents that could match another also have a digest. The remaining
    fields are only set on the first row with each digest.
    """
    rows, seen_digests = [], set()
    for tokens, levels in sets:
        row = {"size": len(tokens)}
        digest = xxhash.xxh3_128_digest(tokens.tobytes())
        if digest in seen_digests:
            row["digest"] = digest
        elif signatures := scheme.signatures(tokens, levels):
            seen_digests.add(digest)
            row.update(
                digest=digest,
                tokens=tokens[levels > 0].view(np.int64),
                signatures=list(signatures),
                indexed=list(signatures.values()),
                commonness=np.sort(levels)[: len(levels) // 4 + 1].mean(),
            )
        rows.append(row)
    return rows


def _find_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return the entries of signatures that generate candidates, with each signature's ``leader``.

    The leader is the indexed node whose rarest tokens are the most frequent. Among near-duplicates,
    this is the least edited copy.
    """
    exploded_signatures = F.inline(
        F.arrays_zip(F.col("signatures").alias("signature"), "indexed")
    )
    entries = sets.select("node", "size", "commonness", exploded_signatures)
    leader = F.max(F.when(F.col("indexed"), F.struct("commonness", "node")))["node"]
    signature_stats = entries.groupBy("signature").agg(
        leader.alias("leader"), F.count("*").alias("nodes")
    )
    shared = (
        filter_not_null(signature_stats, "leader").filter("nodes > 1").drop("nodes")
    )
    return skew_aware_join(entries.drop("commonness"), shared, "signature")


def _camps(entries: DataFrame) -> DataFrame:
    return entries.groupBy("node", "size").agg(
        F.mode("leader", deterministic=True).alias("camp")
    )


def _build_intra_group_tiles(clusters: DataFrame) -> DataFrame:
    """Hash each node to two slices of its cluster so they overlap, and add the leader to all slices."""
    slice_ids = F.array_distinct(
        F.array(*(_hash_to_slice(F.col("slices"), seed) for seed in range(2)))
    )
    members = clusters.select("node", "camp", F.explode(slice_ids).alias("slice"))
    leaders = members.selectExpr("camp AS node", "camp", "slice").distinct()
    assignments = members.filter("node != camp").union(leaders)
    return assignments.select(
        "node", F.struct("camp", "slice").alias("tile"), F.lit(BOTH).alias("side")
    )


def _build_cross_group_tiles(candidates: DataFrame) -> DataFrame:
    """Build a tile for every combination of a ``host`` slice and a ``guest`` slice in a group pair."""
    is_left = F.col("side") == LEFT
    grid_shapes = candidates.groupBy("host", "guest").agg(
        required_slice_count(F.when(is_left, F.col("size"))).alias("rows"),
        required_slice_count(F.when(~is_left, F.col("size"))).alias("columns"),
    )
    slice_id = _hash_to_slice(
        F.when(is_left, F.col("rows")).otherwise(F.col("columns")), seed=0
    )
    n_replicas = F.when(is_left, F.col("columns")).otherwise(F.col("rows"))
    replicated = skew_aware_join(candidates, grid_shapes, ["host", "guest"]).select(
        "*",
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("other"),
    )
    grid_position = F.when(is_left, F.array("own", "other")).otherwise(
        F.array("other", "own")
    )
    return replicated.select(
        "node", F.struct("host", "guest", grid_position).alias("tile"), "side"
    )


def _hash_to_slice(n_slices: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), n_slices)


def _with_first_document(df: DataFrame) -> DataFrame:
    """Add ``first``: the smallest document in each row's ``group``, or null for ungrouped rows."""
    grouped = filter_not_null(df, "group")
    first_docs = grouped.groupBy("group").agg(F.min("document").alias("first"))
    ungrouped = df.filter(F.isnull("group"))
    return skew_aware_join(grouped, first_docs, "group").unionByName(
        ungrouped, allowMissingColumns=True
    )
