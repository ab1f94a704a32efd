"""Exact top-k nearest-neighbour search over sets by Jaccard similarity.

Counting overlaps requires pairing all sets that contain an element, which is quadratic in the
element's frequency. So only *rare* elements are paired, each yielding a bounded number of pairs.
Those counts give every set a lower bound on the similarity of its neighbours. *Common* elements are
then counted only for the pairs that could still reach that bound. Each set probes the shortest
prefix of its common elements that its threshold allows, starting with a high threshold, and a
64-bit bitmap of each set's common elements prunes most pairs inside the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.measures import jaccard_similarity
from playmart.operators.joins import skew_aware_join, join_and_aggregate
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import get_shuffle_partitions
from playmart.sources.scratch import materialize

# An element is rare if it occurs in at most this many sets.
RARE_FREQUENCY_LIMIT = 256

# Thresholds for successive rounds, as fractions of the maximum similarity a set could reach.
_SIMILARITY_THRESHOLDS = (0.8, 0.68, 0.6, 0.5, 0.4, 0.2, 0.0)

# With at most this many query sets left, it is cheap enough to finish the search in one round.
FEW_SEEKERS = 8

# Approximate number of pairs that one task aggregates in memory.
_PAIRS_PER_PARTITION = 2_000_000

# The low six bits of a set's id encode its size class, floor(log2(size)).
_SIZE_CLASSES = 64


def find_nearest_sets(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    rare_limit: int = RARE_FREQUENCY_LIMIT,
) -> DataFrame:
    """Return each set's top ``limit`` neighbours.

    The result has ``owner``, ``position``, ``neighbour``, ``shared`` and ``similarity``.
    ``memberships`` must contain distinct, non-null pairs of ``owner`` and ``element``. Neighbours
    share at least ``min_shared`` elements and are ranked by similarity, then by name.
    """
    memberships = materialize(memberships)
    element_counts = memberships.groupBy("element").count()
    frequent_elements = element_counts.filter(F.col("count") > rare_limit)
    common_ranks = materialize(
        assign_ordered_keys(frequent_elements, "rank", ["count", "element"]).drop(
            "count"
        )
    )
    ranked_memberships = skew_aware_join(memberships, common_ranks, "element", "left")
    set_stats = _assign_set_ids(
        _summarize_sets(ranked_memberships).filter(F.col("size") >= min_shared)
    )
    entries = skew_aware_join(
        ranked_memberships, set_stats.select("owner", "id"), "owner"
    )

    pairs = _count_rare_overlaps(
        entries.filter("rank IS NULL"), set_stats, limit, min_shared
    )
    if not common_ranks.isEmpty():
        remaining_expr = (
            "row_number() OVER (PARTITION BY id ORDER BY rank DESC) AS remaining"
        )
        ranked_entries = entries.filter("rank IS NOT NULL").selectExpr(
            "id", "rank AS element", remaining_expr
        )
        common_entries = materialize(ranked_entries)
        pairs = _add_common_overlaps(
            materialize(pairs), common_entries, set_stats, limit, min_shared
        )
    top_pairs = _join_set_attributes(
        _select_top_pairs(pairs, set_stats, limit, min_shared), set_stats, "owner"
    )
    return top_pairs.selectExpr(
        "owner_a AS owner", "position", "owner_b AS neighbour", "shared", "similarity"
    )


def _summarize_sets(ranked_memberships: DataFrame) -> DataFrame:
    """Compute each set's size and the count, fingerprint and bitmap of its common elements."""
    hashes = (
        F.bit_xor(F.when(F.isnotnull("rank"), F.xxhash64(F.lit(seed), "rank")))
        for seed in (1, 2)
    )
    return ranked_memberships.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.count("rank").alias("common"),
        F.array(*hashes).alias("fingerprint"),
        F.expr("coalesce(bit_xor(shiftleft(1L, int(rank % 64))), 0) AS bits"),
    )


def _assign_set_ids(set_stats: DataFrame) -> DataFrame:
    """Assign compact ids that preserve name order and encode each set's size class."""
    numbered_df = assign_ordered_keys(set_stats, "id", ["owner"])
    id_type = "int" if (numbered_df.count() + 1) * _SIZE_CLASSES < 2**31 else "bigint"
    encoded_id = F.col("id") * _SIZE_CLASSES + F.length(F.bin("size")) - 1
    return materialize(numbered_df.withColumn("id", encoded_id.cast(id_type)))


def _join_set_attributes(
    pairs: DataFrame, set_stats: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        pairs = skew_aware_join(pairs, _alias_for_side(set_stats, side, *columns), side)
    return pairs


def _alias_for_side(set_stats: DataFrame, side: str, *columns: str) -> DataFrame:
    return set_stats.selectExpr(
        f"id AS {side}", *(f"{name} AS {name}_{side}" for name in columns)
    )


def _count_rare_overlaps(
    rare_entries: DataFrame, set_stats: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Count the rare elements that ``a`` shares with each candidate neighbour ``b``.

    Each element's posting list is sent to the sets it contains, so pairs are counted in the
    partition that generates them. The size classes in the ids bound the similarity, which prunes
    most pairs before they are shuffled.
    """
    min_size_b = f"shiftleft(1L, int(b % {_SIZE_CLASSES}))"
    lower_bound = (
        f"if(shared >= {min_shared}, shared / (size_a + 2 * {min_size_b} - shared), 0)"
    )
    max_overlap = "(shared + common_a)"
    upper_bound = (
        f"{max_overlap} / (size_a + greatest({min_size_b} - {max_overlap}, 0))"
    )
    rank_window = Window.partitionBy("a").orderBy(F.desc("at_least"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_and_prune_pairs(joined_df: DataFrame) -> DataFrame:
        pairs = joined_df.withColumn("b", F.explode("ids")).drop("ids").filter("a != b")
        return (
            pairs.groupBy(*pairs.columns)
            .agg(F.count("*").alias("shared"))
            .filter(f"{max_overlap} >= {min_shared}")
            .withColumn("at_least", F.expr(lower_bound))
            .withColumn("bar", F.nth_value("at_least", max(limit, 1)).over(full_window))
            .filter(f"bar IS NULL OR {upper_bound} >= bar")
            .select("a", "b", "shared")
        )

    inverted_index = rare_entries.groupBy("element").agg(
        F.collect_list("id").alias("ids")
    )
    posting_lists = materialize(inverted_index.filter("size(ids) > 1").select("ids"))
    # Posting lists are small but explode into many pairs, so their partitions must not be coalesced.
    num_pairs = (
        posting_lists.selectExpr("sum(bigint(size(ids)) * size(ids))").first()[0] or 0
    )
    num_partitions = max(
        get_shuffle_partitions(posting_lists), num_pairs // _PAIRS_PER_PARTITION
    )
    exploded_df = posting_lists.withColumn("a", F.explode("ids"))
    stats_a = _alias_for_side(set_stats, "a", "size", "common")
    return join_and_aggregate(
        exploded_df, stats_a, "a", count_and_prune_pairs, partitions=num_partitions
    )


def _select_top_pairs(
    pairs: DataFrame, set_stats: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    pairs_with_sizes = _join_set_attributes(
        pairs.filter(F.col("shared") >= min_shared), set_stats, "size"
    )
    scored_pairs = pairs_with_sizes.select(
        "a", "b", "shared", _pair_similarity(F.col("shared")).alias("similarity")
    )
    return top_n_per_group(scored_pairs, ["a"], [F.desc("similarity"), "b"], limit)


def _pair_similarity(overlap: Column) -> Column:
    return jaccard_similarity(overlap, F.col("size_a"), F.col("size_b"))


def _add_common_overlaps(
    rare_pairs: DataFrame,
    common_entries: DataFrame,
    set_stats: DataFrame,
    limit: int,
    min_shared: int,
) -> DataFrame:
    """Compute the full overlap of every pair that could rank in the top ``limit``.

    A set searches beyond its rare pairs only if its common elements alone could reach its lower
    bound (``bar``). Among sets with the same common elements, a smaller one is always at least as
    similar, so only the smallest ``limit + 1`` per fingerprint are indexed. The extra one is needed
    because the query set may be among them.
    """

    def with_lower_bounds(sets: DataFrame, pairs: DataFrame) -> DataFrame:
        kth_neighbours = _select_top_pairs(pairs, set_stats, limit, min_shared).filter(
            F.col("position") == limit
        )
        lower_bounds = kth_neighbours.selectExpr("a AS id", "similarity AS bar")
        return materialize(
            sets.drop("bar").join(lower_bounds, "id", "left").fillna(0.0, "bar")
        )

    sets_with_bounds = with_lower_bounds(set_stats, rare_pairs)
    rare_candidates = _join_set_attributes(
        rare_pairs, sets_with_bounds, "size", "common", "bits", "bar"
    )
    is_candidate = _can_reach_threshold(
        "bar_a", F.col("shared"), F.least("common_a", "common_b"), min_shared
    )
    verified_pairs = materialize(
        _add_verified_overlap(rare_candidates.filter(is_candidate), common_entries)
    )

    eligible_sets = sets_with_bounds.filter(F.col("common") >= min_shared)
    smallest_sets = top_n_per_group(
        eligible_sets, ["fingerprint"], ["size", "id"], limit + 1
    )
    index_entries = materialize(
        _lookup_common_entries(smallest_sets, common_entries, "b")
    )
    query_sets = eligible_sets.filter("common / size >= bar")
    for fraction in _SIMILARITY_THRESHOLDS:
        if not (num_pending := query_sets.count()):
            break
        threshold = F.greatest(
            "bar",
            F.expr("common / size") * (fraction if num_pending > FEW_SEEKERS else 0.0),
        )
        query_sets = query_sets.withColumn("goal", threshold)
        candidates = _meetings(
            _lookup_common_entries(query_sets, common_entries, "a", "goal"),
            index_entries,
            min_shared,
        )
        combined_pairs = verified_pairs.unionByName(
            _add_verified_overlap(candidates, common_entries)
        )
        verified_pairs = materialize(
            combined_pairs.groupBy("a", "b").agg(F.max("shared").alias("shared"))
        )
        query_sets = with_lower_bounds(query_sets, verified_pairs).filter("bar < goal")
    return verified_pairs


def _lookup_common_entries(
    sets: DataFrame, common_entries: DataFrame, side: str, *extra_columns: str
) -> DataFrame:
    entries = common_entries.toDF(side, "element", f"remaining_{side}")
    return skew_aware_join(
        entries,
        _alias_for_side(sets, side, "size", "common", "bits", *extra_columns),
        side,
    )


def _meetings(seekers: DataFrame, findable: DataFrame, min_shared: int) -> DataFrame:
    """Generate candidate pairs by joining query entries (``seekers``) to the index (``findable``).

    A pair is kept if its common elements, from the rarest shared one on, could reach the threshold.
    """
    in_prefix = F.expr("remaining_a / size_a >= goal_a") & (
        F.col("remaining_a") >= min_shared
    )
    matches = skew_aware_join(
        materialize(seekers.filter(in_prefix)), findable, "element"
    ).filter("a != b")
    is_candidate = _can_reach_threshold(
        "goal_a", F.lit(0), F.least("remaining_a", "remaining_b"), min_shared
    )
    pairs = (
        matches.filter(is_candidate).select("a", "b", "common_a", "common_b").distinct()
    )
    return pairs.withColumn("shared", F.lit(0).cast("bigint"))


def _can_reach_threshold(
    threshold_col: str,
    known_overlap: Column,
    max_common_overlap: Column,
    min_shared: int,
) -> Column:
    """Check whether an upper bound on a pair's overlap reaches the threshold and ``min_shared``.

    Each bit in which the two bitmaps differ implies a common element that only one set contains.
    """
    bitmap_bound = F.expr("(common_a + common_b - bit_count(bits_a ^ bits_b)) div 2")
    max_overlap = known_overlap + F.least(max_common_overlap, bitmap_bound)
    return (max_overlap >= min_shared) & (
        _pair_similarity(max_overlap) >= F.col(threshold_col)
    )


def _add_verified_overlap(pairs: DataFrame, common_entries: DataFrame) -> DataFrame:
    """Add the exact common-element overlap to ``shared``, probing from the side with fewer of them."""
    a_has_fewer = F.expr("common_a <= common_b AS a_has_fewer")
    candidates = materialize(pairs.select("a", "b", "shared", a_has_fewer))
    probes = candidates.selectExpr(
        "a", "b", "if(a_has_fewer, a, b) AS id", "if(a_has_fewer, b, a) AS other"
    )
    elements = common_entries.select("id", "element")
    matches = skew_aware_join(probes, elements, "id")
    matches = matches.join(
        elements.toDF("other", "element"), ["other", "element"], "left_semi"
    )
    counts = candidates.select("a", "b", "shared").unionByName(
        matches.selectExpr("a", "b", "1L AS shared")
    )
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
