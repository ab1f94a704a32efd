"""Exact set similarity join: all pairs of sets whose Jaccard similarity reaches a threshold.

Similar sets must share some of their rarest elements (prefix filtering: Xiao, Wang, Lin and Yu,
2008; Wang, Li and Feng, 2012). Sets are therefore joined only on those prefixes, which avoids very
frequent elements, and exact overlaps are computed only for pairs that pass the positional filter.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.measures import jaccard_similarity
from playmart.operators.joins import skew_aware_join
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.skew import apply_with_skew_handling
from playmart.sources.scratch import materialize

# Prefixes are long enough for a similar pair to match on this many elements.
_MIN_PREFIX_MATCHES = 2


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return each similar pair as ``owner_a`` < ``owner_b``, with ``shared`` and ``similarity``.

    ``memberships`` must contain distinct, non-null pairs of ``owner`` and ``element``. Sets with
    fewer than ``min_size`` elements are excluded.
    """
    memberships = materialize(memberships)
    with_frequency = skew_aware_join(
        memberships, materialize(memberships.groupBy("element").count()), "element"
    )
    ranked_df = apply_with_skew_handling(
        with_frequency,
        "owner",
        _rank_elements_per_set,
        _rank_elements_distributed,
        like=memberships,
    )
    entries = materialize(ranked_df.filter(F.col("size") >= min_size))
    candidates = materialize(_generate_candidate_pairs(entries, threshold))

    probes = skew_aware_join(
        entries.selectExpr("owner AS a", "element"), candidates, "a"
    )
    matches = probes.join(entries.selectExpr("owner AS b", "element"), ["b", "element"])
    overlaps = matches.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared")
    )
    return overlaps.filter(F.col("shared") >= _needed(threshold)).select(
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
        "shared",
        jaccard_similarity(F.col("shared"), F.col("size_a"), F.col("size_b")).alias(
            "similarity"
        ),
    )


def _rank_elements_per_set(rated: DataFrame) -> DataFrame:
    """Return each membership with its set's ``size`` and its rank (``place``), rarest first."""
    set_window = Window.partitionBy("owner")
    rank = F.row_number().over(set_window.orderBy("count", "element")).alias("place")
    return rated.select(
        "owner", "element", rank, F.count("*").over(set_window).alias("size")
    )


def _rank_elements_distributed(rated: DataFrame) -> DataFrame:
    """Rank elements like ``_rank_elements_per_set``, for sets too large for a single task."""
    numbered_df = assign_ordered_keys(rated, "entry", ["owner", "count", "element"])
    set_stats = numbered_df.groupBy("owner").agg(
        F.min("entry").alias("first"), F.count("*").alias("size")
    )
    joined_df = skew_aware_join(numbered_df, set_stats, "owner")
    return joined_df.selectExpr(
        "owner", "element", "entry - first + 1 AS place", "size"
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the prefix, length and positional filters, smaller set first."""

    def select_prefixes(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        prefix_length = (
            F.col("size")
            - _exact_ceil(min_overlap_ratio, F.col("size"))
            + _MIN_PREFIX_MATCHES
        )
        return entries.filter(F.col("place") <= prefix_length).select(
            "element",
            F.col("owner").alias(side),
            F.col("size").alias(f"size_{side}"),
            (F.col("size") - F.col("place")).alias(f"after_{side}"),
            F.greatest(F.col("size") - prefix_length, F.lit(0)).alias(f"beyond_{side}"),
        )

    # Matching a set at least as large requires more overlap, so the smaller set's prefix is shorter.
    prefixes_a = select_prefixes("a", 2 * threshold / (1 + threshold))
    prefixes_b = select_prefixes("b", threshold)
    prefix_matches = (
        skew_aware_join(prefixes_b, prefixes_a, "element")
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(F.col("size_a") >= _exact_ceil(threshold, F.col("size_b")))
    )
    pairs = prefix_matches.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("meetings"),
        F.min(F.least("after_a", "after_b", F.greatest("beyond_a", "beyond_b"))).alias(
            "unseen"
        ),
    )
    min_overlap = _needed(threshold)
    is_candidate = (
        F.col("meetings") >= F.least(F.lit(_MIN_PREFIX_MATCHES), min_overlap)
    ) & (F.col("meetings") + F.col("unseen") >= min_overlap)
    return pairs.filter(is_candidate).select("a", "b", "size_a", "size_b")


def _needed(threshold: Fraction) -> Column:
    """Return the minimum overlap for sets of ``size_a`` and ``size_b`` to reach the threshold."""
    return _exact_ceil(threshold / (1 + threshold), F.col("size_a") + F.col("size_b"))


def _exact_ceil(factor: Fraction, size: Column) -> Column:
    """Compute ``ceil(factor * size)`` with integer arithmetic to avoid floating-point error."""
    return F.call_function(
        "div",
        size * factor.numerator + (factor.denominator - 1),
        F.lit(factor.denominator),
    )
