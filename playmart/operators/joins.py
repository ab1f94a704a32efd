"""Joins between a large, skewed table and a smaller table of unknown size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.sieve import may_be_among
from playmart.operators.skew import Transform, find_hot_key_hashes, compute_salt

_NARROW_PLAN_NODES = ("Project", "Filter", "Generate")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)`` where ``df`` may be skewed on the join key.

    ``lookup_df`` is broadcast if it is small enough. Otherwise each hot key is salted across as
    many partitions as its rows fill, and only its rows in ``lookup_df`` are replicated per salt.
    Hot keys are detected by scanning the key columns, provided ``df`` reads stored data. If counting
    keys would mean computing ``df`` twice, adaptive query execution splits skewed partitions from
    shuffle statistics instead; the extra join key forces the shuffle it needs on both sides.

    The salt is computed from all columns of ``df``, so select only the required ones first,
    including one that distinguishes the rows. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_hashes = find_hot_key_hashes(df, key_hash) if _is_scan(df) else {}
    if hot_hashes:
        num_salts = _salt_count(key_hash, hot_hashes)
        df = df.withColumn("_salt", compute_salt(df, num_salts))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    else:
        # One bit is enough; the full hash would add eight incompressible bytes to every row.
        df, lookup_df = (
            side.withColumn("_salt", key_hash.bitwiseAND(1)) for side in (df, lookup_df)
        )
    return df.join(lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, reused: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` without a shuffle into rows that may match ``keys`` and rows that cannot.

    Rows with the same key land in the same output. A small ``df`` is not worth prefiltering and is
    returned whole as the first output. Both inputs are read more than once. Set ``reused`` if
    several jobs consume the outputs.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    is_candidate = may_be_among(keys, reused)
    return df.filter(is_candidate), df.filter(~is_candidate)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, shuffling very few non-matching rows."""
    candidates = df if fits_broadcast(keys) else split_by_candidate_keys(df, keys)[0]
    return skew_aware_join(candidates, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that do not match ``keys``, shuffling very few of them."""
    candidates, unmatched = (
        (df, df.limit(0)) if fits_broadcast(keys) else split_by_candidate_keys(df, keys)
    )
    return unmatched.unionByName(
        skew_aware_join(candidates, keys, keys.columns, "left_anti")
    )


def join_and_aggregate(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    aggregate: Transform = lambda joined: joined,
    how: str = "inner",
    like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``aggregate(skew_aware_join(df, lookup_df, key, how))`` with one shared shuffle.

    ``aggregate`` must process each key independently, and ``lookup_df`` must have few rows per key.
    Hot keys that would overload a task are broadcast-joined and aggregated separately. They are
    detected in an extra pass over ``df``, or over ``like`` if it provides the same keys more
    cheaply. Set ``partitions`` when ``aggregate`` expands a small input into many rows.
    """
    key_source = df if like is None else like
    key_hash = F.xxhash64(F.col(key).cast("string"))
    if partitions is None and fits_broadcast(key_source):
        return aggregate(skew_aware_join(df, lookup_df, key, how))
    repartition_args = [key] if partitions is None else [partitions, key]
    if not (hot_hashes := list(find_hot_key_hashes(key_source, key_hash))):
        return aggregate(df.repartition(*repartition_args).join(lookup_df, key, how))
    is_hot = key_hash.isin(hot_hashes)
    regular_joined = (
        df.filter(~is_hot).repartition(*repartition_args).join(lookup_df, key, how)
    )
    hot_joined = df.filter(is_hot).join(F.broadcast(lookup_df.filter(is_hot)), key, how)
    return aggregate(regular_joined).unionByName(aggregate(hot_joined))


def flag_known_keys(
    df: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether ``column`` is in ``keys``, a single column of distinct values."""
    known_keys = keys.toDF(column).withColumn(flag_col, F.lit(True))
    return skew_aware_join(df, known_keys, column, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` using the (old, new) pairs in ``mapping``, keeping the rest."""
    joined = skew_aware_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _is_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in _NARROW_PLAN_NODES:
        plan = plan.child()
    return plan.children().isEmpty()


def _salt_count(key_hash: Column, partitions_by_hash: dict[int, float]) -> Column:
    """Return each key's salt count, rounded up to a power of two so a few set lookups suffice."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, num_partitions in partitions_by_hash.items():
        hashes_by_salt_count[2 ** ceil(log2(num_partitions))].append(hash_value)
    cases = (
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))
