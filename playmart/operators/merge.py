"""Keyed merge operations that compute the rows to append to a table or replace it with."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.functions.measures import is_distinct_from
from playmart.operators.joins import fits_broadcast
from playmart.operators.sieve import may_be_among


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_new_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key does not exist yet, for appending to an insert-only table."""
    existing_keys = existing_df.select(*key)
    if not fits_broadcast(existing_keys):
        existing_keys = prune_by_incoming_keys(existing_keys, incoming_df, key)
    return incoming_df.join(existing_keys, list(key), "left_anti")


def prune_by_incoming_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows that may match an incoming key, without shuffling them.

    A small set of incoming keys is broadcast. Otherwise, a range predicate enables file skipping
    and a Bloom filter drops non-matching rows. Keys above the existing maximum are left out of the
    filter, so with monotonically increasing ids it holds only late-arriving or redelivered keys.
    """
    incoming_keys = incoming_df.select(*key)
    if fits_broadcast(incoming_keys):
        return existing_df.join(F.broadcast(incoming_keys), list(key), "left_semi")
    # Spark would merge min and max into one subquery, which cannot be pushed down to the scan.
    min_key, max_key = (
        incoming_keys.select(key[0]).orderBy(direction(key[0])).limit(1).scalar()
        for direction in (F.asc_nulls_last, F.desc_nulls_last)
    )
    # Prefix the length so that numbers keep their order when compared as strings.
    key_str = F.col(key[0]).cast("string")
    sort_key = F.concat(F.lpad(F.length(key_str).cast("string"), 10, "0"), key_str)
    candidate_keys = incoming_keys.filter(
        sort_key <= F.lit(existing_df.agg(F.max(sort_key)).first()[0])
    )
    return existing_df.filter(
        F.col(key[0]).between(min_key, max_key) & may_be_among(candidate_keys)
    )


def assert_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, failing the job on a duplicate key because it is ambiguous."""
    is_first = F.row_number().over(Window.partitionBy(*key).orderBy(*key)) == 1
    error_message = F.concat(
        F.lit("repeated key in upsert: "), F.to_json(F.struct(*key))
    )
    checked_df = df.withColumn("_first", is_first).filter(
        F.assert_true("_first", error_message).isNull()
    )
    return checked_df.drop("_first")


def detect_changed_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are new or changed, flagging new keys with ``is_new``."""
    values = F.struct(*compare_columns)
    joined_df = incoming_df.join(
        existing_df.select(*key, values.alias("_stored")), list(key), "left"
    )
    changed_df = joined_df.filter(is_distinct_from(values, F.col("_stored")))
    return changed_df.withColumn("is_new", F.isnull("_stored")).drop("_stored")


def upsert(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert or replace whole rows by key, including null values. Incoming keys must be unique."""
    return existing_df.join(incoming_df, list(key), "left_anti").unionByName(
        assert_unique_key(incoming_df, key)
    )


def upsert_with_change_tracking(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    run_at: datetime,
    keep_absent: bool = True,
) -> DataFrame:
    """Upsert rows and maintain the two audit columns of ``existing_df``.

    ``updates`` counts how often a row's tracked columns changed, and ``updated_at`` is the time of
    the run that inserted it or last changed them. ``incoming_df`` must have one row per key.
    Existing rows whose key is missing from it are retained only if ``keep_absent`` is true.
    """
    value_columns = [name for name in incoming_df.columns if name not in key]
    old_df = existing_df.select(
        *key, F.struct(*value_columns).alias("old"), "updates", "updated_at"
    )
    new_df = incoming_df.select(*key, F.struct(*value_columns).alias("new"))
    before, after = (
        F.struct(*(f"{side}.{name}" for name in tracked_columns))
        for side in ("old", "new")
    )
    merged_df = update_where(
        old_df.join(new_df, list(key), "full" if keep_absent else "right"),
        F.isnull("old") | (F.isnotnull("new") & is_distinct_from(before, after)),
        {
            "updates": F.expr("coalesce(updates + 1, 0)"),
            "updated_at": timestamp_literal(run_at),
        },
    )
    latest_df = merged_df.withColumn("latest", F.coalesce("new", "old"))
    return latest_df.select(*key, "latest.*", "updates", "updated_at")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that satisfy the condition. All expressions see the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | bool = True,
) -> DataFrame:
    """Update the target rows that match ``source_df`` by key and satisfy the condition.

    ``source_df`` must have one row per key. Expressions reference its columns as ``source.<name>``.
    """
    joined_df = target_df.join(
        source_df.select(*key, F.struct("*").alias("source")), list(key), "left"
    )
    return update_where(
        joined_df, F.isnotnull("source") & condition, assignments
    ).select(*target_df.columns)
