"""SCD Type 2 history: one row per version of an entity, with its validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.functions.measures import is_distinct_from
from playmart.operators.joins import skew_aware_join
from playmart.operators.merge import update_where

# Sentinel valid_to for open versions. Only is_current reliably identifies the current version.
OPEN_VALID_TO = datetime(2030, 1, 1)


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    open_valid_to: datetime = OPEN_VALID_TO,
) -> DataFrame:
    """Keep the snapshots that change a tracked column, and add ``valid_to`` and ``is_current``.

    ``snapshots`` must be unique by key and ``valid_from``, so a key has at most one row per load.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    versions = (
        snapshots.withColumn(
            "_changed",
            is_distinct_from(tracked_values, F.lag(tracked_values).over(window)),
        )
        .filter("_changed")
        .drop("_changed")
        .withColumns(
            {"valid_to": F.lead("valid_from").over(window), "is_current": F.lit(False)}
        )
    )
    open_version_values = {
        "valid_to": timestamp_literal(open_valid_to),
        "is_current": F.lit(True),
    }
    return update_where(versions, F.isnull("valid_to"), open_version_values)


def merge_scd2_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    open_valid_to: datetime = OPEN_VALID_TO,
) -> DataFrame:
    """Merge the snapshots of one or more loads into an SCD Type 2 history.

    Closed versions pass through without a shuffle, and keys without a snapshot stay current.
    Snapshots no later than the current version are ignored, so the merge is idempotent.
    Columns that exist only in the history, such as a surrogate key, are null in new versions.
    """
    combined = history.filter("is_current").unionByName(
        snapshots, allowMissingColumns=True
    )
    is_existing = F.isnotnull("is_current")
    current_valid_from = F.max(F.when(is_existing, F.col("valid_from"))).over(
        Window.partitionBy(key)
    )
    current_and_newer = (
        combined.withColumn("_since", current_valid_from)
        .filter(
            is_existing | F.isnull("_since") | (F.col("valid_from") > F.col("_since"))
        )
        .drop("_since")
    )
    return history.filter("NOT is_current").unionByName(
        build_scd2_versions(current_and_newer, key, tracked_cols, open_valid_to)
    )


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each event to the version that was valid at its timestamp.

    An event that predates its key's first version is joined to that version and flagged as
    ``backdated``. Events with a null timestamp or no version for their key are dropped.
    """
    is_earliest = F.col("valid_from") == F.min("valid_from").over(
        Window.partitionBy(key)
    )
    is_backdated = F.col(timestamp_col) < F.col("valid_from")
    is_effective = ~is_backdated & (
        F.col("is_current") | (F.col(timestamp_col) < F.col("valid_to"))
    )
    return (
        skew_aware_join(events, history.withColumn("_earliest", is_earliest), key)
        .filter(is_effective | (is_backdated & F.col("_earliest")))
        .withColumn("backdated", is_backdated)
        .drop("_earliest")
    )
