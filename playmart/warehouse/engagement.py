"""The engagement fact table: listening aggregated by track, day, location and device.

It is computed from sessions rather than the listen fact, so sessions with an unknown user count.
Distinct user counts and rounded means are not additive across loads, so a refresh fully recomputes
every group with new sessions or a changed track age. The other groups in the same date partitions
are copied unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import date_key, timestamp_literal
from playmart.functions.measures import rounded_mean
from playmart.operators.joins import (
    semi_join,
    fits_broadcast,
    skew_aware_join,
    join_and_aggregate,
)
from playmart.operators.merge import upsert_with_change_tracking
from playmart.operators.ranking import filter_not_null
from playmart.operators.sieve import may_be_among
from playmart.schemas.spec import Field, TableSpec
from playmart.schemas.warehouse import DIM_DEVICE, FACT_TRACK_ENGAGEMENT
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, materialized, scratch_scope
from playmart.sources.tables import TableFolder
from playmart.warehouse.dimensions import Source, select_primary_albums

# Track ages are relative to this year, regardless of the session date.
AGE_REFERENCE_YEAR = 2024
AGE_COLUMN = f"track_age_in_{AGE_REFERENCE_YEAR}"

GRAIN = ("track_id", "date_key", "location_id", "device")
MEASURES = (
    "total_listens",
    "avg_listen_duration",
    "total_listen_duration",
    "unique_users",
)

# Track ages used to build the stored fact. The next refresh compares against them to find changes.
APPLIED_AGES = TableSpec(
    "applied_track_ages",
    (Field("track_id", "string"), Field(AGE_COLUMN, "int")),
    key=("track_id",),
)


def compute_track_ages(source: Source) -> DataFrame:
    """Return the album age of each track with an album: negative if future, null if undated."""
    track_albums = select_primary_albums(source).join(
        source["tracks"], "track_id", "left_semi"
    )
    ages = source["albums"].select(
        "album_id", (AGE_REFERENCE_YEAR - F.year("release_date")).alias(AGE_COLUMN)
    )
    return skew_aware_join(track_albums, ages, "album_id").drop("album_id")


def filter_complete_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null track, start time, location and device, adding a date key."""
    complete_df = filter_not_null(
        sessions, "track_id", "start_session_time", "location_id", "device"
    )
    with_date_key = complete_df.withColumn("date_key", date_key("start_session_time"))
    return with_date_key.select("session_id", *GRAIN, "user_id", "listen_duration")


def aggregate_engagement(
    placed: DataFrame, grain: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``grain`` and compute the four engagement measures plus any extra aggregates."""
    avg_duration = rounded_mean(F.sum("listen_duration"), F.count("listen_duration"))
    return placed.groupBy(*grain).agg(
        F.count("*").cast("int").alias("total_listens"),
        avg_duration.alias("avg_listen_duration"),
        F.sum("listen_duration").alias("total_listen_duration"),
        F.count_distinct("user_id").cast("int").alias("unique_users"),
        *extra_aggs,
    )


def refresh_engagement(
    warehouse: TableFolder,
    source: Source,
    run_at: datetime,
    changed_sessions: DataFrame | None = None,
    tag: str = "",
) -> None:
    """Refresh the engagement fact to reflect all sessions. The device dimension must be current.

    For an incremental refresh, pass the sessions inserted or updated since the last refresh as
    ``changed_sessions``, including the previous versions of updated rows. Omit it for a full
    refresh. In both modes, groups with no remaining sessions are deleted.
    """
    fact_table = warehouse[FACT_TRACK_ENGAGEMENT]
    ages_table = warehouse[APPLIED_AGES]
    sessions = source["listening_sessions"]
    with materialized(compute_track_ages(source)) as ages:
        if changed_sessions is None or not ages_table.tags():
            fact_df = _recompute_engagement(
                warehouse,
                fact_table.read(),
                filter_complete_sessions(sessions),
                ages,
                run_at,
            )
            write_tasks = (
                partial(fact_table.replace, fact_df, tag),
                partial(ages_table.replace, ages),
            )
            run_concurrently(warehouse.spark, write_tasks)
            return
        age_diff = (
            ages.union(ages_table.read())
            .groupBy("track_id", AGE_COLUMN)
            .count()
            .filter("count = 1")
        )
        with materialized(age_diff.select("track_id").distinct()) as changed_tracks:
            if changed_tracks.isEmpty():
                recompute_engagement(
                    warehouse, sessions, changed_sessions, run_at, tag=tag
                )
            else:
                affected_sessions = changed_sessions.unionByName(
                    semi_join(sessions, changed_tracks)
                )
                recompute_engagement(
                    warehouse, sessions, affected_sessions, run_at, ages, tag
                )
                ages_table.replace(ages)


def recompute_engagement(
    warehouse: TableFolder,
    sessions: DataFrame,
    changed: DataFrame,
    run_at: datetime,
    ages: DataFrame | None = None,
    tag: str = "",
) -> None:
    """Recompute the groups affected by ``changed`` from ``sessions``.

    ``ages`` defaults to the previously applied track ages.
    """
    fact_table = warehouse[FACT_TRACK_ENGAGEMENT]
    changed = filter_complete_sessions(changed)
    if not (days := fact_table.partitions_of(changed)):
        return
    ages = warehouse[APPLIED_AGES].read() if ages is None else ages
    recompute = partial(_recompute_engagement, warehouse, ages=ages, run_at=run_at)
    stored = fact_table.read(days)
    complete_df = filter_complete_sessions(sessions)
    if fits_broadcast(stored):
        fact_table.replace_partitions(
            recompute(stored, _filter_by_days(complete_df, days)), days, tag
        )
        return
    new_days = days - fact_table.partitions()
    group_keys = _filter_by_days(changed, days - new_days).select(
        "track_id", "date_key", "location_id"
    )
    with scratch_scope(warehouse.spark):
        # One predicate filters sessions and stored rows, so a group is either recomputed or copied.
        is_stale = may_be_among(materialize(group_keys.distinct()), reused=True)
        fact_df = recompute(
            stored.filter(is_stale),
            _filter_by_days(complete_df, days - new_days).filter(is_stale),
        )
        if new_days:
            fact_df = fact_df.unionByName(
                recompute(fact_table.read([]), _filter_by_days(complete_df, new_days))
            )
        fact_table.replace_partitions(fact_df, days, tag, kept=stored.filter(~is_stale))


def _filter_by_days(placed: DataFrame, days: set[int]) -> DataFrame:
    return placed.filter(F.col("date_key").isin(days))


def _recompute_engagement(
    warehouse: TableFolder,
    stored: DataFrame,
    placed: DataFrame,
    ages: DataFrame,
    run_at: datetime,
) -> DataFrame:
    key = FACT_TRACK_ENGAGEMENT.key
    devices = (
        warehouse[DIM_DEVICE].read().selectExpr("device_type AS device", "device_id")
    )
    with_device_id = skew_aware_join(placed, devices, "device").drop("device")
    aggregated_df = join_and_aggregate(
        with_device_id,
        ages,
        "track_id",
        lambda df: aggregate_engagement(df, [*key, AGE_COLUMN]),
        like=placed,
    )
    return upsert_with_change_tracking(
        stored, aggregated_df, key, MEASURES, run_at, keep_absent=False
    )


def summarize_refresh(warehouse: TableFolder, run_at: datetime) -> DataFrame:
    """Count the inserted, updated and unchanged rows of the latest refresh, run at ``run_at``."""
    is_modified = F.col("updated_at") == timestamp_literal(run_at)
    stored = warehouse[FACT_TRACK_ENGAGEMENT].read()
    return stored.agg(
        timestamp_literal(run_at).alias("loaded_at"),
        F.count_if(is_modified & (F.col("updates") == 0)).alias("inserted"),
        F.count_if(is_modified & (F.col("updates") > 0)).alias("updated"),
        F.count_if(~is_modified).alias("unchanged"),
        F.coalesce(F.sum("total_listens"), F.lit(0)).alias("total_listens"),
    )
