"""Build and refresh the dimension and bridge tables.

``source`` is always the normalized model, as a mapping from table name to DataFrame. Every refresh
is idempotent.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.functions.dates import date_key, truncate_to_day, timestamp_literal
from playmart.operators.history import merge_scd2_history
from playmart.operators.joins import fits_broadcast
from playmart.operators.keys import (
    assign_surrogate_keys,
    get_max_key,
    assign_ordered_keys,
)
from playmart.operators.merge import union_all
from playmart.operators.ranking import filter_not_null
from playmart.schemas import normalized
from playmart.schemas import warehouse as schema
from playmart.schemas.spec import TableSpec
from playmart.sources.scratch import cached, materialize, materialized, scratch_scope
from playmart.sources.tables import Table, TableFolder

Source = Mapping[str, DataFrame]


@contextmanager
def shared_catalog(source: Source) -> Iterator[Source]:
    """Yield the source with its large track and album tables repartitioned by key and cached.

    Several refresh steps join these tables, so this avoids shuffling them more than once.
    """
    with ExitStack() as stack:
        cached_tables = {
            spec.name: stack.enter_context(
                cached(source[spec.name].repartition(spec.key[0]))
            )
            for spec in (normalized.TRACKS, normalized.TRACK_ALBUMS, normalized.ALBUMS)
            if not fits_broadcast(source[spec.name])
        }
        yield ChainMap(cached_tables, source)


def select_primary_albums(source: Source) -> DataFrame:
    """Return each track's primary album: the lowest album id it has ever been listed on."""
    return (
        source["track_albums"]
        .groupBy("track_id")
        .agg(F.min("album_id").alias("album_id"))
    )


def _build_dim_track(source: Source) -> DataFrame:
    """Join tracks to their primary album, dropping tracks without one."""
    return source["tracks"].join(select_primary_albums(source), "track_id")


def _build_dim_album(source: Source) -> DataFrame:
    """Assign each album the lowest artist id across its tracks, dropping albums without one."""
    min_artist_id = F.min("artist_id").alias("artist_id")
    per_track_df = source["track_artists"].groupBy("track_id").agg(min_artist_id)
    per_album_df = (
        source["track_albums"]
        .join(per_track_df, "track_id")
        .groupBy("album_id")
        .agg(min_artist_id)
    )
    return source["albums"].join(per_album_df, "album_id")


def _build_dim_genre(source: Source) -> DataFrame:
    return source["genres"].selectExpr("genre_name AS genre_id", "genre_name")


def build_dim_date(sessions_df: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct session start date."""
    started_df = filter_not_null(sessions_df, "start_session_time")
    dates_df = started_df.select(
        truncate_to_day("start_session_time").alias("date")
    ).distinct()
    return dates_df.select(
        date_key("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


# Maps each natural-key dimension to the function that builds its rows from the source.
_DIMENSION_BUILDERS = {
    schema.DIM_ARTIST: lambda source: source["artists"],
    schema.DIM_GENRE: _build_dim_genre,
    schema.BRIDGE_ARTIST_GENRE: lambda source: source["artist_genres"],
    schema.DIM_ALBUM: _build_dim_album,
    schema.DIM_TRACK: _build_dim_track,
    schema.DIM_LOCATION: lambda source: source["locations"],
    schema.DIM_DATE: lambda source: build_dim_date(source["listening_sessions"]),
}
NATURAL_KEY_DIMENSIONS = tuple(_DIMENSION_BUILDERS)
_INSERT_ONLY = (schema.DIM_GENRE, schema.BRIDGE_ARTIST_GENRE, schema.DIM_DATE)


def dimension_rows(spec: TableSpec, source: Source) -> DataFrame:
    """Build the rows of a natural-key dimension from the source."""
    return _DIMENSION_BUILDERS[spec](source).select(*spec.columns)


def refresh_dimension(warehouse: TableFolder, spec: TableSpec, source: Source) -> None:
    """Upsert the source rows into a natural-key dimension (SCD Type 1).

    The genre, bridge and date tables have no mutable attributes, so they are insert-only.
    Rows deleted from the source are retained. Nothing is written if there are no changes.
    """
    table = warehouse[spec]
    source_df = dimension_rows(spec, source)
    if spec in _INSERT_ONLY:
        table.append(source_df.join(table.read(), list(spec.key), "left_anti"))
    else:
        table.upsert(source_df)


def refresh_devices(warehouse: TableFolder, sessions_df: DataFrame) -> None:
    """Append new devices, assigning the next surrogate keys in name order with nulls last.

    Existing devices keep their ids.
    """
    table = warehouse[schema.DIM_DEVICE]
    stored_df = table.read()
    devices_df = sessions_df.select("device").distinct()
    new_df = devices_df.join(
        stored_df, F.expr("device <=> device_type"), "left_anti"
    ).toDF("device_type")
    with scratch_scope(warehouse.spark):
        if not (new_df := materialize(new_df)).isEmpty():
            order_by = [F.asc_nulls_last("device_type")]
            table.append(
                assign_ordered_keys(
                    new_df, "device_id", order_by, get_max_key(stored_df, "device_id")
                )
            )


def refresh_users(
    warehouse: TableFolder, users_df: DataFrame, run_at: datetime
) -> None:
    """Open a version for each new or changed user and close the previous one (SCD Type 2)."""
    valid_from = timestamp_literal(run_at).alias("valid_from")
    merge_user_versions(
        warehouse[schema.DIM_USER],
        users_df.select(*normalized.USERS.columns, valid_from),
    )


def merge_user_versions(table: Table, snapshots_df: DataFrame, tag: str = "") -> None:
    """Merge snapshots into an SCD Type 2 user history in one write, skipped if nothing changed.

    Previously closed versions are never modified. If the table has a ``surrogate_id`` column, new
    versions are assigned the next available ids.
    """
    current_df = table.read([schema.CURRENT_VERSIONS_PARTITION])
    flagged_df = current_df.withColumn("stored", F.lit(True))
    merged_df = merge_scd2_history(
        flagged_df, snapshots_df, "user_id", normalized.USERS.attributes
    )
    has_surrogate_key = "surrogate_id" in merged_df.columns
    is_new = F.isnull("stored")
    is_changed = is_new | ~F.col("is_current")
    observation = Observation()
    # The merge outputs every current version, so these metrics need no additional scans.
    observed_df = merged_df.observe(
        observation,
        F.collect_set(F.when(is_changed, F.expr(table.spec.partition_by))).alias(
            "partitions"
        ),
        F.count_if(is_new).alias("opened"),
        F.max("surrogate_id" if has_surrogate_key else F.lit(0)).alias("last_key"),
    )
    with materialized(observed_df.filter(is_changed).drop("stored")) as changes_df:
        metrics = observation.get
        if not (partitions := set(metrics["partitions"])):
            return
        unchanged_df = current_df.join(changes_df, "user_id", "left_anti")
        previously_closed_df = table.read(
            partitions - {schema.CURRENT_VERSIONS_PARTITION}
        )
        if has_surrogate_key:
            new_versions_df = changes_df.filter("surrogate_id IS NULL")
            max_key = metrics["last_key"] or 0
            keyed_df = assign_surrogate_keys(
                new_versions_df, "surrogate_id", ["user_id"], max_key, metrics["opened"]
            )
            changes_df = filter_not_null(changes_df, "surrogate_id").unionByName(
                keyed_df
            )
        table.replace_partitions(
            union_all([unchanged_df, previously_closed_df, changes_df]), partitions, tag
        )
