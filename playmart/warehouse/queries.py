"""Rebuild warehouse tables from a feed archive, with one refresh per load.

Each function writes its tables to a new scratch folder and returns the stored result.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.operators.history import join_as_of
from playmart.operators.joins import skew_aware_join
from playmart.operators.keys import assign_surrogate_keys, get_max_key
from playmart.operators.merge import filter_new_keys, union_all
from playmart.operators.ranking import filter_not_null
from playmart.schemas import feeds
from playmart.schemas import warehouse as schema
from playmart.schemas.spec import RUN_TIME, Field, TableSpec
from playmart.session import run_concurrently
from playmart.sources.archive import Archive
from playmart.sources.scratch import materialized
from playmart.sources.tables import TableFolder
from playmart.views import ArchiveView
from playmart.warehouse.dimensions import (
    Source,
    dimension_rows,
    refresh_devices,
    refresh_dimension,
    refresh_users,
)
from playmart.warehouse.engagement import refresh_engagement, summarize_refresh
from playmart.warehouse.replay import iter_source_snapshots

SESSION_KEYS = TableSpec(
    "session_keys",
    (
        Field("session_id", "bigint"),
        Field("assigned_at", "timestamp_ntz", default=RUN_TIME),
        Field("listen_id", "bigint"),
    ),
    key=("session_id",),
)
USER_EXPORTS = TableSpec("user_exports", schema.USER_VERSION_FIELDS)


def _replay(
    spark: SparkSession, archive_dir: str, spec: TableSpec, feed: TableSpec
) -> DataFrame:
    warehouse = TableFolder.scratch(spark)
    for _, source in iter_source_snapshots(Archive(spark, archive_dir), feed):
        refresh_dimension(warehouse, spec, source)
    return warehouse[spec].read()


def _iter_new_sessions(archive: Archive) -> Iterator[DataFrame]:
    """Yield the sessions first seen in each load."""
    for run_at, source in iter_source_snapshots(archive, feeds.SESSIONS):
        yield _get_sessions_loaded_at(source, run_at)


def _get_sessions_loaded_at(source: Source, run_at: datetime) -> DataFrame:
    return source["listening_sessions"].filter(
        F.col("loaded_at") == timestamp_literal(run_at)
    )


def dim_artist(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each artist with their latest name."""
    return _replay(spark, archive_dir, schema.DIM_ARTIST, feeds.CATALOG)


def dim_genre(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all genres, using the genre name as the ID."""
    return _replay(spark, archive_dir, schema.DIM_GENRE, feeds.CATALOG)


def dim_album(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each album with its latest title and date, and an artist derived from its tracks."""
    return _replay(spark, archive_dir, schema.DIM_ALBUM, feeds.CATALOG)


def dim_track(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each track that has an album, with its latest attributes and that album."""
    return _replay(spark, archive_dir, schema.DIM_TRACK, feeds.CATALOG)


def dim_location(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each location with its latest country."""
    return _replay(spark, archive_dir, schema.DIM_LOCATION, feeds.LOCATIONS)


def dim_date(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the distinct session start dates with their calendar attributes."""
    warehouse = TableFolder.scratch(spark)
    for sessions in _iter_new_sessions(Archive(spark, archive_dir)):
        refresh_dimension(warehouse, schema.DIM_DATE, {"listening_sessions": sessions})
    return warehouse[schema.DIM_DATE].read()


def dim_device(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the devices seen in sessions, with IDs ordered by first load and then by name."""
    warehouse = TableFolder.scratch(spark)
    for sessions in _iter_new_sessions(Archive(spark, archive_dir)):
        refresh_devices(warehouse, sessions)
    return warehouse[schema.DIM_DEVICE].read()


def dim_user(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every user version (SCD Type 2) with its surrogate key and validity interval."""
    warehouse = TableFolder.scratch(spark)
    for run_at, source in iter_source_snapshots(
        Archive(spark, archive_dir), feeds.USERS
    ):
        refresh_users(warehouse, source["users"], run_at)
    return warehouse[schema.DIM_USER].read()


def _resolve_surrogate_keys(
    warehouse: TableFolder, fact_spec: TableSpec, *leading_columns: str
) -> DataFrame:
    """Join stored facts to the user and device dimensions to resolve their surrogate keys."""
    users = warehouse[schema.DIM_USER].read()
    user_versions = users.selectExpr(
        "surrogate_id AS user_sk", "user_id", "valid_from AS user_valid_from"
    )
    facts = skew_aware_join(warehouse[fact_spec].read(), user_versions, "user_sk")
    return skew_aware_join(
        facts, warehouse[schema.DIM_DEVICE].read(), "device_id"
    ).select(
        *leading_columns,
        "user_id",
        "user_valid_from",
        "track_id",
        "date_key",
        "device_type",
        "location_id",
        "listen_duration",
    )


def fact_listens_as_of(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join each session to the user version valid at its start time. Writes no tables."""
    view = ArchiveView.open(spark, archive_dir)
    sessions = view.sessions("session_id", "user_id", "start_session_time")
    return join_as_of(
        sessions, view["dim_user"], "user_id", "start_session_time"
    ).selectExpr(
        "session_id",
        "user_id",
        "valid_from",
        "username",
        "gender",
        "location_id AS home_location_id",
        "backdated",
    )


def fact_track_engagement(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return plays, durations, users and track age per track, day, location and device.

    The table is built in a single full refresh.
    """
    view = ArchiveView.open(spark, archive_dir)
    warehouse = TableFolder.scratch(spark)
    with materialized(view.sessions()) as sessions:
        refresh_devices(warehouse, sessions)
        source = ChainMap({"listening_sessions": sessions}, view)
        refresh_engagement(warehouse, source, datetime.now())
    return warehouse[schema.FACT_TRACK_ENGAGEMENT].read().drop("updates", "updated_at")


def engagement_refresh_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged engagement rows for each load's refresh."""
    warehouse = TableFolder.scratch(spark)
    summaries = [summarize_refresh(warehouse, datetime.min).limit(0)]
    for run_at, source in iter_source_snapshots(
        Archive(spark, archive_dir), feeds.SESSIONS, feeds.CATALOG
    ):
        new_sessions = _get_sessions_loaded_at(source, run_at)
        refresh_devices(warehouse, new_sessions)
        refresh_engagement(warehouse, source, run_at, new_sessions)
        summaries.append(summarize_refresh(warehouse, run_at))
    return union_all(summaries)


def surrogate_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to sessions, continuing from the max key on each load."""
    table = TableFolder.scratch(spark)[SESSION_KEYS]
    for run_at, batch_df in Archive(spark, archive_dir).loads(feeds.SESSIONS):
        existing_df = table.read()
        incoming_ids = (
            filter_not_null(batch_df, "session_id").select("session_id").distinct()
        )
        with materialized(
            filter_new_keys(existing_df, incoming_ids, ["session_id"])
        ) as new_ids:
            keyed_df = assign_surrogate_keys(
                new_ids,
                "listen_id",
                ["session_id"],
                get_max_key(existing_df, "listen_id"),
            )
            table.append(keyed_df, run_at)
    return table.read()


def column_defaults(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Append every user feed row to a table whose column defaults fill the validity columns."""
    table = TableFolder.scratch(spark)[USER_EXPORTS]
    for run_at, batch_df in Archive(spark, archive_dir).loads(feeds.USERS):
        table.append(
            batch_df.drop("loaded_at").withColumnRenamed("location", "location_id"),
            run_at,
        )
    return table.read()
