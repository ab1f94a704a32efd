"""Rebuild normalized tables by replaying a feed archive one load at a time.

Each function writes its tables to a new scratch folder and returns the stored result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.normalized.corrections import CORRECTED_SESSIONS, merge_corrections
from playmart.normalized.entities import get_source_feed, store
from playmart.normalized.orphans import HELD_SESSIONS, load_or_hold_sessions
from playmart.schemas import feeds, normalized
from playmart.schemas.spec import TableSpec
from playmart.session import run_concurrently
from playmart.sources.archive import Archive
from playmart.sources.tables import TableFolder


def _replay_loads(spark: SparkSession, archive_dir: str, spec: TableSpec) -> DataFrame:
    table = TableFolder.scratch(spark)[spec]
    for _, batch in Archive(spark, archive_dir).loads(get_source_feed(spec)):
        store(table, batch)
    return table.read()


def load_tracks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each track with the title, popularity and duration from its first delivery."""
    return _replay_loads(spark, archive_dir, normalized.TRACKS)


def load_artists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each artist with the name from their first delivery."""
    return _replay_loads(spark, archive_dir, normalized.ARTISTS)


def load_albums(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each album with the title and parsed release date from its first delivery."""
    return _replay_loads(spark, archive_dir, normalized.ALBUMS)


def load_genres(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the distinct genres from all of the catalog's genre lists."""
    return _replay_loads(spark, archive_dir, normalized.GENRES)


def load_artist_genres(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the distinct artist-genre pairs across all tracks and deliveries."""
    return _replay_loads(spark, archive_dir, normalized.ARTIST_GENRES)


def load_track_artists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the distinct track-artist pairs across all deliveries."""
    return _replay_loads(spark, archive_dir, normalized.TRACK_ARTISTS)


def load_track_albums(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the distinct track-album pairs across all deliveries."""
    return _replay_loads(spark, archive_dir, normalized.TRACK_ALBUMS)


def load_locations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each location with the country from its first delivery."""
    return _replay_loads(spark, archive_dir, normalized.LOCATIONS)


def load_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each user as first delivered, ignoring later updates."""
    return _replay_loads(spark, archive_dir, normalized.USERS)


def load_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load deduplicated sessions, keeping the first delivery of each."""
    return _replay_loads(spark, archive_dir, normalized.SESSIONS).drop("loaded_at")


def apply_session_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return corrected sessions with their final values, update count and last update time."""
    tables = TableFolder.scratch(spark)
    for loaded_at, batch in Archive(spark, archive_dir).loads(feeds.SESSIONS):
        merge_corrections(tables, batch, loaded_at)
    return tables[CORRECTED_SESSIONS].read().filter("updates > 0")


def retry_orphan_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return orphan sessions with their hold time, missing parent type and release time."""
    archive = Archive(spark, archive_dir)
    tables = TableFolder.scratch(spark)
    parent_specs = (normalized.USERS, normalized.TRACKS, normalized.LOCATIONS)
    for loaded_at in archive.load_times(*feeds.ALL):
        run_concurrently(
            spark,
            (
                partial(
                    store, tables[spec], archive.load(get_source_feed(spec), loaded_at)
                )
                for spec in parent_specs
            ),
        )
        load_or_hold_sessions(
            tables, archive.load(feeds.SESSIONS, loaded_at), loaded_at
        )
    held = tables[HELD_SESSIONS].read()
    return held.selectExpr(
        "bigint(session_id) AS session_id",
        "loaded_at AS held_since",
        "missing",
        "released_at",
    )
