"""Daily listens, device usage and listening time per genre, computed from either model.

Each report takes a mapping of table name to DataFrame. The normalized and warehouse results
differ by design; see ``playmart.reports.reconciliation``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day
from playmart.operators.joins import skew_aware_join
from playmart.schemas.spec import Field, TableSpec

Tables = Mapping[str, DataFrame]


def daily_sessions(tables: Tables) -> DataFrame:
    """Count sessions per track and day. Null tracks and null days form their own groups."""
    listen_date = truncate_to_day("start_session_time").alias("listen_date")
    return (
        tables["listening_sessions"]
        .groupBy("track_id", listen_date)
        .agg(F.count("*").alias("listen_count"))
    )


def daily_engagement(tables: Tables) -> DataFrame:
    """Return engagement facts with date columns, one row per track, day, location and device."""
    engagement = _add_dimension_columns(
        tables["fact_track_engagement"], tables, "dim_date", "date_key"
    )
    return engagement.select("track_id", "year", "month", "day", "total_listens")


def sessions_per_device(tables: Tables) -> DataFrame:
    """Count sessions per device. Sessions with a null device form their own group."""
    return (
        tables["listening_sessions"]
        .groupBy("device")
        .agg(F.count("*").alias("usage_count"))
    )


def listens_per_device(tables: Tables) -> DataFrame:
    """Count listen facts per device."""
    usage = (
        tables["fact_listens"]
        .groupBy("device_id")
        .agg(F.count("*").alias("usage_count"))
    )
    return _add_dimension_columns(usage, tables, "dim_device", "device_id").select(
        "device_type", "usage_count"
    )


def genre_time_by_track_artists(tables: Tables) -> DataFrame:
    """Sum listening time per genre, attributing it in full to each genre of each track artist."""
    return aggregate_genre_time(tables["listening_sessions"], tables)


def aggregate_genre_time(
    sessions: DataFrame, catalog: Tables, *group_cols: str
) -> DataFrame:
    """Sum listening time by ``group_cols`` and the genres of each track's artists.

    Durations are pre-aggregated before each join to avoid fan-out on popular tracks and artists
    with many tracks.
    """
    durations = sessions.withColumnRenamed("listen_duration", "total_duration")
    per_track = _sum_duration(durations, *group_cols, "track_id")
    per_artist = _sum_duration(
        per_track.join(catalog["track_artists"], "track_id"), *group_cols, "artist_id"
    )
    per_genre = _sum_duration(
        per_artist.join(catalog["artist_genres"], "artist_id"), *group_cols, "genre_id"
    )
    return per_genre.withColumnRenamed("genre_id", "genre_name")


def genre_time_by_album_artist(tables: Tables) -> DataFrame:
    """Sum listening time per genre, attributing it in full to each genre of the album artist."""
    durations = tables["fact_listens"].withColumnRenamed(
        "listen_duration", "total_duration"
    )
    per_track = _sum_duration(durations, "track_id")
    per_album = _sum_duration(
        per_track.join(tables["dim_track"], "track_id"), "album_id"
    )
    per_artist = _sum_duration(
        per_album.join(tables["dim_album"], "album_id"), "artist_id"
    )
    per_genre = _sum_duration(
        per_artist.join(tables["bridge_artist_genre"], "artist_id"), "genre_id"
    )
    return per_genre.join(tables["dim_genre"], "genre_id").select(
        "genre_name", "total_duration"
    )


def count_engaged_tracks(tables: Tables) -> DataFrame:
    """Return a single row with the number of tracks that have engagement, as a sanity check."""
    return tables["fact_track_engagement"].agg(
        F.count_distinct("track_id").alias("unique_tracks_count")
    )


def _add_dimension_columns(
    facts: DataFrame, tables: Tables, dimension: str, join_key: str
) -> DataFrame:
    """Add a dimension's columns, derived from the key if ``key_labels`` covers it, else joined."""
    if label_exprs := getattr(tables, "key_labels", {}).get(dimension):
        return facts.selectExpr("*", *label_exprs)
    return skew_aware_join(facts, tables[dimension], join_key)


def _sum_duration(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("total_duration").alias("total_duration"))


@dataclass(frozen=True, eq=False)
class Report:
    """A published report's name, schema, query and sort order. Nulls sort as the largest value."""

    name: str
    columns: Mapping[str, str]
    compute: Callable[[Tables], DataFrame]
    ascending: tuple[str, ...] = ()
    then_descending: tuple[str, ...] = ()

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            self.name, tuple(Field(*column) for column in self.columns.items())
        )

    def answer(self, tables: Tables) -> DataFrame:
        """Return the sorted report. Other columns break ties so one day can span partitions."""
        sort_cols = (*self.ascending, *self.then_descending)
        return self.compute(tables).orderBy(
            *map(F.asc_nulls_last, self.ascending),
            *map(F.desc_nulls_first, self.then_descending),
            *(name for name in self.columns if name not in sort_cols),
        )


DAILY_SESSIONS = Report(
    "daily_listens_normalized",
    {"track_id": "string", "listen_date": "date", "listen_count": "bigint"},
    daily_sessions,
    ascending=("listen_date",),
    then_descending=("listen_count",),
)
DAILY_ENGAGEMENT = Report(
    "daily_listens_warehouse",
    {
        "track_id": "string",
        "year": "int",
        "month": "int",
        "day": "int",
        "total_listens": "int",
    },
    daily_engagement,
    ascending=("year", "month", "day"),
)
SESSIONS_PER_DEVICE = Report(
    "device_usage_normalized",
    {"device": "string", "usage_count": "bigint"},
    sessions_per_device,
    then_descending=("usage_count",),
)
LISTENS_PER_DEVICE = Report(
    "device_usage_warehouse",
    {"device_type": "string", "usage_count": "bigint"},
    listens_per_device,
    then_descending=("usage_count",),
)
GENRE_TIME_BY_TRACK_ARTISTS = Report(
    "genre_time_normalized",
    {"genre_name": "string", "total_duration": "bigint"},
    genre_time_by_track_artists,
    then_descending=("total_duration",),
)
GENRE_TIME_BY_ALBUM_ARTIST = Report(
    "genre_time_warehouse",
    {"genre_name": "string", "total_duration": "bigint"},
    genre_time_by_album_artist,
    then_descending=("total_duration",),
)
REPORTS = (
    DAILY_SESSIONS,
    DAILY_ENGAGEMENT,
    SESSIONS_PER_DEVICE,
    LISTENS_PER_DEVICE,
    GENRE_TIME_BY_TRACK_ARTISTS,
    GENRE_TIME_BY_ALBUM_ARTIST,
)
