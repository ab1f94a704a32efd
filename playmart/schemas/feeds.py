"""Schemas for the four source CSV feeds and their staging and quarantine tables."""

from __future__ import annotations

from playmart.schemas.spec import Field, TableSpec

CATALOG = TableSpec(
    "catalog",
    (
        Field("track_id", "string", required=True, max_length=50),
        Field("song_title", "string", max_length=100),
        Field("album_id", "string", required=True, max_length=50),
        Field("release_date_x", "string"),
        Field("popularity", "int"),
        Field("duration_ms", "int"),
        Field("album_title", "string", max_length=100),
        Field("artist_id", "string", required=True, max_length=50),
        Field("release_date_y", "string"),
        Field("artist_name", "string", max_length=100),
        Field("genres", "string", max_length=100),
    ),
    key=("track_id",),
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", "string", required=True, max_length=50),
        Field("username", "string", max_length=100),
        Field("gender", "string", max_length=1),
        Field("birthdate", "date"),
        Field("location", "bigint", references="locations"),
    ),
    key=("user_id",),
)

SESSIONS = TableSpec(
    "sessions",
    (
        Field("session_id", "bigint", required=True),
        Field("user_id", "string", max_length=50, references="users"),
        Field("start_session_time", "timestamp_ntz"),
        Field("device", "string", max_length=50),
        Field("track_id", "string", max_length=50, references="catalog"),
        Field("listen_duration", "int"),
        Field("location_id", "bigint", references="locations"),
    ),
    key=("session_id",),
)

LOCATIONS = TableSpec(
    "locations",
    (
        Field("location_id", "bigint", required=True),
        Field("country", "string", max_length=50),
    ),
    key=("location_id",),
)

ALL = (CATALOG, USERS, SESSIONS, LOCATIONS)
BY_NAME = {feed.name: feed for feed in ALL}

LOADED_AT = Field("loaded_at", "timestamp_ntz")
LINEAGE_FIELDS = (Field("file_name", "string"), Field("record_no", "bigint"))
REJECTION_FIELDS = (Field("reason", "string"), Field("column_name", "string"))


def staging_of(feed: TableSpec) -> TableSpec:
    """Build a feed's staging table spec: typed, unconstrained columns plus lineage columns."""
    unconstrained_fields = tuple(Field(field.name, field.type) for field in feed.fields)
    return TableSpec(f"staging_{feed.name}", unconstrained_fields + LINEAGE_FIELDS)


def build_quarantine_spec(feed: TableSpec) -> TableSpec:
    """Build the spec for a feed's rejected records: lineage, rejection reason and raw CSV text."""
    return TableSpec(
        f"quarantine_{feed.name}",
        (
            LOADED_AT,
            *LINEAGE_FIELDS,
            *REJECTION_FIELDS,
            Field("field_count", "int"),
            Field("csv_text", "string"),
        ),
        key=("file_name", "record_no", "csv_text"),
    )
