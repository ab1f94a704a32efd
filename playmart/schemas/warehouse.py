"""The warehouse model: eight dimensions, a bridge table and two fact tables."""

from playmart.functions.dates import second_key_sql
from playmart.schemas.spec import RUN_TIME, Field, TableSpec

# Derive the yyyymm month from a yyyymmdd date key.
MONTH_PARTITION_EXPR = "date_key div 100"

# Current user versions share one partition; expired versions are partitioned by valid_to.
CURRENT_VERSIONS_PARTITION = 0
VALID_TO_PARTITION_EXPR = (
    f"if(is_current, {CURRENT_VERSIONS_PARTITION}, {second_key_sql('valid_to')})"
)

# The number of upserts that changed a row, and the time of the run that inserted or last changed it.
CHANGE_TRACKING_FIELDS = (
    Field("updates", "bigint"),
    Field("updated_at", "timestamp_ntz"),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("year", "int"),
        Field("month", "int"),
        Field("day", "int"),
    ),
    key=("date_key",),
)

USER_VERSION_FIELDS = (
    Field("user_id", "string"),
    Field("username", "string"),
    Field("gender", "string"),
    Field("birthdate", "date"),
    Field("location_id", "bigint", references="dim_location"),
    Field("valid_from", "timestamp_ntz", required=True, default=RUN_TIME),
    Field("valid_to", "timestamp_ntz"),
    Field("is_current", "boolean", required=True, default=True),
)

DIM_USER = TableSpec(
    "dim_user",
    (Field("surrogate_id", "bigint"), *USER_VERSION_FIELDS),
    key=("surrogate_id",),
    partition_by=VALID_TO_PARTITION_EXPR,
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (Field("location_id", "bigint"), Field("country", "string")),
    key=("location_id",),
)

DIM_DEVICE = TableSpec(
    "dim_device",
    (Field("device_id", "int"), Field("device_type", "string")),
    key=("device_id",),
)

DIM_TRACK = TableSpec(
    "dim_track",
    (
        Field("track_id", "string"),
        Field("song_title", "string"),
        Field("popularity", "int"),
        Field("duration_ms", "int"),
        Field("album_id", "string"),
    ),
    key=("track_id",),
)

DIM_ALBUM = TableSpec(
    "dim_album",
    (
        Field("album_id", "string"),
        Field("album_title", "string"),
        Field("release_date", "date"),
        Field("artist_id", "string", references="dim_artist"),
    ),
    key=("album_id",),
)

DIM_ARTIST = TableSpec(
    "dim_artist",
    (Field("artist_id", "string"), Field("artist_name", "string")),
    key=("artist_id",),
)

DIM_GENRE = TableSpec(
    "dim_genre",
    (Field("genre_id", "string"), Field("genre_name", "string")),
    key=("genre_id",),
)

BRIDGE_ARTIST_GENRE = TableSpec(
    "bridge_artist_genre",
    (
        Field("artist_id", "string", references="dim_artist"),
        Field("genre_id", "string", references="dim_genre"),
    ),
    key=("artist_id", "genre_id"),
)

LISTEN_CONTENT_FIELDS = (
    Field("user_sk", "bigint", references="dim_user"),
    Field("track_id", "string", references="dim_track"),
    Field("date_key", "int", references="dim_date"),
    Field("device_id", "int", references="dim_device"),
    Field("location_id", "bigint", references="dim_location"),
    Field("listen_duration", "int"),
)

FACT_LISTENS = TableSpec(
    "fact_listens",
    (
        Field("listen_id", "bigint"),
        Field("session_id", "string"),
        *LISTEN_CONTENT_FIELDS,
        Field("run_at", "timestamp_ntz", default=RUN_TIME),
    ),
    key=("listen_id",),
    partition_by=MONTH_PARTITION_EXPR,
)

FACT_TRACK_ENGAGEMENT = TableSpec(
    "fact_track_engagement",
    (
        Field("track_id", "string", references="dim_track"),
        Field("date_key", "int", references="dim_date"),
        Field("total_listens", "int"),
        Field("avg_listen_duration", "int"),
        Field("total_listen_duration", "bigint"),
        Field("unique_users", "int"),
        Field("track_age_in_2024", "int"),
        Field("location_id", "bigint", references="dim_location"),
        Field("device_id", "int", references="dim_device"),
        *CHANGE_TRACKING_FIELDS,
    ),
    key=("track_id", "date_key", "location_id", "device_id"),
    partition_by="date_key",
)

DIMENSIONS = (
    DIM_ARTIST,
    DIM_GENRE,
    BRIDGE_ARTIST_GENRE,
    DIM_ALBUM,
    DIM_TRACK,
    DIM_LOCATION,
    DIM_DEVICE,
    DIM_DATE,
    DIM_USER,
)
ALL = (*DIMENSIONS, FACT_LISTENS, FACT_TRACK_ENGAGEMENT)
