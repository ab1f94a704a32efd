"""The normalized model: six entities, three link tables and the listening sessions."""

from playmart.schemas.feeds import LOADED_AT
from playmart.schemas.spec import Field, TableSpec

TRACKS = TableSpec(
    "tracks",
    (
        Field("track_id", "string"),
        Field("song_title", "string"),
        Field("popularity", "int"),
        Field("duration_ms", "int"),
    ),
    key=("track_id",),
)

ARTISTS = TableSpec(
    "artists",
    (Field("artist_id", "string"), Field("artist_name", "string")),
    key=("artist_id",),
)

ALBUMS = TableSpec(
    "albums",
    (
        Field("album_id", "string"),
        Field("album_title", "string"),
        Field("release_date", "date"),
    ),
    key=("album_id",),
)

GENRES = TableSpec("genres", (Field("genre_name", "string"),), key=("genre_name",))

LOCATIONS = TableSpec(
    "locations",
    (Field("location_id", "bigint"), Field("country", "string")),
    key=("location_id",),
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", "string"),
        Field("username", "string"),
        Field("gender", "string"),
        Field("birthdate", "date"),
        Field("location_id", "bigint", references="locations"),
    ),
    key=("user_id",),
)

TRACK_ARTISTS = TableSpec(
    "track_artists",
    (
        Field("track_id", "string", references="tracks"),
        Field("artist_id", "string", references="artists"),
    ),
    key=("track_id", "artist_id"),
)

TRACK_ALBUMS = TableSpec(
    "track_albums",
    (
        Field("track_id", "string", references="tracks"),
        Field("album_id", "string", references="albums"),
    ),
    key=("track_id", "album_id"),
)

ARTIST_GENRES = TableSpec(
    "artist_genres",
    (
        Field("artist_id", "string", references="artists"),
        Field("genre_id", "string", references="genres"),
    ),
    key=("artist_id", "genre_id"),
)

# Partition by blocks of about a billion IDs, so a load reads and rewrites only the affected
# partitions. The modulo bounds the partition count regardless of the ID range.
_ID_BLOCK_PARTITION_EXPR = (
    "coalesce(pmod(shiftright(try_cast(session_id AS bigint), 30), 4096), 0)"
)

# Sessions retain their load timestamp so that a warehouse refresh can read them incrementally.
SESSIONS = TableSpec(
    "listening_sessions",
    (
        Field("session_id", "string"),
        Field("user_id", "string", references="users"),
        Field("track_id", "string", references="tracks"),
        Field("listen_duration", "int"),
        Field("start_session_time", "timestamp_ntz"),
        Field("device", "string"),
        Field("location_id", "bigint", references="locations"),
        LOADED_AT,
    ),
    key=("session_id",),
    partition_by=_ID_BLOCK_PARTITION_EXPR,
)

# Foreign keys in each tier reference only tables in earlier tiers.
DEPENDENCY_TIERS = (
    (TRACKS, ARTISTS, ALBUMS, GENRES, LOCATIONS),
    (USERS, TRACK_ARTISTS, TRACK_ALBUMS, ARTIST_GENRES),
    (SESSIONS,),
)
ALL = tuple(spec for tier in DEPENDENCY_TIERS for spec in tier)
