"""Transform feed rows and load them into the ten normalized tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import split_comma_separated, parse_release_date
from playmart.operators.joins import fits_broadcast, split_by_candidate_keys
from playmart.operators.ranking import filter_not_null, deduplicate_by_key
from playmart.schemas import feeds, normalized
from playmart.schemas.spec import TableSpec
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.tables import Table, TableFolder

# Whether a redelivered key keeps its original values or is updated with the latest ones.
OnConflict = Literal["ignore", "update"]


class _SourceMapping(NamedTuple):
    feed: TableSpec
    reshape: Callable[[DataFrame], DataFrame] = lambda df: df


def _with_release_date(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn(
        "release_date", parse_release_date(F.col("release_date_y"))
    )


def _explode_genres(catalog: DataFrame) -> DataFrame:
    """Explode each artist's genre list into rows, using the genre name as its id.

    Tracks repeat their artist's list, so the lists are deduplicated before splitting.
    """
    genre_lists = catalog.select("artist_id", "genres").distinct()
    genres = genre_lists.select(
        "artist_id",
        F.explode(split_comma_separated(F.col("genres"))).alias("genre_name"),
    )
    return genres.withColumn("genre_id", F.col("genre_name"))


def _with_location_id(users: DataFrame) -> DataFrame:
    return users.withColumnRenamed("location", "location_id")


def _with_string_session_id(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("session_id", F.col("session_id").cast("string"))


_SOURCE_MAPPINGS = {
    normalized.TRACKS: _SourceMapping(feeds.CATALOG),
    normalized.ARTISTS: _SourceMapping(feeds.CATALOG),
    normalized.ALBUMS: _SourceMapping(feeds.CATALOG, _with_release_date),
    normalized.GENRES: _SourceMapping(feeds.CATALOG, _explode_genres),
    normalized.ARTIST_GENRES: _SourceMapping(feeds.CATALOG, _explode_genres),
    normalized.TRACK_ARTISTS: _SourceMapping(feeds.CATALOG),
    normalized.TRACK_ALBUMS: _SourceMapping(feeds.CATALOG),
    normalized.LOCATIONS: _SourceMapping(feeds.LOCATIONS),
    normalized.USERS: _SourceMapping(feeds.USERS, _with_location_id),
    normalized.SESSIONS: _SourceMapping(feeds.SESSIONS, _with_string_session_id),
}

# The normalized table that stores each feed's ids.
MAIN_TABLE_BY_FEED = {
    feeds.CATALOG: normalized.TRACKS,
    feeds.USERS: normalized.USERS,
    feeds.SESSIONS: normalized.SESSIONS,
    feeds.LOCATIONS: normalized.LOCATIONS,
}


def get_source_feed(spec: TableSpec) -> TableSpec:
    """Return the source feed of a normalized table."""
    return _SOURCE_MAPPINGS[spec].feed


def derive_table_rows(
    spec: TableSpec,
    feed_rows: DataFrame,
    on_conflict: OnConflict = "ignore",
    load_order: str = "loaded_at",
) -> DataFrame:
    """Derive a normalized table's rows, one per key, from the feed rows of one or more loads.

    Each key keeps one whole row from its earliest load, or from its latest with ``"update"``. Ties
    within a load are broken by the remaining columns in feed order, nulls last, so the result is
    independent of row order. Rows with a null feed id or a null key column are dropped.
    """
    load_sort = {"ignore": F.asc, "update": F.desc}[on_conflict](load_order)
    feed, reshape = _SOURCE_MAPPINGS[spec]
    extra_cols = [name for name in feed_rows.columns if name not in feed.columns]
    df = reshape(
        filter_not_null(feed_rows, *feed.key).select(*feed.columns, *extra_cols)
    )
    value_cols = [
        name
        for name in df.columns
        if name in spec.attributes and name not in extra_cols
    ]
    if not value_cols:
        return filter_not_null(df, *spec.key).select(*spec.key).distinct()
    return deduplicate_by_key(df, spec.key, [load_sort, *value_cols]).select(
        *spec.columns
    )


def extract_delivered_keys(spec: TableSpec, feed_rows: DataFrame) -> DataFrame:
    """Extract a normalized table's keys from feed rows, including duplicates."""
    return _SOURCE_MAPPINGS[spec].reshape(feed_rows).select(*spec.key)


def get_new_rows(
    table: Table, feed_rows: DataFrame, load_order: str = "loaded_at"
) -> DataFrame:
    """Return the rows derived from the feed whose keys are not yet in the table."""
    existing = table.read_near(extract_delivered_keys(table.spec, feed_rows))
    incoming = derive_table_rows(table.spec, feed_rows, "ignore", load_order)
    return incoming.join(existing, list(table.spec.key), "left_anti")


def append_new(
    table: Table, feed_rows: DataFrame, load_order: str = "loaded_at", tag: str = ""
) -> int:
    """Append the result of ``get_new_rows`` in a single write and return the row count."""
    if not _is_large_session_feed(table, feed_rows):
        return table.append(get_new_rows(table, feed_rows, load_order), tag=tag)
    with scratch_scope(table.spark):
        possible_duplicates, unique_rows = _split_session_feed(table, feed_rows)
        deduplicated = table.gathered(
            get_new_rows(table, possible_duplicates, load_order)
        )
        return table.append(
            unique_rows.unionByName(deduplicated), tag=tag, gather=False
        )


def _is_large_session_feed(table: Table, feed_rows: DataFrame) -> bool:
    return table.spec == normalized.SESSIONS and not fits_broadcast(feed_rows)


def _split_session_feed(
    table: Table, feed_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a session feed into possible duplicates and unique rows that are ready to append."""
    existing = table.read_near(extract_delivered_keys(table.spec, feed_rows))
    possible_duplicates, unique_rows = split_possible_duplicates(feed_rows, existing)
    return materialize(possible_duplicates), table.arranged(
        _with_string_session_id(unique_rows).select(*table.spec.columns)
    )


def store(
    table: Table,
    feed_rows: DataFrame,
    on_conflict: OnConflict = "ignore",
    load_order: str = "loaded_at",
) -> int:
    """Load feed rows into a normalized table and return the number of new keys.

    By default only new keys are appended; ``"update"`` upserts instead. Both modes are
    idempotent.
    """
    spec = table.spec
    if on_conflict != "update" or not spec.attributes:
        return append_new(table, feed_rows, load_order)

    def upsert(df: DataFrame) -> int:
        latest = derive_table_rows(spec, df, on_conflict, load_order)
        return table.upsert(
            latest, extract_delivered_keys(spec, df), ignoring=["loaded_at"]
        )

    if not _is_large_session_feed(table, feed_rows):
        return upsert(feed_rows)
    with scratch_scope(table.spark):
        possible_duplicates, unique_rows = _split_session_feed(table, feed_rows)
        return upsert(possible_duplicates) + table.append(unique_rows, gather=False)


def store_feed(
    tables: TableFolder,
    feed: TableSpec,
    feed_rows: DataFrame,
    on_conflict: OnConflict = "ignore",
    load_order: str = "loaded_at",
) -> dict[str, int]:
    """Load a feed into all its target tables, parents first, and return new key counts by table."""
    inserted = {}
    for tier in normalized.DEPENDENCY_TIERS:
        specs = [spec for spec in tier if get_source_feed(spec) == feed]
        tasks = (
            partial(store, tables[spec], feed_rows, on_conflict, load_order)
            for spec in specs
        )
        inserted.update(
            zip((spec.name for spec in specs), run_concurrently(tables.spark, tasks))
        )
    return inserted


def deduplicate_sessions(session_feed: DataFrame, *columns: str) -> DataFrame:
    """Return the first delivery of each session, with the given columns or all by default.

    The id stays numeric. Ties are broken by columns from left to right, so columns after the last
    requested one are never read.
    """
    columns = columns or (*feeds.SESSIONS.columns, "loaded_at")
    tiebreakers = feeds.SESSIONS.attributes
    while tiebreakers and tiebreakers[-1] not in columns:
        tiebreakers.pop()
    return deduplicate_by_key(
        session_feed, ["session_id"], ["loaded_at", *tiebreakers]
    ).select(*columns)


def split_possible_duplicates(
    session_feed: DataFrame, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split sessions into possible duplicates and rows whose id is guaranteed to be unique.

    Ids are checked both within the feed and against ``existing``. Only the ids are shuffled. Rows
    with a null id are dropped.
    """
    df = filter_not_null(session_feed, "session_id")
    if fits_broadcast(df):
        return df, df.limit(0)
    ids = df.select("session_id")
    if existing is not None:
        ids = ids.union(
            existing.select(F.col("session_id").try_cast(ids.schema[0].dataType))
        )
    duplicate_ids = ids.groupBy("session_id").count().filter("count > 1").drop("count")
    return split_by_candidate_keys(df, materialize(duplicate_ids), reused=True)


def sifted_sessions(session_feed: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_sessions``, prefiltering by id so that most rows avoid the shuffle."""
    possible_duplicates, unique_rows = split_possible_duplicates(session_feed)
    deduplicated = deduplicate_sessions(possible_duplicates, *columns)
    return unique_rows.select(*deduplicated.columns).union(deduplicated)


def build_user_snapshots(user_feed: DataFrame) -> DataFrame:
    """Build the input for the user history: one row per user and load, valid from the load time."""
    users = _with_location_id(user_feed).withColumnRenamed("loaded_at", "valid_from")
    return deduplicate_by_key(
        users, ["user_id", "valid_from"], normalized.USERS.attributes
    )
