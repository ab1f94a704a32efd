"""Point-in-time source snapshots for rebuilding a warehouse from an archive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.normalized.entities import (
    derive_table_rows,
    get_source_feed,
    deduplicate_sessions,
    split_possible_duplicates,
)
from playmart.schemas import feeds, normalized
from playmart.schemas.spec import TableSpec
from playmart.sources.archive import Archive
from playmart.sources.scratch import materialized
from playmart.views import LazyTables
from playmart.warehouse.dimensions import Source

# Dimensions retain rows that are missing from their source, so most tables can be read
# incrementally. These tables are joined to each other and must be read in full.
_JOINED_TABLES = (
    normalized.TRACKS,
    normalized.ALBUMS,
    normalized.TRACK_ALBUMS,
    normalized.TRACK_ARTISTS,
)


def iter_source_snapshots(
    archive: Archive, *feed_specs: TableSpec
) -> Iterator[tuple[datetime, Source]]:
    """Yield each load time of the given feeds with the source snapshot as of that time."""
    load_times = archive.load_times(*feed_specs)
    if feeds.SESSIONS in feed_specs:
        return iter_source_snapshots_at(archive, load_times)
    return _iter_snapshots(
        archive, load_times, deduplicate_sessions(archive.feed(feeds.SESSIONS))
    )


def iter_source_snapshots_at(
    archive: Archive, load_times: Sequence[datetime]
) -> Iterator[tuple[datetime, Source]]:
    """Yield each of the ascending ``load_times`` with the source snapshot as of that time.

    Entities keep their latest values and sessions keep their first. Sessions are deduplicated once
    for all snapshots, which stay readable until iteration ends. Only possible duplicates are
    materialized; the remaining sessions are read directly from the archive.
    """
    possible_duplicates, unique_df = split_possible_duplicates(
        archive.feed(feeds.SESSIONS)
    )
    with materialized(deduplicate_sessions(possible_duplicates)) as deduplicated_df:
        yield from _iter_snapshots(
            archive, load_times, unique_df.unionByName(deduplicated_df)
        )


def _iter_snapshots(
    archive: Archive, load_times: Sequence[datetime], sessions: DataFrame
) -> Iterator[tuple[datetime, Source]]:
    def build_table(
        spec: TableSpec, previous_time: datetime | None, load_time: datetime
    ) -> DataFrame:
        if spec == normalized.SESSIONS:
            return sessions.filter(F.col("loaded_at") <= timestamp_literal(load_time))
        archive_slice = replace(
            archive,
            after=None if spec in _JOINED_TABLES else previous_time,
            through=load_time,
        )
        return derive_table_rows(
            spec, archive_slice.feed(get_source_feed(spec)), on_conflict="update"
        )

    for previous_time, load_time in zip([None, *load_times], load_times):
        builders = {
            spec.name: partial(build_table, spec, previous_time, load_time)
            for spec in normalized.ALL
        }
        yield load_time, LazyTables(builders)
