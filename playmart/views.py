"""Non-materialized views of the normalized and warehouse models over a feed archive.

Use these to query an archive without building a warehouse first. Each table is a lazy plan, so
Spark reads only the feeds and columns that the query needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import date_key
from playmart.normalized.entities import (
    derive_table_rows,
    get_source_feed,
    deduplicate_sessions,
    sifted_sessions,
    build_user_snapshots,
)
from playmart.operators.history import build_scd2_versions
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import filter_not_null
from playmart.schemas import feeds, normalized
from playmart.schemas.spec import TableSpec
from playmart.sources.archive import Archive
from playmart.warehouse.dimensions import (
    NATURAL_KEY_DIMENSIONS,
    build_dim_date,
    dimension_rows,
)
from playmart.warehouse.engagement import (
    GRAIN,
    aggregate_engagement,
    filter_complete_sessions,
)


class LazyTables(Mapping):
    """A mapping of table names to DataFrames whose plans are built on access."""

    def __init__(self, plan_builders: Mapping[str, Callable[[], DataFrame]]):
        self._plans = plan_builders

    def __getitem__(self, name: str) -> DataFrame:
        return self._plans[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


class ArchiveView(LazyTables):
    """An archive's normalized and warehouse tables, keeping the first record loaded for each key.

    They differ from the stored tables in three ways: session ids stay numeric, natural keys replace
    surrogate keys, and engagement omits the track age (see ``compute_track_ages``).
    """

    # These attributes can be derived from the natural keys, so reports avoid scanning sessions.
    key_labels = {
        "dim_date": (
            "int(floor(date_key / 10000)) AS year",
            "int(pmod(date_key, 10000) div 100) AS month",
            "pmod(date_key, 100) AS day",
        ),
        "dim_device": ("device_id AS device_type",),
    }

    def __init__(self, archive: Archive):
        self._archive = archive
        plan_builders = {
            **{spec.name: partial(self._entities, spec) for spec in normalized.ALL},
            **{
                spec.name: partial(dimension_rows, spec, self)
                for spec in NATURAL_KEY_DIMENSIONS
            },
            "listening_sessions": self.sessions,
            "dim_date": self._days,
            "dim_device": self._devices,
            "dim_user": self._user_history,
            "fact_listens": self._listens,
            "fact_track_engagement": self._engagement,
        }
        super().__init__(plan_builders)

    @classmethod
    def open(cls, spark: SparkSession, archive_dir: str) -> ArchiveView:
        return cls(Archive(spark, archive_dir))

    def sessions(self, *columns: str) -> DataFrame:
        """Return deduplicated sessions. Pass ``columns`` to prune the scan; the default is all."""
        return deduplicate_sessions(self._archive.feed(feeds.SESSIONS), *columns)

    def sifted_sessions(self, *columns: str) -> DataFrame:
        """Return the same rows as ``sessions``, optimized for long-running jobs.

        Ids are counted eagerly so that only rows with duplicate ids are shuffled.
        """
        return sifted_sessions(self._archive.feed(feeds.SESSIONS), *columns)

    def _entities(self, spec: TableSpec) -> DataFrame:
        return derive_table_rows(spec, self._archive.feed(get_source_feed(spec)))

    def _ids(self, feed: TableSpec) -> DataFrame:
        return self._archive.feed(feed).select(*feed.key).distinct()

    # Dates and devices come from the raw feed to avoid deduplicating sessions.
    # Duplicate sessions may add a few extra dimension rows, but these match no fact.
    def _days(self) -> DataFrame:
        return build_dim_date(self._archive.feed(feeds.SESSIONS))

    def _devices(self) -> DataFrame:
        devices_df = self._archive.feed(feeds.SESSIONS).select("device").distinct()
        return devices_df.selectExpr("device AS device_id", "device AS device_type")

    def _user_history(self) -> DataFrame:
        snapshots_df = build_user_snapshots(self._archive.feed(feeds.USERS))
        return build_scd2_versions(snapshots_df, "user_id", normalized.USERS.attributes)

    def _listens(self) -> DataFrame:
        facts_df = filter_not_null(
            self.sessions(), "start_session_time", "device"
        ).select(
            "session_id",
            "user_id",
            "track_id",
            date_key("start_session_time").alias("date_key"),
            F.col("device").alias("device_id"),
            "location_id",
            "listen_duration",
        )
        known_location_df = skew_aware_join(
            facts_df, self._ids(feeds.LOCATIONS), "location_id", "left_semi"
        )
        return skew_aware_join(
            known_location_df, self._ids(feeds.USERS), "user_id", "left_semi"
        )

    def _engagement(self) -> DataFrame:
        album_tracks_df = self["track_albums"].select("track_id").distinct()
        matched_df = skew_aware_join(
            filter_complete_sessions(self.sessions()),
            album_tracks_df,
            "track_id",
            "left_semi",
        )
        return aggregate_engagement(matched_df, GRAIN).withColumnRenamed(
            "device", "device_id"
        )
