"""The feed archive: the full history of typed, unvalidated feed rows with their load timestamps."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.operators.merge import union_all
from playmart.schemas import feeds
from playmart.schemas.spec import TableSpec

TABLE_NAMES = {
    feeds.CATALOG: "catalog_feed",
    feeds.USERS: "user_feed",
    feeds.SESSIONS: "session_feed",
    feeds.LOCATIONS: "location_feed",
}
INBOX_DDL = "file_name string, feed string, record_no bigint, csv_text string"


def get_archive_ddl(feed: TableSpec) -> str:
    """Return the DDL schema of a feed's archive table."""
    return f"{feed.ddl}, loaded_at timestamp_ntz"


@dataclass(frozen=True)
class Archive:
    """A directory with one Parquet table per feed. Rows that share ``loaded_at`` form one load.

    ``after`` (exclusive) and ``through`` (inclusive) optionally filter loads by timestamp.
    """

    spark: SparkSession
    folder: str
    after: datetime | None = None
    through: datetime | None = None

    def feed(self, feed: TableSpec) -> DataFrame:
        df = self._read(TABLE_NAMES[feed], get_archive_ddl(feed))
        if self.after is not None:
            df = df.filter(F.col("loaded_at") > timestamp_literal(self.after))
        if self.through is not None:
            df = df.filter(F.col("loaded_at") <= timestamp_literal(self.through))
        return df

    def load(self, feed: TableSpec, loaded_at: datetime) -> DataFrame:
        """Return the rows of a single load."""
        return self.feed(feed).filter(
            F.col("loaded_at") == timestamp_literal(loaded_at)
        )

    def load_times(self, *feed_specs: TableSpec) -> list[datetime]:
        """Return the distinct load timestamps across the given feeds, in ascending order."""
        timestamps = union_all(
            self.feed(feed).select("loaded_at") for feed in feed_specs
        ).distinct()
        return sorted(row.loaded_at for row in timestamps.collect())

    def loads(self, feed: TableSpec) -> Iterator[tuple[datetime, DataFrame]]:
        """Yield the timestamp and rows of each load of a feed, oldest first."""
        for loaded_at in self.load_times(feed):
            yield loaded_at, self.load(feed, loaded_at)

    def inbox(self) -> DataFrame:
        """Return the raw records of the CSV files pending ingestion."""
        return self._read("inbox_records", INBOX_DDL)

    def _read(self, table_name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
