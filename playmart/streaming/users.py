"""Maintain the SCD Type 2 user history from a stream of user exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.normalized.entities import build_user_snapshots
from playmart.schemas import feeds
from playmart.schemas.spec import TableSpec
from playmart.schemas.warehouse import VALID_TO_PARTITION_EXPR, USER_VERSION_FIELDS
from playmart.sources.tables import TableFolder
from playmart.streaming.arrivals import start_feed_stream
from playmart.warehouse.dimensions import merge_user_versions

USER_HISTORY = TableSpec(
    "live_user_history",
    USER_VERSION_FIELDS,
    key=("user_id", "valid_from"),
    partition_by=VALID_TO_PARTITION_EXPR,
)


def start_user_stream(
    tables: TableFolder, landing_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges user exports into ``live_user_history``."""
    return start_feed_stream(
        tables, feeds.USERS, landing_dir, partial(apply_users, tables), trigger_interval
    )


def apply_users(tables: TableFolder, rows: DataFrame, tag: str) -> None:
    """Merge a micro-batch into the user history unless it has already been committed.

    A batch may contain several loads. Each opens versions at its own load time.
    """
    table = tables[USER_HISTORY]
    if tag not in table.tags():
        merge_user_versions(table, build_user_snapshots(rows), tag)
