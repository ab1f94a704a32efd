"""Session upserts with change tracking: later loads overwrite rows, and updates are counted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from playmart.functions.dates import day_key_sql
from playmart.normalized.entities import deduplicate_sessions, split_possible_duplicates
from playmart.operators.joins import split_by_candidate_keys
from playmart.operators.merge import (
    detect_changed_rows,
    upsert_with_change_tracking,
    prune_by_incoming_keys,
)
from playmart.schemas import feeds
from playmart.schemas.spec import TableSpec
from playmart.schemas.warehouse import CHANGE_TRACKING_FIELDS
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.tables import TableFolder

CORRECTED_SESSIONS = TableSpec(
    "corrected_sessions",
    feeds.SESSIONS.fields + CHANGE_TRACKING_FIELDS,
    key=("session_id",),
    partition_by=day_key_sql("start_session_time"),
)


def merge_corrections(
    tables: TableFolder, load: DataFrame, loaded_at: datetime
) -> None:
    """Upsert a load of sessions, inserting new rows and overwriting changed ones.

    Only the day partitions holding the old or new version of an updated session are rewritten; new
    sessions are appended. If a run fails between these two writes, rerunning it completes the
    merge. Only sessions that may have been redelivered are compared, and the other rows in a
    rewritten partition are copied without a shuffle.
    """
    table = tables[CORRECTED_SESSIONS]
    key = CORRECTED_SESSIONS.key
    tracked_cols = feeds.SESSIONS.attributes
    with scratch_scope(tables.spark):
        existing = materialize(prune_by_incoming_keys(table.read(), load, key))
        possible_duplicates, unique_rows = split_possible_duplicates(load, existing)
        incoming = deduplicate_sessions(possible_duplicates, *feeds.SESSIONS.columns)
        changes = materialize(
            detect_changed_rows(existing, incoming, key, tracked_cols)
        )
        inserts, updates = (
            changes.filter(condition).drop("is_new")
            for condition in ("is_new", "NOT is_new")
        )
        previous_rows = existing.join(updates, list(key), "left_semi").select(
            *updates.columns
        )
        affected_partitions = table.partitions_of(updates.union(previous_rows))
        candidates, unchanged = split_by_candidate_keys(
            table.read(affected_partitions), updates.select(*key)
        )
        merged = upsert_with_change_tracking(
            candidates, updates, key, tracked_cols, loaded_at
        )
        table.replace_partitions(merged, affected_partitions, kept=unchanged)
        inserts = table.gathered(inserts).union(
            table.arranged(unique_rows.select(*inserts.columns))
        )
        table.append(
            upsert_with_change_tracking(
                table.read([]), inserts, key, tracked_cols, loaded_at
            ),
            gather=False,
        )
