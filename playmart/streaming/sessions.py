"""Ingest sessions exactly once and update the live summaries with the new ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.normalized.entities import append_new
from playmart.schemas import feeds
from playmart.schemas.normalized import SESSIONS
from playmart.schemas.spec import TableSpec
from playmart.session import run_concurrently
from playmart.sources.tables import TableFolder
from playmart.streaming.arrivals import start_feed_stream
from playmart.streaming.summaries import SessionBatch, Summary

KEYLESS_SESSIONS = TableSpec(
    "keyless_sessions", (*feeds.SESSIONS.fields[1:], feeds.LOADED_AT)
)


def start_session_stream(
    tables: TableFolder,
    landing_dir: str,
    summaries: Sequence[Summary] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads sessions into ``listening_sessions`` and updates the summaries.

    Sessions are deduplicated by id, however late a duplicate arrives. Rows with a null id are
    quarantined in ``keyless_sessions``.
    """
    return start_feed_stream(
        tables,
        feeds.SESSIONS,
        landing_dir,
        partial(apply_sessions, tables, summaries),
        trigger_interval,
    )


def apply_sessions(
    tables: TableFolder, summaries: Sequence[Summary], rows: DataFrame, tag: str
) -> None:
    """Apply a micro-batch to each table that has not committed it yet."""
    sessions_table = tables[SESSIONS]
    keyless_table = tables[KEYLESS_SESSIONS]
    append_fns = {
        sessions_table: partial(append_new, sessions_table, rows),
        keyless_table: partial(
            keyless_table.append, rows.filter("session_id IS NULL").drop("session_id")
        ),
    }
    pending_tables = [table for table in append_fns if tag not in table.tags()]
    run_concurrently(
        tables.spark, (partial(append_fns[table], tag=tag) for table in pending_tables)
    )
    run_concurrently(
        tables.spark,
        (partial(_backfill_summary, tables, summary) for summary in summaries),
    )


def _backfill_summary(tables: TableFolder, summary: Summary) -> None:
    """Update a summary with all sessions committed since the last batch it processed.

    This is usually one batch, but can be more if the summary is new or was skipped in earlier
    runs. If sessions were rewritten in the meantime, e.g. by an erasure, the summary is rebuilt.
    """
    sessions_table = tables[SESSIONS]
    summary_table = tables[summary.spec]
    latest_tag = sessions_table.last_tag()
    processed_tag = summary_table.last_tag()
    if latest_tag == processed_tag:
        return
    if (split := sessions_table.split_at(processed_tag)) is None and processed_tag:
        summary_table.truncate(tag="restart")
    processed_df, new_df = split or (sessions_table.read([]), sessions_table.read())
    summary.update(summary_table, SessionBatch(new_df, processed_df, latest_tag))
