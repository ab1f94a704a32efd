"""Hold orphan sessions until their late-arriving user, track or location has been loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.normalized.entities import extract_delivered_keys, derive_table_rows
from playmart.operators.joins import flag_known_keys
from playmart.operators.merge import update_from
from playmart.schemas.normalized import LOCATIONS, SESSIONS, TRACKS, USERS
from playmart.schemas.spec import Field, TableSpec
from playmart.sources.scratch import materialized
from playmart.sources.tables import TableFolder

HELD_SESSIONS = TableSpec(
    "held_sessions",
    (
        *SESSIONS.fields,
        Field("missing", "string"),
        Field("released_at", "timestamp_ntz"),
    ),
    key=SESSIONS.key,
)

_PARENT_TABLES = {"user": USERS, "track": TRACKS, "location": LOCATIONS}


def load_or_hold_sessions(
    tables: TableFolder, batch: DataFrame, loaded_at: datetime
) -> None:
    """Load new and previously held sessions whose parents exist, and hold the new orphans.

    The batch's users, tracks and locations must be loaded first. A released session stays in the
    held table as a record of which parent was missing. Sessions are written before they are marked
    as released, so a run that fails between the two steps can be recovered by rerunning it.
    """
    key = list(SESSIONS.key)
    held = tables[HELD_SESSIONS].read()
    unreleased = held.filter("released_at IS NULL").select(*SESSIONS.columns)
    pending = (
        derive_table_rows(SESSIONS, batch)
        .join(held, key, "left_anti")
        .unionByName(unreleased)
    )
    existing = tables[SESSIONS].read_near(
        extract_delivered_keys(SESSIONS, batch).union(unreleased.select(*key))
    )
    new_sessions = pending.join(existing, key, "left_anti")
    with materialized(_with_missing_parent(tables, new_sessions)) as checked:
        tables[SESSIONS].append(checked.filter("missing IS NULL").drop("missing"))
        orphans = checked.filter("missing IS NOT NULL")
        tables[HELD_SESSIONS].append(orphans.join(held, key, "left_anti"))
        released_keys = unreleased.join(orphans, key, "left_anti").select(*key)
        if not released_keys.isEmpty():
            assignments = {"released_at": timestamp_literal(loaded_at)}
            updated = update_from(
                tables[HELD_SESSIONS].read(), released_keys, key, assignments
            )
            tables[HELD_SESSIONS].replace(updated)


def _with_missing_parent(tables: TableFolder, sessions: DataFrame) -> DataFrame:
    """Add ``missing``: the first parent type whose non-null foreign key has no match, if any."""
    missing_checks = []
    for parent_type, parent_spec in _PARENT_TABLES.items():
        (key_col,) = parent_spec.key
        sessions = flag_known_keys(
            sessions,
            key_col,
            tables[parent_spec].read().select(key_col),
            f"has_{parent_type}",
        )
        missing_checks.append(
            F.when(F.isnotnull(key_col) & ~F.col(f"has_{parent_type}"), parent_type)
        )
    return sessions.select(
        *SESSIONS.columns, F.coalesce(*missing_checks).alias("missing")
    )
