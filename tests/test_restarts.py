"""Tests that rerunning a job that failed just before a commit matches an uninterrupted run."""

import shutil
from datetime import datetime

import pytest

from playmart.normalized.corrections import CORRECTED_SESSIONS, merge_corrections
from playmart.normalized.orphans import HELD_SESSIONS, load_or_hold_sessions
from playmart.schemas import feeds, normalized
from playmart.schemas.warehouse import DIM_DEVICE, DIM_USER, FACT_TRACK_ENGAGEMENT
from playmart.sources.archive import get_archive_ddl
from playmart.warehouse import queries
from playmart.warehouse.dimensions import refresh_devices, refresh_users
from playmart.warehouse.engagement import refresh_engagement
from tests.helpers import dying_at, rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))


def sessions(spark, *plays):
    """Build sessions from ``(id, user, start, loaded_at)`` tuples; other columns are constant."""
    records = [
        (session_id, user_id, start, "tv", "t1", 10, 1, loaded_at)
        for session_id, user_id, start, loaded_at in plays
    ]
    return spark.createDataFrame(records, get_archive_ddl(feeds.SESSIONS))


def build_source(spark, users, *plays):
    return {
        "listening_sessions": sessions(spark, *plays),
        "users": spark.createDataFrame(
            [(*user, None, None, 1) for user in users.items()], normalized.USERS.ddl
        ),
        "locations": spark.createDataFrame([(1, "Chile")], normalized.LOCATIONS.ddl),
    }


EARLY_PLAYS = [
    (1, "u1", JANUARY, JANUARY),
    (2, "late", JANUARY, JANUARY),
    (3, "never", JANUARY, JANUARY),
]
LATER_PLAYS = [(4, "u1", JANUARY, FEBRUARY), (5, "never", FEBRUARY, FEBRUARY)]


def run_engagement_refresh(
    spark, tables, sessions_df, new_sessions_df=None, released="2020-01-01"
):
    """Refresh the engagement table and return the files of each January and February partition."""
    catalog = spark.sql(
        f"SELECT 't1' AS track_id, 'al1' AS album_id, DATE '{released}' AS release_date"
    )
    refresh_devices(tables, sessions_df)
    source = {
        "listening_sessions": sessions_df,
        **dict.fromkeys(("tracks", "track_albums", "albums"), catalog),
    }
    refresh_engagement(tables, source, MARCH, new_sessions_df)
    date_keys = (20240115, 20240215, 20240216)
    return [
        tables[FACT_TRACK_ENGAGEMENT].read([date_key]).inputFiles()
        for date_key in date_keys
    ]


def test_late_session_rewrites_only_its_engagement_partition(spark, tables):
    plays = [*EARLY_PLAYS, *LATER_PLAYS, (7, "u1", datetime(2024, 2, 16), FEBRUARY)]
    files_before = run_engagement_refresh(spark, tables, sessions(spark, *plays))
    assert (
        run_engagement_refresh(spark, tables, sessions(spark, *plays), sessions(spark))
        == files_before
    )
    late_play = (6, "u1", FEBRUARY, MARCH)
    files_after = run_engagement_refresh(
        spark, tables, sessions(spark, *plays, late_play), sessions(spark, late_play)
    )
    assert [old == new for old, new in zip(files_before, files_after)] == [
        True,
        False,
        True,
    ]
    run_engagement_refresh(
        spark,
        tables,
        sessions(spark, *plays, late_play),
        sessions(spark),
        released="2023-01-01",
    )
    stored = tables[FACT_TRACK_ENGAGEMENT].read()
    assert rows(
        stored, "date_key", "total_listens", "unique_users", "track_age_in_2024"
    ) == [
        (20240115, 4, 3, 1),
        (20240215, 2, 2, 1),
        (20240216, 1, 1, 1),
    ]


def test_full_refresh_drops_stale_groups_after_session_updates(spark, tables):
    run_engagement_refresh(spark, tables, sessions(spark, *EARLY_PLAYS, *LATER_PLAYS))
    run_engagement_refresh(
        spark, tables, sessions(spark, *EARLY_PLAYS).replace(1, 2, "location_id")
    )
    stored = tables[FACT_TRACK_ENGAGEMENT].read()
    assert rows(stored, "date_key", "location_id", "total_listens") == [
        (20240115, 2, 3)
    ]


def test_closed_user_versions_are_never_rewritten(spark, tables):
    def refresh(username, run_at):
        refresh_users(
            tables, build_source(spark, {"u1": username, "u2": "bo"})["users"], run_at
        )
        return set(tables[DIM_USER].read().inputFiles())

    refresh("ana", JANUARY)
    february_files = refresh("anna", FEBRUARY)
    assert refresh("anna", datetime(2024, 3, 1)) == february_files
    [unchanged_file] = february_files & refresh("ana", MARCH)
    assert rows(spark.read.parquet(unchanged_file), "username", "valid_to") == [
        ("ana", FEBRUARY)
    ]
    assert tables[DIM_USER].read().count() == 4


@pytest.mark.parametrize(
    "spec", [normalized.SESSIONS, HELD_SESSIONS], ids=lambda spec: spec.name
)
def test_held_session_is_released_exactly_once(spark, tables, spec):
    tables[normalized.TRACKS].append(spark.sql("SELECT 't1' AS track_id"))
    tables[normalized.LOCATIONS].append(spark.sql("SELECT 1 AS location_id"))
    load_or_hold_sessions(tables, sessions(spark, *EARLY_PLAYS[1:]), JANUARY)
    tables[normalized.USERS].append(spark.sql("SELECT 'late' AS user_id"))
    load_df = sessions(spark, (3, "late", JANUARY, FEBRUARY), LATER_PLAYS[1])
    with dying_at(spec):
        load_or_hold_sessions(tables, load_df, FEBRUARY)
    load_or_hold_sessions(tables, load_df, FEBRUARY)
    assert rows(tables[normalized.SESSIONS].read(), "session_id") == [("2",)]
    held_df = tables[HELD_SESSIONS].read()
    assert rows(held_df, "session_id", "released_at") == [
        ("2", FEBRUARY),
        ("3", None),
        ("5", None),
    ]


def test_correction_moves_session_across_months_idempotently(spark, tables):
    merge_corrections(tables, sessions(spark, EARLY_PLAYS[0]), JANUARY)
    for _ in range(2):
        merge_corrections(tables, sessions(spark, (1, "u1", None, FEBRUARY)), FEBRUARY)
    stored = tables[CORRECTED_SESSIONS].read()
    assert rows(stored, "start_session_time", "updates", "updated_at") == [
        (None, 1, FEBRUARY)
    ]


@pytest.mark.parametrize(
    ("query", "key", "run"),
    [
        (queries.surrogate_keys, "listen_id", "assigned_at"),
        (queries.dim_user, "surrogate_id", "valid_from"),
    ],
)
def test_surrogate_keys_are_contiguous_and_increase_across_runs(
    spark, archives, query, key, run
):
    keys, run_times = zip(*rows(query(spark, archives["odd"]), key, run))
    assert keys == tuple(range(1, len(keys) + 1))
    assert list(run_times) == sorted(run_times) and run_times[0] < run_times[-1]
