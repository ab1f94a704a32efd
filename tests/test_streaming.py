"""Tests that streaming results match the batch jobs regardless of batching and restarts."""

from datetime import datetime

import pytest

from playmart.analytics.sittings import sessionize_plays
from playmart.definitions import prepend_shared_ctes
from playmart.functions.dates import truncate_to_day
from playmart.reports.business import daily_sessions, aggregate_genre_time
from playmart.schemas import feeds, normalized
from playmart.sources.archive import get_archive_ddl
from playmart.sources.tables import TableFolder
from playmart.streaming import summaries
from playmart.streaming.sessions import (
    KEYLESS_SESSIONS,
    apply_sessions,
    start_session_stream,
)
from playmart.streaming.users import USER_HISTORY, start_user_stream
from playmart.views import ArchiveView
from tests.archives import LOAD_TIMES, EDGE_CASE_ROWS, write_parquet
from tests.helpers import assert_matches_sql, dying_at, rows


def write_load_files(input_dir, feed, load_index):
    columns = {field.name: field.type for field in (*feed.fields, feeds.LOADED_AT)}
    load_rows = [
        row for row in EDGE_CASE_ROWS[feed.name] if row[-1] == LOAD_TIMES[load_index]
    ]
    for part in (0, 1):
        write_parquet(
            input_dir / f"load-{load_index}" / f"{part}.parquet",
            columns,
            load_rows[part::2],
        )


@pytest.fixture(scope="module")
def view(spark, archives):
    return ArchiveView.open(spark, archives["odd"])


@pytest.fixture(scope="module")
def streamed(spark, view, tmp_path_factory):
    """Return the tables after two loads; the second adds a summary and hits two injected failures."""
    base_dir = tmp_path_factory.mktemp("stream")
    active_summaries = [
        summaries.build_device_usage_summary(),
        summaries.build_genre_time_summary(view),
        summaries.build_track_engagement_summary(view),
        summaries.build_sittings_summary(),
    ]

    def run_stream():
        start_session_stream(
            TableFolder(spark, base_dir / "tables"),
            str(base_dir / "in"),
            active_summaries,
        ).awaitTermination()

    write_load_files(base_dir / "in", feeds.SESSIONS, 0)
    run_stream()
    write_load_files(base_dir / "in", feeds.SESSIONS, 1)
    active_summaries.append(summaries.build_daily_listens_summary())
    for spec in (normalized.SESSIONS, summaries.TRACK_ENGAGEMENT):
        with dying_at(spec):
            run_stream()
    run_stream()
    run_stream()
    return TableFolder(spark, base_dir / "tables")


def test_sessions_are_deduplicated_and_null_keys_are_quarantined(streamed, view):
    stored = streamed[normalized.SESSIONS].read()
    cast_df = stored.withColumn("session_id", stored.session_id.cast("bigint"))
    assert rows(cast_df, *view.sessions().columns) == rows(view.sessions())
    assert streamed[KEYLESS_SESSIONS].read().count() == sum(
        row[0] is None for row in EDGE_CASE_ROWS["sessions"]
    )


def test_daily_listens(streamed, view):
    expected = daily_sessions(view).filter("listen_date IS NOT NULL")
    assert rows(streamed[summaries.DAILY_LISTENS].read()) == rows(expected)


def test_device_usage(streamed, archives):
    statement = """
        SELECT
            time_bucket(INTERVAL 15 MINUTE, start_session_time) - to_minutes(back) AS period_start,
            device, count(*) AS usage_count, sum(listen_duration)::BIGINT AS total_duration
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM sessions)
        WHERE start_session_time IS NOT NULL
        GROUP BY ALL
    """
    stored = streamed[summaries.DEVICE_USAGE].read()
    assert_matches_sql(stored, archives["odd"], prepend_shared_ctes(statement))


def test_genre_time(streamed, view):
    sessions_df = (
        view.sessions()
        .withColumn("day", truncate_to_day("start_session_time"))
        .filter("day IS NOT NULL")
    )
    assert rows(streamed[summaries.GENRE_TIME].read()) == rows(
        aggregate_genre_time(sessions_df, view, "day")
    )


def test_engagement(streamed, view):
    stored = streamed[summaries.TRACK_ENGAGEMENT].read().drop("timed_listens")
    assert rows(stored) == rows(view["fact_track_engagement"])


def test_sittings(streamed, view):
    assert rows(streamed[summaries.SITTINGS].read()) == rows(
        sessionize_plays(view.sessions()), *summaries.SITTINGS.columns
    )


def test_late_play_rewrites_one_partition_and_table_overwrite_rebuilds_summaries(
    spark, tables
):
    active_summaries = [
        summaries.build_daily_listens_summary(),
        summaries.build_sittings_summary(),
    ]
    days = (20240301, 20240302, 20240303)

    def process_batch(tag, *plays):
        records = [
            (session_id, "u1", start, "tv", "t1", 1, 1, LOAD_TIMES[0])
            for session_id, start in plays
        ]
        batch_df = spark.createDataFrame(records, get_archive_ddl(feeds.SESSIONS))
        apply_sessions(tables, active_summaries, batch_df, tag)
        return [
            tables[summary.spec].read([day]).inputFiles()
            for summary in active_summaries
            for day in days
        ]

    files_before = process_batch(
        "first", *((day, datetime(2024, 3, day, 12)) for day in (1, 2, 3))
    )
    files_after = process_batch("second", (4, datetime(2024, 3, 1, 12, 20)))
    assert [old == new for old, new in zip(files_before, files_after)] == [
        False,
        True,
        True,
    ] * 2
    sessions_table = tables[normalized.SESSIONS]
    sessions_table.replace(sessions_table.read().filter("session_id != '2'"))
    process_batch("third", (5, datetime(2024, 3, 3, 20)))
    assert rows(tables[summaries.DAILY_LISTENS].read(), "listen_count") == [(2,), (2,)]
    assert rows(tables[summaries.SITTINGS].read(), "listens") == [(1,), (1,), (2,)]


@pytest.mark.parametrize("batches", [[[0], [1], [2]], [[0], [1, 2]]])
def test_user_history(view, tables, tmp_path, batches):
    for batch in batches:
        for load_index in batch:
            write_load_files(tmp_path / "in", feeds.USERS, load_index)
        with dying_at(USER_HISTORY):
            start_user_stream(tables, str(tmp_path / "in")).awaitTermination()
        start_user_stream(tables, str(tmp_path / "in")).awaitTermination()
    assert rows(tables[USER_HISTORY].read()) == rows(view["dim_user"])
