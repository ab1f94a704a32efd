"""Analytics queries run directly on a feed archive, using each session's first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    affinity,
    audience,
    charts,
    concurrency,
    genres,
    sittings,
    sketches,
)
from playmart.schemas import feeds
from playmart.sources.archive import Archive
from playmart.sources.scratch import materialize
from playmart.sources.tables import TableFolder
from playmart.views import ArchiveView
from playmart.warehouse.engagement import compute_track_ages


def weekly_country_chart(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten tracks per country and week, with their previous week's position."""
    view = ArchiveView.open(spark, archive_dir)
    return charts.build_weekly_chart(view.sessions(), view["locations"])


def listening_cube(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate plays, listeners and duration by month, country and device, with all subtotals."""
    view = ArchiveView.open(spark, archive_dir)
    return charts.build_listening_cube(view.sessions(), view["locations"])


def track_age_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Break down each month's plays by track age, from new releases to older music."""
    view = ArchiveView.open(spark, archive_dir)
    return charts.compute_engagement_by_track_age(
        view.sessions(), compute_track_ages(view)
    )


def track_completion(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the mean completion rate and skip count for each track."""
    view = ArchiveView.open(spark, archive_dir)
    return charts.compute_track_completion(
        view.sessions("session_id", "track_id", "listen_duration"), view["tracks"]
    )


def genre_time_allocated(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Allocate listening time across genres so that allocations sum to the total time."""
    view = ArchiveView.open(spark, archive_dir)
    return genres.allocate_time_by_genre(
        view.sessions("track_id", "listen_duration"), genres.build_track_genres(view)
    )


def genre_by_demographic(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate listening by genre, listener gender and age band."""
    view = ArchiveView.open(spark, archive_dir)
    return genres.aggregate_genres_by_demographic(
        view.sifted_sessions(), view["users"], genres.build_track_genres(view)
    )


def artist_monthly_audience(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count each artist's monthly plays and total, new and retained listeners."""
    view = ArchiveView.open(spark, archive_dir)
    return audience.compute_monthly_artist_audience(
        _select_plays(view), view["track_artists"]
    )


def home_and_away_listening(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate listening by home location (as of the play time) and play location."""
    view = ArchiveView.open(spark, archive_dir)
    return audience.aggregate_by_home_and_play_location(
        view.sessions(), view["dim_user"]
    )


def listener_profiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize each user's totals, distinct tracks, longest streak, top track and device."""
    return audience.build_user_recaps(ArchiveView.open(spark, archive_dir).sessions())


def rolling_active_listeners(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active listener counts."""
    view = ArchiveView.open(spark, archive_dir)
    return audience.count_rolling_active_users(
        view.sessions("user_id", "start_session_time")
    )


def cohort_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of first-time listeners."""
    view = ArchiveView.open(spark, archive_dir)
    return audience.compute_weekly_retention(
        view.sessions("user_id", "start_session_time")
    )


def listening_sittings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sessionize each user's plays into sittings, splitting on gaps of over 30 minutes."""
    view = ArchiveView.open(spark, archive_dir)
    plays = view.sessions(
        "user_id", "start_session_time", "track_id", "listen_duration"
    )
    return sittings.sessionize_plays(materialize(plays))


def track_transitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    view = ArchiveView.open(spark, archive_dir)
    return sittings.get_top_successors(_materialize_transitions(view))


def track_flow_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score tracks by PageRank over the track transition graph."""
    view = ArchiveView.open(spark, archive_dir)
    return sittings.compute_track_pagerank(_materialize_transitions(view))


def peak_concurrent_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent sessions, for capacity planning."""
    view = ArchiveView.open(spark, archive_dir)
    return concurrency.compute_peak_concurrency(
        view.sessions("start_session_time", "listen_duration")
    )


def overlapping_device_use(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find accounts that play on two devices at once, a sign of account sharing."""
    view = ArchiveView.open(spark, archive_dir)
    plays = view.sessions("user_id", "start_session_time", "device", "listen_duration")
    return concurrency.find_shared_accounts(materialize(plays))


def similar_artists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by audience overlap."""
    view = ArchiveView.open(spark, archive_dir)
    return affinity.find_similar_artists(_get_artist_listeners(view))


def artist_audience_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster artists by shared listeners, as an alternative to the source feed's genres."""
    view = ArchiveView.open(spark, archive_dir)
    return affinity.detect_audience_communities(_get_artist_listeners(view))


def artist_collaboration_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group artists who are connected, directly or transitively, by shared tracks or albums."""
    return affinity.find_collaboration_groups(
        Archive(spark, archive_dir).feed(feeds.CATALOG)
    )


def approx_similar_listeners(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find user pairs with at least ten tracks each and a Jaccard similarity of at least 0.5."""
    view = ArchiveView.open(spark, archive_dir)
    return affinity.find_similar_listeners(view.sessions("user_id", "track_id"))


def approx_reach_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate monthly and all-time listeners per track using only stored daily sketches."""
    table = TableFolder.scratch(spark)[sketches.DAILY_REACH]
    table.append(
        sketches.build_daily_reach_sketches(
            _select_plays(ArchiveView.open(spark, archive_dir))
        )
    )
    return sketches.roll_up_reach(table.read())


def approx_duration_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of listening duration per device."""
    view = ArchiveView.open(spark, archive_dir)
    return sketches.estimate_duration_quantiles(
        view.sessions("device", "listen_duration")
    )


def approx_heavy_tracks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find heavy-hitter tracks that account for at least 0.1% of all plays."""
    return sketches.find_heavy_hitter_tracks(
        ArchiveView.open(spark, archive_dir).sessions("track_id")
    )


def _select_plays(view: ArchiveView) -> DataFrame:
    """Select the ID, user, start time and track of each session."""
    return view.sessions("session_id", "user_id", "start_session_time", "track_id")


def _get_artist_listeners(view: ArchiveView) -> DataFrame:
    plays = view.sifted_sessions("user_id", "track_id")
    return affinity.get_artist_listeners(plays, view["track_artists"])


def _materialize_transitions(view: ArchiveView) -> DataFrame:
    plays = view.sifted_sessions(
        "session_id", "user_id", "start_session_time", "track_id"
    )
    return materialize(sittings.count_transitions(plays))
