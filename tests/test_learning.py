"""Tests for the models and approximations: accuracy on held-out data and edge-case handling."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.analytics import queries as analytics
from playmart.analytics.affinity import get_artist_listeners
from playmart.definitions import prepend_shared_ctes
from playmart.learning import queries
from playmart.learning.forecast import forecast_listens
from playmart.learning.recommend import generate_recommendations
from playmart.learning.tagging import suggest_genres
from playmart.views import ArchiveView
from tests.archives import EDGE_CASE_ROWS, write_archive
from tests.helpers import rows, run_sql

CUTOFF = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def history(data_dir) -> str:
    """Return the path of an archive with enough listeners to train the models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["history", "odd"])
def any_archive(request, history, archives) -> str:
    return archives.get(request.param, history)


def query_to_pandas(archive_dir: str, statement: str) -> pd.DataFrame:
    columns, records = run_sql(archive_dir, prepend_shared_ctes(statement))
    return pd.DataFrame(records, columns=[name for name, _ in columns])


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_played_pairs(archive_dir: str, comparison: str) -> pd.DataFrame:
    condition = f"track_id IS NOT NULL AND listen_date {comparison} '2024-03-01'"
    return query_to_pandas(
        archive_dir,
        f"SELECT DISTINCT user_id, track_id FROM timed_plays WHERE {condition}",
    )


def test_recommendations_beat_popularity_baseline(spark, history):
    train_pairs = get_played_pairs(history, "<")
    holdout_pairs = set(get_played_pairs(history, ">=").itertuples(index=False))
    popular_tracks = list(
        train_pairs.groupby("track_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (user, track)
        for user, tracks in train_pairs.groupby("user_id").track_id.agg(set).items()
        for track in [track for track in popular_tracks if track not in tracks][:10]
    }
    recommended = set(
        rows(queries.recommend_tracks(spark, history), "user_id", "track_id")
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout_pairs) >= 2 * len(baseline & holdout_pairs)


def assert_recommendations_complete(
    recommended: pd.DataFrame, train_pairs: pd.DataFrame
) -> None:
    for user, tracks in train_pairs.groupby("user_id").track_id.agg(set).items():
        unplayed = set(train_pairs.track_id) - tracks
        user_recs = recommended[recommended.user_id == user].sort_values("position")
        assert list(user_recs.position) == list(range(1, min(10, len(unplayed)) + 1))
        assert user_recs.track_id.is_unique and set(user_recs.track_id) <= unplayed
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_recommends_ten_unplayed_tracks_per_user(spark, archives):
    recommended = queries.recommend_tracks(spark, archives["odd"]).toPandas()
    assert_recommendations_complete(recommended, get_played_pairs(archives["odd"], "<"))


def test_recommendations_handle_isolated_users_and_users_with_few_unplayed_tracks(
    spark,
):
    tracks_by_user = {
        "all": range(2500),
        "nearly": range(3, 2500),
        "loner": [2500],
        "fan": [0, 1],
        "twin": [0, 1, 2],
    }
    pairs = [
        (user, f"t{track}")
        for user, tracks in tracks_by_user.items()
        for track in tracks
    ]
    train_pairs = pd.DataFrame(pairs, columns=["user_id", "track_id"])
    assert_recommendations_complete(
        generate_recommendations(spark.createDataFrame(train_pairs)).toPandas(),
        train_pairs,
    )


def test_segments_are_compact_and_cover_every_listener(spark, any_archive):
    counts = query_to_pandas(
        any_archive,
        """SELECT user_id, genre_name, count(*) AS plays
        FROM sessions JOIN track_genres USING (track_id) WHERE user_id IS NOT NULL GROUP BY ALL""",
    ).pivot(index="user_id", columns="genre_name", values="plays")
    segments = (
        queries.segment_listeners(spark, any_archive).toPandas().set_index("user_id")
    )
    assert segments.genres.to_dict() == counts.count(axis=1).to_dict()
    assert segments.segment.between(0, 7).all()
    genre_shares = counts.fillna(0).div(counts.sum(axis=1), axis=0).loc[segments.index]
    centroids = genre_shares.groupby(segments.segment).mean()
    distances = ((genre_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(segments)), centroids.index.get_indexer(segments.segment)
    ]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.9
    assert (
        assigned_distances.sum()
        <= 0.85 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )


def test_skip_model_meets_auc_threshold(spark, history):
    predictions = queries.predict_skips(spark, history).toPandas()
    assert area_under_roc(predictions.skipped, predictions.skip_probability) >= 0.7


def test_lapse_model_meets_auc_threshold(spark, history):
    predictions = queries.predict_lapsed_listeners(spark, history).toPandas()
    assert area_under_roc(predictions.lapsed, predictions.lapse_probability) >= 0.75


def is_on_or_after_cutoff(session: tuple) -> bool:
    return session[2] is not None and session[2] >= CUTOFF


@pytest.fixture(scope="module")
def unique_sessions() -> list[tuple]:
    return [
        (session_id, *session[1:])
        for session_id, session in enumerate(EDGE_CASE_ROWS["sessions"])
    ]


def test_skip_predictions_cover_all_holdout_plays_without_duration_leakage(
    spark, unique_sessions, tmp_path
):
    masked_sessions = [
        (*s[:5], min(s[5], 0), *s[6:]) if is_on_or_after_cutoff(s) and s[5] else s
        for s in unique_sessions
    ]
    full_archive = write_archive(tmp_path / "real", sessions=unique_sessions)
    predictions = queries.predict_skips(spark, full_archive)
    labels_sql = "SELECT session_id, listen_duration < 30 FROM sessions"
    labels_sql += " WHERE listen_date >= '2024-03-01' AND listen_duration >= 0"
    assert (
        rows(predictions, "session_id", "skipped")
        == run_sql(full_archive, prepend_shared_ctes(labels_sql))[1]
    )
    probabilities = rows(predictions.drop("skipped"))
    assert all(0 < probability < 1 for _, probability in probabilities)
    masked_predictions = queries.predict_skips(
        spark, write_archive(tmp_path / "blanked", sessions=masked_sessions)
    )
    assert rows(masked_predictions.drop("skipped")) == probabilities


def test_lapse_predictions_cover_all_pre_cutoff_users_without_future_leakage(
    spark, unique_sessions, tmp_path
):
    def is_before_lapse(session):
        inactive_from = {
            "u1": datetime(2024, 2, 1),
            "u2": datetime(2024, 2, 1),
            "u3": CUTOFF,
        }.get(session[1])
        return inactive_from is None or session[2] is None or session[2] < inactive_from

    sessions = list(filter(is_before_lapse, unique_sessions))
    full_archive = write_archive(tmp_path / "real", sessions=sessions)
    predictions = queries.predict_lapsed_listeners(spark, full_archive)
    labels_sql = """
        SELECT user_id, count(*) FILTER (listen_date < '2024-03-01') AS past,
            NOT bool_or(listen_date BETWEEN '2024-03-01' AND '2024-03-31')
        FROM timed_plays GROUP BY user_id HAVING past > 0
    """
    assert (
        rows(predictions.drop("lapse_probability"))
        == run_sql(full_archive, prepend_shared_ctes(labels_sql))[1]
    )
    truncated_archive = write_archive(
        tmp_path / "cut", sessions=[s for s in sessions if not is_on_or_after_cutoff(s)]
    )
    assert rows(
        queries.predict_lapsed_listeners(spark, truncated_archive).drop("lapsed")
    ) == rows(predictions.drop("lapsed"))


def get_daily_counts(archive_dir: str) -> pd.DataFrame:
    return query_to_pandas(
        archive_dir,
        """SELECT location_id, listen_date, count(*) AS plays FROM sessions
        WHERE location_id IS NOT NULL AND listen_date IS NOT NULL GROUP BY ALL""",
    )


def test_forecast_beats_daily_mean_baseline(spark, history):
    train_counts = get_daily_counts(history).loc[
        lambda df: df.listen_date < queries.FORECAST_CUTOFF
    ]
    baseline = (
        train_counts.groupby("location_id").plays.sum()
        / (queries.FORECAST_CUTOFF - train_counts.listen_date.min()).days
    )
    forecast = queries.forecast_daily_listens(spark, history).toPandas()
    squared_error = ((forecast.forecast_listens - forecast.actual_listens) ** 2).sum()
    assert (
        squared_error
        < ((forecast.location_id.map(baseline) - forecast.actual_listens) ** 2).sum()
    )


def test_forecast_covers_every_day_for_every_known_location(spark, any_archive):
    counts = get_daily_counts(any_archive)
    known_locations = set(
        counts[counts.listen_date < queries.FORECAST_CUTOFF].location_id
    )
    actual = counts.set_index(["location_id", "listen_date"]).plays
    days = pd.date_range(queries.FORECAST_CUTOFF, periods=14).date
    forecast = rows(queries.forecast_daily_listens(spark, any_archive))
    assert [row[:3] for row in forecast] == [
        (location, day, actual.get((location, day), 0))
        for location in sorted(known_locations)
        for day in days
    ]
    assert all(0 <= row[3] < np.inf for row in forecast)


def test_forecast_captures_weekly_seasonality_and_is_robust_to_outliers(spark):
    days = pd.date_range(end="2024-03-17", periods=84)
    daily_plays = [
        (day.date(), 3000 if day == days[-9] else 30 if day.weekday() == 5 else 10)
        for day in days
    ]
    sessions = spark.createDataFrame(daily_plays, "day date, plays int").selectExpr(
        "1 AS location_id",
        "CAST(day AS timestamp_ntz) AS start_session_time",
        "explode(sequence(1, plays))",
    )
    forecast = rows(forecast_listens(sessions, queries.FORECAST_CUTOFF, days=7))
    assert [row[3] for row in forecast] == pytest.approx(
        [10, 10, 10, 10, 10, 30, 10], rel=0.15
    )


def test_genre_suggestions_beat_most_frequent_baseline_on_holdout_artists(
    spark, history
):
    view = ArchiveView.open(spark, history)
    is_holdout = F.xxhash64("artist_id") % 4 == 0
    holdout_df = view["artist_genres"].where(is_holdout)
    train_df = view["artist_genres"].where(~is_holdout)
    suggestions = suggest_genres(
        get_artist_listeners(view.sessions(), view["track_artists"]), train_df
    )
    ground_truth = set(rows(holdout_df))
    top_genres = train_df.toPandas().genre_id.value_counts().index[:3]
    matched_artists = {
        artist
        for artist, _ in ground_truth
        & set(rows(suggestions, "artist_id", "genre_name"))
    }
    assert len(matched_artists) >= 0.6 * len({artist for artist, _ in ground_truth})
    assert len(matched_artists) >= 1.5 * len(
        {artist for artist, genre in ground_truth if genre in top_genres}
    )


def test_only_untagged_artists_get_suggestions(spark, any_archive):
    tagged = query_to_pandas(any_archive, "SELECT * FROM artist_genres")
    suggestions = (
        queries.suggest_artist_genres(spark, any_archive)
        .toPandas()
        .sort_values("position")
    )
    assert len(suggestions) and not set(suggestions.artist_id) & set(tagged.artist_id)
    assert (
        set(suggestions.genre_name) <= set(tagged.genre_name)
        and suggestions.score.between(0, 1).all()
    )
    assert suggestions.groupby("artist_id").score.is_monotonic_decreasing.all()


def test_each_played_artist_belongs_to_exactly_one_community(spark, any_archive):
    listeners_sql = """SELECT artist_id, count(DISTINCT user_id) AS listeners
        FROM sessions JOIN track_artists USING (track_id) GROUP BY artist_id HAVING listeners > 0"""
    result = analytics.artist_audience_communities(spark, any_archive)
    assert (
        rows(result, "artist_id", "listeners")
        == run_sql(any_archive, prepend_shared_ctes(listeners_sql))[1]
    )
    communities = result.toPandas()
    members = communities.groupby("community_id").artist_id
    assert communities.community_id.equals(members.transform("min"))
    assert communities.community_size.equals(members.transform("size"))


def test_communities_align_with_unseen_genre_labels(spark, history):
    communities = analytics.artist_audience_communities(spark, history).toPandas()
    tagged = query_to_pandas(history, "SELECT * FROM artist_genres").merge(communities)
    pairs = tagged.merge(tagged, on="genre_name").query("artist_id_x < artist_id_y")
    chance_agreement = (
        communities.community_id.value_counts(normalize=True) ** 2
    ).sum()
    assert chance_agreement < 0.2
    assert (pairs.community_id_x == pairs.community_id_y).mean() > 0.7


def test_approx_reach_is_within_tolerance_and_play_counts_are_exact(spark, any_archive):
    exact_sql = """SELECT track_id, date_trunc('month', listen_date)::DATE AS month,
            count(*), count(DISTINCT user_id)
        FROM timed_plays WHERE track_id IS NOT NULL GROUP BY track_id, ROLLUP (month)"""
    _, expected = run_sql(any_archive, prepend_shared_ctes(exact_sql))
    actual = rows(analytics.approx_reach_rollup(spark, any_archive))
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in expected]


def test_duration_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_archive
):
    plays = rows(
        ArchiveView.open(spark, any_archive).sessions("device", "listen_duration")
    )
    quantiles = rows(analytics.approx_duration_quantiles(spark, any_archive))
    assert len(quantiles) == 5 * len(
        {device for device, duration in plays if duration is not None}
    )
    for device, percentile, count, estimate in quantiles:
        durations = np.array(
            [
                duration
                for play_device, duration in plays
                if play_device == device and duration is not None
            ]
        )
        assert count == len(durations) and estimate in durations
        assert (durations < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (durations <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1
