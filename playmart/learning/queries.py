"""Entry points that train models on a feed archive up to a cutoff and score the data after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics.affinity import get_artist_listeners
from playmart.analytics.genres import build_track_genres
from playmart.functions.dates import truncate_to_day
from playmart.learning.forecast import forecast_listens
from playmart.learning.lapses import score_churn_risk
from playmart.learning.recommend import generate_recommendations
from playmart.learning.segments import cluster_listeners_by_genre
from playmart.learning.skips import score_skips
from playmart.learning.tagging import suggest_genres
from playmart.views import ArchiveView

TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_CUTOFF = date(2024, 3, 18)


def recommend_tracks(
    spark: SparkSession, archive_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed tracks for each user who listened before the cutoff."""
    sessions = ArchiveView.open(spark, archive_dir).sifted_sessions(
        "user_id", "start_session_time", "track_id"
    )
    return generate_recommendations(
        sessions.filter(truncate_to_day("start_session_time") < F.lit(cutoff))
    )


def segment_listeners(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Assign each listener to one of eight segments based on their genre distribution."""
    view = ArchiveView.open(spark, archive_dir)
    return cluster_listeners_by_genre(
        view.sessions("session_id", "user_id", "track_id"), build_track_genres(view)
    )


def predict_skips(
    spark: SparkSession, archive_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the skip probability and actual outcome of each play on or after the cutoff."""
    return score_skips(ArchiveView.open(spark, archive_dir).sessions(), cutoff)


def predict_lapsed_listeners(
    spark: SparkSession, archive_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each existing listener's churn risk and actual outcome for the month from the cutoff."""
    view = ArchiveView.open(spark, archive_dir)
    return score_churn_risk(view.sessions("user_id", "start_session_time"), cutoff)


def forecast_daily_listens(
    spark: SparkSession, archive_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual plays per location for the two weeks starting at the cutoff."""
    view = ArchiveView.open(spark, archive_dir)
    return forecast_listens(view.sessions("start_session_time", "location_id"), cutoff)


def suggest_artist_genres(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Suggest up to three genres for each untagged artist that has plays."""
    view = ArchiveView.open(spark, archive_dir)
    listeners = get_artist_listeners(
        view.sessions("session_id", "user_id", "track_id"), view["track_artists"]
    )
    return suggest_genres(listeners, view["artist_genres"])
