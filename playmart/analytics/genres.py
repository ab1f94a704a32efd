"""Listening metrics by genre. A session counts once for each distinct genre of its track."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import age_in_years
from playmart.operators.joins import skew_aware_join, join_and_aggregate
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize


class TrackGenres(NamedTuple):
    """Lookup tables from track to ``lineup`` key, and from lineup to its distinct genres.

    Single-artist tracks by the same artist share a lineup; each multi-artist track has its own.
    Plays are pre-aggregated per lineup before they fan out to genres.
    """

    lineups: DataFrame
    genres: DataFrame


def build_track_genres(catalog: Mapping[str, DataFrame]) -> TrackGenres:
    """Map tracks to their artists' genres, materializing both tables so their sizes are known."""
    track_artists = catalog["track_artists"]
    lineup_key = F.expr(
        "if(count(*) = 1, 'a' || min(artist_id), 't' || track_id) AS lineup"
    )
    lineups = materialize(track_artists.groupBy("track_id").agg(lineup_key))
    lineup_artists = (
        track_artists.join(lineups, "track_id").select("lineup", "artist_id").distinct()
    )
    with_genres = skew_aware_join(lineup_artists, catalog["artist_genres"], "artist_id")
    genres = with_genres.selectExpr("lineup", "genre_id AS genre_name").distinct()
    return TrackGenres(lineups, materialize(genres))


def allocate_time_by_genre(sessions: DataFrame, track_genres: TrackGenres) -> DataFrame:
    """Split positive listening time equally among each track's genres, so that shares sum to 1.

    Time with no matching genre is allocated to the null genre.
    """
    by_track = sessions.filter("listen_duration > 0").groupBy("track_id")
    per_lineup = (
        by_track.agg(F.sum("listen_duration").alias("duration"))
        .join(track_genres.lineups, "track_id", "left")
        .groupBy("lineup")
        .agg(F.sum("duration").alias("duration"))
    )
    per_genre = materialize(
        per_lineup.join(track_genres.genres.groupBy("lineup").count(), "lineup", "left")
        .join(track_genres.genres, "lineup", "left")
        .groupBy("genre_name")
        .agg(F.expr("sum(duration / coalesce(count, 1)) AS allocated_duration"))
    )
    total = per_genre.agg(F.sum("allocated_duration")).scalar()
    return per_genre.withColumn("share", F.col("allocated_duration") / total)


def aggregate_genres_by_demographic(
    sessions: DataFrame, users: DataFrame, track_genres: TrackGenres
) -> DataFrame:
    """Aggregate plays, listeners and duration by genre, gender and 10-year age band at play time.

    Each play carries its genres as an array, which is only exploded after the join on ``user_id``.
    """
    plays = filter_not_null(
        sessions, "start_session_time", "user_id", "track_id"
    ).select("user_id", "track_id", "start_session_time", "listen_duration")
    genre_arrays = track_genres.genres.groupBy("lineup").agg(
        F.collect_list("genre_name").alias("genres")
    )
    with_genres = skew_aware_join(
        plays,
        skew_aware_join(track_genres.lineups, genre_arrays, "lineup").drop("lineup"),
        "track_id",
    )
    age = age_in_years("birthdate", "start_session_time")

    def aggregate_per_user(enriched_plays: DataFrame) -> DataFrame:
        return (
            enriched_plays.withColumn("age_band", age - age % 10)
            .withColumn("genre_name", F.explode("genres"))
            .groupBy("user_id", "genre_name", "gender", "age_band")
            .agg(
                F.count("*").alias("listens"),
                F.sum("listen_duration").alias("duration"),
            )
        )

    demographics = users.select("user_id", "gender", "birthdate")
    return (
        join_and_aggregate(
            with_genres, demographics, "user_id", aggregate_per_user, like=plays
        )
        .groupBy("genre_name", "gender", "age_band")
        .agg(
            F.sum("listens").alias("listens"),
            F.count("*").alias("listeners"),
            F.sum("duration").alias("total_duration"),
        )
    )
