"""Reconciliation of report results between the normalized and warehouse models.

Each function takes a mapping of table name to DataFrame that covers both models.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day
from playmart.operators.joins import flag_known_keys, skew_aware_join
from playmart.reports.business import (
    Tables,
    genre_time_by_album_artist,
    genre_time_by_track_artists,
)
from playmart.sources.scratch import materialize

_OUTCOME_CONDITIONS = {
    "no_time": "start_session_time IS NULL",
    "no_device": "device IS NULL",
    "no_user": "NOT has_user",
    "no_location": "NOT has_location",
    "facts": "true",
}


def compare_daily_listens(tables: Tables) -> DataFrame:
    """Return the tracks and days where the engagement fact omits sessions, with both counts."""
    sessions = tables["listening_sessions"].select(
        "session_id", "track_id", "start_session_time", "location_id", "device"
    )
    tracks_with_album = tables["track_albums"].select("track_id").distinct()
    has_dimensions = (
        F.isnotnull("start_session_time")
        & F.isnotnull("location_id")
        & F.isnotnull("device")
    )
    return (
        flag_known_keys(sessions, "track_id", tracks_with_album, "has_album")
        .groupBy("track_id", truncate_to_day("start_session_time").alias("listen_date"))
        .agg(
            F.count("*").alias("normalized_listens"),
            F.count_if(has_dimensions & F.col("has_album")).alias("warehouse_listens"),
        )
        .withColumn("missing", F.col("normalized_listens") - F.col("warehouse_listens"))
        .filter("missing != 0")
    )


def compare_device_usage(tables: Tables) -> DataFrame:
    """Count each device's sessions by outcome: listen fact or first matching exclusion reason."""
    outcome_counts = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in _OUTCOME_CONDITIONS
    )
    return (
        _classify_sessions(tables)
        .groupBy("device")
        .agg(F.count("*").alias("sessions"), *outcome_counts)
    )


def compare_genre_time(tables: Tables) -> DataFrame:
    """Compare listening time per genre under track artist and album artist attribution."""
    per_track = materialize(
        _classify_sessions(tables, "track_id", "listen_duration")
        .groupBy("track_id", F.expr("fate = 'facts' AS is_fact"))
        .agg(F.sum("listen_duration").alias("listen_duration"))
    )
    preaggregated = {
        "listening_sessions": per_track,
        "fact_listens": per_track.filter("is_fact"),
    }
    normalized = genre_time_by_track_artists(
        ChainMap(preaggregated, tables)
    ).selectExpr(
        "genre_name", "coalesce(total_duration, 0) AS normalized", "0 AS warehouse"
    )
    warehouse = genre_time_by_album_artist(ChainMap(preaggregated, tables)).selectExpr(
        "genre_name", "0 AS normalized", "coalesce(total_duration, 0) AS warehouse"
    )
    duration_sums = (
        F.sum(model).alias(f"{model}_duration") for model in ("normalized", "warehouse")
    )
    totals = normalized.unionByName(warehouse).groupBy("genre_name").agg(*duration_sums)
    return totals.withColumn(
        "difference", F.expr("warehouse_duration - normalized_duration")
    )


def compute_genre_report_coverage(tables: Tables) -> DataFrame:
    """Aggregate listens and duration by the first unmatched join from fact to genre, if any."""
    per_track = (
        tables["fact_listens"]
        .groupBy("track_id")
        .agg(
            F.count("*").alias("listens"),
            F.sum("listen_duration").alias("total_duration"),
        )
    )
    tracks = per_track.join(
        tables["tracks"].selectExpr("track_id", "true AS known"), "track_id", "left"
    )
    tracks = tracks.join(
        tables["dim_track"].select("track_id", "album_id"), "track_id", "left"
    )
    tracks = skew_aware_join(
        tracks, tables["dim_album"].select("album_id", "artist_id"), "album_id", "left"
    )
    artists_with_genre = tables["bridge_artist_genre"].select("artist_id").distinct()
    outcome = (
        F.when(F.isnull("track_id"), "no_track")
        .when(F.isnull("known"), "unknown_track")
        .when(F.isnull("album_id"), "no_album")
        .when(F.isnull("artist_id"), "no_artist")
        .when(~F.col("tagged"), "no_genre")
        .otherwise("reported")
    )
    return (
        flag_known_keys(tracks, "artist_id", artists_with_genre, "tagged")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("track_id").alias("tracks"),
            F.sum("listens").alias("listens"),
            F.sum("total_duration").alias("total_duration"),
        )
    )


def _classify_sessions(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return sessions with ``extra_cols``, labeled by their first ``_OUTCOME_CONDITIONS`` match."""
    sessions = tables["listening_sessions"].select(
        "session_id",
        "device",
        "start_session_time",
        "user_id",
        "location_id",
        *extra_cols,
    )
    sessions = flag_known_keys(
        sessions, "user_id", tables["users"].select("user_id"), "has_user"
    )
    sessions = flag_known_keys(
        sessions,
        "location_id",
        tables["locations"].select("location_id"),
        "has_location",
    )
    cases = (
        F.when(F.expr(condition), outcome)
        for outcome, condition in _OUTCOME_CONDITIONS.items()
    )
    return sessions.withColumn("fate", F.coalesce(*cases))
