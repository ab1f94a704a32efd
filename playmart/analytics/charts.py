"""Track charts and listening aggregates by location and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_month, truncate_to_week
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import filter_not_null, top_n_per_group
from playmart.sources.scratch import materialize
from playmart.warehouse.engagement import AGE_COLUMN, filter_complete_sessions

SKIP_THRESHOLD_SECONDS = 30


def build_weekly_chart(
    sessions: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N tracks by plays per country and week, with their previous week's position.

    The previous position may be far outside the top N. It is computed by counting the tracks that
    ranked higher, which avoids ranking all of a country's tracks.
    """
    plays = filter_not_null(sessions, "start_session_time", "track_id").select(
        "session_id",
        "location_id",
        truncate_to_week("start_session_time").alias("week_start"),
        "track_id",
    )
    chart_keys = ["country", "week_start"]
    counts = materialize(
        skew_aware_join(plays, filter_not_null(locations, "country"), "location_id")
        .groupBy(*chart_keys, "track_id")
        .agg(F.count("*").alias("listens"))
    )
    chart = materialize(
        top_n_per_group(counts, chart_keys, [F.desc("listens"), "track_id"], top_n)
    )

    previous_counts = counts.withColumn("week_start", F.date_add("week_start", 7))
    charted_tracks = previous_counts.join(chart, [*chart_keys, "track_id"], "left_semi")
    competing_tracks = previous_counts.selectExpr(
        *chart_keys, "track_id AS rival", "listens AS rival_listens"
    )
    previous_positions = (
        skew_aware_join(competing_tracks, charted_tracks, chart_keys)
        .filter(
            "rival_listens > listens OR (rival_listens = listens AND rival <= track_id)"
        )
        .groupBy(*chart_keys, "track_id")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return chart.join(previous_positions, [*chart_keys, "track_id"], "left").select(
        *chart_keys, "position", "track_id", "listens", "previous_position"
    )


def build_listening_cube(sessions: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a cube of plays, exact listener counts and duration by month, country and device.

    ``rolled_up`` is the grouping ID bitmask: 4 if month is rolled up, 2 for country and 1 for
    device. Sessions are pre-aggregated per user, so the cube expands far fewer rows.
    """
    dimensions = ["month", "country", "device"]
    plays = sessions.select(
        "session_id",
        truncate_to_month("start_session_time").alias("month"),
        "location_id",
        "device",
        "user_id",
        "listen_duration",
    )
    per_user = (
        skew_aware_join(plays, locations, "location_id", "left")
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("listens"), F.sum("listen_duration").alias("duration"))
    )
    totals = per_user.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("listens").alias("listens"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("duration").alias("total_duration"),
    )
    return totals.select(
        "rolled_up", *dimensions, "listens", "listeners", "total_duration"
    )


def compute_engagement_by_track_age(
    sessions: DataFrame, track_ages: DataFrame
) -> DataFrame:
    """Break down each month's engagement by track age."""
    month = F.expr("make_date(date_key div 10000, date_key div 100 % 100, 1) AS month")
    per_track = filter_complete_sessions(sessions).groupBy(month, "track_id").count()
    per_age = (
        skew_aware_join(per_track, track_ages, "track_id")
        .groupBy("month", AGE_COLUMN)
        .agg(F.count("*").alias("tracks"), F.sum("count").alias("listens"))
    )
    return per_age.withColumn(
        "share", F.col("listens") / F.sum("listens").over(Window.partitionBy("month"))
    )


def compute_track_completion(sessions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute plays, skips and mean completion rate per track.

    ``listen_duration`` is in seconds. Negative durations and tracks without a positive length are
    excluded, and each play's completion is capped at 1.
    """
    plays = sessions.filter("listen_duration >= 0").select(
        "session_id", "track_id", "listen_duration"
    )
    track_durations = tracks.filter("duration_ms > 0").select("track_id", "duration_ms")
    return (
        skew_aware_join(plays, track_durations, "track_id")
        .groupBy("track_id")
        .agg(
            F.count("*").alias("listens"),
            F.count_if(F.col("listen_duration") < SKIP_THRESHOLD_SECONDS).alias(
                "skips"
            ),
            F.expr(
                "avg(least(1000D * listen_duration / duration_ms, 1D)) AS mean_completion"
            ),
        )
    )
