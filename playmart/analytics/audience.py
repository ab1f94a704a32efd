"""Audience metrics: active users, retention, artist audiences and user recaps.

Sessions are aggregated to one row per user and day, week or month before any window function, so
window partitions are bounded by the date range even for the most active users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from playmart.operators.history import join_as_of
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import filter_not_null
from playmart.operators.sequences import compute_longest_streaks
from playmart.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def count_rolling_active_users(
    sessions: DataFrame, window_days: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Return exact active user counts over the trailing windows ending on each day with activity.

    Each user-day only counts until that user's next active day. This prevents double counting and
    avoids exploding user-level rows across the following days.
    """
    user_days = (
        _filter_valid_plays(sessions)
        .select("user_id", truncate_to_day("start_session_time").alias("day"))
        .distinct()
    )
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    coverage = user_days.select(
        "day", F.least(days_until_next, F.lit(max(window_days))).alias("reach")
    )
    exploded = (
        coverage.groupBy("day", "reach")
        .count()
        .withColumn("age", F.expr("explode(sequence(0, reach - 1))"))
    )
    count_exprs = (
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"active_{days}d")
        for days in window_days
    )
    per_day = exploded.groupBy(F.date_add("day", "age").alias("listen_date")).agg(
        F.min("age").alias("age"), *count_exprs
    )
    return per_day.filter("age = 0").drop("age")


def compute_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first play."""
    user_weeks = (
        _filter_valid_plays(sessions)
        .select("user_id", truncate_to_week("start_session_time").alias("week"))
        .distinct()
    )
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("listeners"))
    )
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "listeners",
        "listeners / cohort_size AS retention",
    )


def compute_monthly_artist_audience(
    sessions: DataFrame, track_artists: DataFrame
) -> DataFrame:
    """Count plays and total, new and month-over-month retained listeners per artist and month."""
    month = truncate_to_month("start_session_time").alias("month")
    play_counts = (
        filter_not_null(sessions, "start_session_time")
        .groupBy("track_id", "user_id", month)
        .count()
    )
    monthly_activity = (
        skew_aware_join(play_counts, track_artists, "track_id")
        .groupBy("artist_id", "user_id", "month")
        .agg(F.sum("count").alias("count"))
    )
    last_active_month = F.lag("month").over(
        Window.partitionBy("artist_id", "user_id").orderBy("month")
    )
    has_user_id = F.isnotnull("user_id")
    is_retained = F.add_months("last_visit", 1) == F.col("month")
    return (
        monthly_activity.withColumn("last_visit", last_active_month)
        .groupBy("artist_id", "month")
        .agg(
            F.sum("count").alias("listens"),
            F.count_if(has_user_id).alias("listeners"),
            F.count_if(has_user_id & F.isnull("last_visit")).alias("new_listeners"),
            F.count_if(has_user_id & is_retained).alias("kept_listeners"),
        )
    )


def aggregate_by_home_and_play_location(
    sessions: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Count plays and listeners by home location (as of the play time) and play location."""
    plays = filter_not_null(sessions, "location_id").select(
        "session_id", "user_id", "start_session_time", "location_id"
    )
    home_history = user_history.selectExpr(
        "user_id",
        "location_id AS home_location_id",
        "valid_from",
        "valid_to",
        "is_current",
    )
    location_counts = (
        join_as_of(plays, home_history, "user_id", "start_session_time")
        .groupBy("home_location_id", "location_id")
        .agg(
            F.count("*").alias("listens"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    total_per_home = F.sum("listens").over(Window.partitionBy("home_location_id"))
    return location_counts.withColumn("share", F.col("listens") / total_per_home)


def build_user_recaps(sessions: DataFrame) -> DataFrame:
    """Summarize each user's totals, distinct tracks, longest daily streak, top track and device."""
    plays = _filter_valid_plays(sessions).withColumn(
        "day", truncate_to_day("start_session_time")
    )
    dimensions = ["day", "track_id", "device"]
    # Grouping sets aggregate all three dimensions in one pass; at most one is non-null per row.
    counts = materialize(
        plays.groupingSets(
            [("user_id", dim) for dim in dimensions], "user_id", *dimensions
        ).agg(F.count("*").alias("listens"), F.sum("listen_duration").alias("duration"))
    )

    def most_played(dim: str) -> Column:
        return F.min(F.when(F.isnotnull(dim), F.struct(-F.col("listens"), dim)))[dim]

    is_daily_row = F.isnotnull("day")
    totals = counts.groupBy("user_id").agg(
        F.sum(F.when(is_daily_row, F.col("listens"))).alias("listens"),
        F.count("track_id").alias("tracks"),
        F.sum(F.when(is_daily_row, F.col("duration"))).alias("total_duration"),
        most_played("track_id").alias("top_track"),
        most_played("device").alias("top_device"),
    )
    return totals.join(
        compute_longest_streaks(counts.filter(is_daily_row), "user_id", "day"),
        "user_id",
    ).select(
        "user_id",
        "listens",
        "tracks",
        "total_duration",
        "active_days",
        "longest_streak",
        "top_track",
        "top_device",
    )


def _filter_valid_plays(sessions: DataFrame) -> DataFrame:
    return filter_not_null(sessions, "user_id", "start_session_time")
