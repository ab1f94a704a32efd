"""Concurrent session analytics. ``listen_duration`` is in seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day, add_seconds
from playmart.operators.intervals import compute_daily_peaks, find_cross_lane_overlaps
from playmart.operators.ranking import filter_not_null


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it was first reached."""
    return compute_daily_peaks(_to_play_intervals(sessions)).toDF(
        "listen_date", "peak_sessions", "peak_at"
    )


def find_shared_accounts(sessions: DataFrame) -> DataFrame:
    """Find users who start a session while they have another playing on a different device."""
    intervals = filter_not_null(
        _to_play_intervals(sessions), "user_id", "device"
    ).selectExpr("user_id AS key", "device AS lane", "start", "end")
    overlaps = find_cross_lane_overlaps(intervals).withColumnRenamed("key", "user_id")
    return overlaps.groupBy("user_id").agg(
        F.sum("count").alias("clashes"),
        F.count_distinct(truncate_to_day("start")).alias("clash_days"),
        F.min("start").alias("first_clash"),
    )


def _to_play_intervals(sessions: DataFrame) -> DataFrame:
    start = F.col("start_session_time")
    valid_sessions = sessions.filter(
        "start_session_time IS NOT NULL AND listen_duration > 0"
    )
    return valid_sessions.withColumns(
        {"start": start, "end": add_seconds(start, F.col("listen_duration"))}
    )
