"""Report queries computed directly from a feed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import business, reconciliation
from playmart.views import ArchiveView


def daily_listens_normalized(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count listens per track and day across all sessions."""
    return business.DAILY_SESSIONS.answer(ArchiveView.open(spark, archive_dir))


def daily_listens_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return daily listens per track from the engagement fact, one row per location and device."""
    return business.DAILY_ENGAGEMENT.answer(ArchiveView.open(spark, archive_dir))


def device_usage_normalized(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count all sessions per device, most used first."""
    return business.SESSIONS_PER_DEVICE.answer(ArchiveView.open(spark, archive_dir))


def device_usage_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count listen facts per device, most used first."""
    return business.LISTENS_PER_DEVICE.answer(ArchiveView.open(spark, archive_dir))


def genre_time_normalized(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sum listening time per genre, attributed through each track's artists."""
    return business.GENRE_TIME_BY_TRACK_ARTISTS.answer(
        ArchiveView.open(spark, archive_dir)
    )


def genre_time_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sum listening time per genre, attributed through each track's album artist."""
    return business.GENRE_TIME_BY_ALBUM_ARTIST.answer(
        ArchiveView.open(spark, archive_dir)
    )


def engaged_track_count(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the tracks that have any engagement."""
    return business.count_engaged_tracks(ArchiveView.open(spark, archive_dir))


def reconcile_daily_listens(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the tracks and days whose listen counts differ between the two models."""
    return reconciliation.compare_daily_listens(ArchiveView.open(spark, archive_dir))


def reconcile_device_usage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Break down the difference between sessions and listen facts by device and reason."""
    return reconciliation.compare_device_usage(ArchiveView.open(spark, archive_dir))


def reconcile_genre_time(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return both models' listening time per genre and the difference between them."""
    return reconciliation.compare_genre_time(ArchiveView.open(spark, archive_dir))


def genre_report_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return how much listening the warehouse genre report covers and why the rest is excluded."""
    return reconciliation.compute_genre_report_coverage(
        ArchiveView.open(spark, archive_dir)
    )
