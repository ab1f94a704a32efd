"""Data quality checks and profiling queries over all feeds in an archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.merge import union_all
from playmart.quality import checks, profiles
from playmart.schemas import feeds
from playmart.schemas.spec import TableSpec
from playmart.sources.archive import TABLE_NAMES, Archive
from playmart.views import ArchiveView


def _run_check_per_feed(
    archive: Archive, check: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_all(
        check(archive.feed(feed), feed).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for feed, table_name in TABLE_NAMES.items()
    )


def check_primary_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return null and duplicate primary keys within each load of each feed."""
    return _run_check_per_feed(Archive(spark, archive_dir), checks.broken_keys)


def check_columns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows of each feed that lack a required value or exceed a length limit."""
    return _run_check_per_feed(Archive(spark, archive_dir), checks.broken_column_rules)


def check_foreign_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return references to users, tracks and locations that had not been loaded at the time."""
    archive = Archive(spark, archive_dir)
    violation_dfs = []
    for feed, table_name in TABLE_NAMES.items():
        for field in feed.fields:
            if field.references is not None:
                parent = feeds.BY_NAME[field.references]
                early_references = checks.find_early_references(
                    archive.feed(feed), field.name, archive.feed(parent), *parent.key
                )
                source_columns = (
                    F.lit(table_name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                )
                violation_dfs.append(early_references.select(*source_columns, "*"))
    return union_all(violation_dfs)


def late_arrivals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count each month's sessions per load, with the cumulative fraction loaded so far."""
    view = ArchiveView.open(spark, archive_dir)
    return profiles.profile_late_arrivals(
        view.sessions("start_session_time", "loaded_at")
    )


def release_date_quality(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the catalog's release date formats, which explain null track ages."""
    return profiles.profile_release_date_formats(
        Archive(spark, archive_dir).feed(feeds.CATALOG)
    )


def user_attribute_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the attribute changes that created new user versions in each load."""
    return profiles.count_attribute_changes(
        ArchiveView.open(spark, archive_dir)["dim_user"]
    )


def spelling_variants(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find devices, genres and countries whose inconsistent spellings split report totals."""
    view = ArchiveView.open(spark, archive_dir)
    name_dfs = (
        view.sessions("device").selectExpr("'device' AS kind", "device AS name"),
        view["artist_genres"].selectExpr("'genre' AS kind", "genre_id AS name"),
        view["locations"].selectExpr("'country' AS kind", "country AS name"),
    )
    return profiles.find_near_duplicate_names(union_all(name_dfs))
