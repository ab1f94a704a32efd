"""Profiling of feed characteristics that violate no constraint but affect warehouse results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_month
from playmart.functions.measures import is_distinct_from
from playmart.functions.text import is_full_match, parse_release_date
from playmart.operators.ranking import filter_not_null
from playmart.schemas.normalized import USERS


def profile_late_arrivals(sessions: DataFrame) -> DataFrame:
    """Count new sessions per start month and load, with each month's cumulative completeness.

    This shows how long a month's reports keep changing, and how far back a refresh has to rewrite.
    """
    month = truncate_to_month("start_session_time").alias("month")
    counts = (
        filter_not_null(sessions, "start_session_time")
        .groupBy(month, "loaded_at")
        .count()
    )
    return counts.selectExpr(
        "month",
        "loaded_at",
        "count AS sessions",
        "sum(count) OVER (PARTITION BY month ORDER BY loaded_at)"
        " / sum(count) OVER (PARTITION BY month) AS completeness",
    )


def profile_release_date_formats(catalog: DataFrame) -> DataFrame:
    """Count catalog rows and albums per release date format. Only year and day formats parse."""
    raw_date = F.col("release_date_y")
    is_parseable = parse_release_date(raw_date).isNotNull()
    date_format = (
        F.when(is_parseable, F.when(F.length(raw_date) == 4, "year").otherwise("day"))
        .when(raw_date.isNull(), "missing")
        .when(is_full_match(raw_date, "[0-9]{4}-[0-9]{2}"), "month")
        .when(is_full_match(raw_date, "[0-9]{4}(-[0-9]{2}-[0-9]{2})?"), "impossible")
        .otherwise("unreadable")
    )
    album_tracks = filter_not_null(catalog, "track_id", "album_id")
    return album_tracks.groupBy(
        date_format.alias("form"), is_parseable.alias("usable")
    ).agg(F.count("*").alias("row_count"), F.count_distinct("album_id").alias("albums"))


def count_attribute_changes(user_history: DataFrame) -> DataFrame:
    """Count the new user versions that changed, populated or nulled each attribute, per load."""
    version_window = Window.partitionBy("user_id").orderBy("valid_from")
    with_previous = user_history.withColumn(
        "before", F.lag(F.struct(*USERS.attributes)).over(version_window)
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            is_distinct_from(F.col(name), F.col(f"before.{name}")).alias("changed"),
            F.isnull(f"before.{name}").alias("was_null"),
            F.isnull(name).alias("is_null"),
        )
        for name in USERS.attributes
    )
    return (
        filter_not_null(with_previous, "before")
        .select(F.col("valid_from").alias("loaded_at"), F.inline(F.array(*comparisons)))
        .filter("changed")
        .groupBy("loaded_at", "attribute")
        .agg(
            F.count("*").alias("changes"),
            F.count_if("was_null").alias("filled"),
            F.count_if("is_null").alias("cleared"),
        )
    )


def find_near_duplicate_names(names: DataFrame) -> DataFrame:
    """Find ``name`` values within each ``kind`` that differ only in case or surrounding whitespace.

    The warehouse treats such names as distinct, which splits their totals. Each is returned with
    its occurrence count and the most frequent spelling in its group.
    """
    normalized_name = F.lower(
        F.btrim("name", F.lit(" \t\n\r\N{NO-BREAK SPACE}"))
    ).alias("folded")
    spellings = (
        filter_not_null(names, "name")
        .groupBy("kind", "name")
        .count()
        .select("*", normalized_name)
    )
    groups = spellings.groupBy("kind", "folded").agg(
        F.count("*").alias("spellings"),
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("usual_name"),
    )
    variants = spellings.join(groups.filter("spellings > 1"), ["kind", "folded"])
    return variants.selectExpr("kind", "name", "count AS uses", "usual_name")
