"""Incremental session aggregates. Each micro-batch rewrites only the partitions it affects.

Per-track and per-user summaries are partitioned by day, and the smaller ones by month.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sittings import (
    INACTIVITY_GAP_MINUTES,
    merge_spans,
    assign_sitting_numbers,
    build_play_spans,
)
from playmart.functions.dates import (
    day_key_sql,
    truncate_to_day,
    month_key_sql,
    add_seconds,
)
from playmart.functions.measures import rounded_mean
from playmart.operators.joins import join_and_aggregate, split_by_candidate_keys
from playmart.operators.merge import prune_by_incoming_keys
from playmart.operators.ranking import filter_not_null
from playmart.reports.business import aggregate_genre_time
from playmart.schemas.spec import Field, TableSpec
from playmart.sources.scratch import materialized
from playmart.sources.tables import Table
from playmart.warehouse.engagement import GRAIN, filter_complete_sessions


class SessionBatch(NamedTuple):
    """Input to a summary update: new sessions, already processed sessions and the write tag."""

    new: DataFrame
    earlier: DataFrame
    tag: str


class Summary(NamedTuple):
    """A summary table's spec and the function that applies a batch in a single tagged write."""

    spec: TableSpec
    update: Callable[[Table, SessionBatch], None]


DAILY_LISTENS = TableSpec(
    "live_daily_listens",
    (
        Field("track_id", "string"),
        Field("listen_date", "date"),
        Field("listen_count", "bigint"),
    ),
    key=("track_id", "listen_date"),
    partition_by=day_key_sql("listen_date"),
)

DEVICE_USAGE = TableSpec(
    "live_device_usage",
    (
        Field("period_start", "timestamp_ntz"),
        Field("device", "string"),
        Field("usage_count", "bigint"),
        Field("total_duration", "bigint"),
    ),
    key=("period_start", "device"),
    partition_by=month_key_sql("period_start"),
)

GENRE_TIME = TableSpec(
    "live_genre_time",
    (
        Field("listen_date", "date"),
        Field("genre_name", "string"),
        Field("total_duration", "bigint"),
    ),
    key=("listen_date", "genre_name"),
    partition_by=month_key_sql("listen_date"),
)

# timed_listens counts sessions with a non-null duration, so the mean can be updated exactly.
TRACK_ENGAGEMENT = TableSpec(
    "live_track_engagement",
    (
        Field("track_id", "string"),
        Field("date_key", "int"),
        Field("location_id", "bigint"),
        Field("device", "string"),
        Field("total_listens", "int"),
        Field("avg_listen_duration", "int"),
        Field("total_listen_duration", "bigint"),
        Field("unique_users", "int"),
        Field("timed_listens", "bigint"),
    ),
    key=GRAIN,
    partition_by="date_key",
)

SITTINGS = TableSpec(
    "live_sittings",
    (
        Field("user_id", "string"),
        Field("first_start", "timestamp_ntz"),
        Field("last_start", "timestamp_ntz"),
        Field("listens", "bigint"),
        Field("total_duration", "bigint"),
    ),
    key=("user_id", "first_start"),
    partition_by=day_key_sql("last_start"),
)

ALL = (DAILY_LISTENS, DEVICE_USAGE, GENRE_TIME, TRACK_ENGAGEMENT, SITTINGS)


def build_daily_listens_summary() -> Summary:
    """Build the summary of plays per track and day. Late sessions count toward their event date."""

    def update(table: Table, batch: SessionBatch) -> None:
        plays_df = _with_listen_date(batch.new).selectExpr(
            "track_id", "listen_date", "1L AS listen_count"
        )
        _merge_increments(table, plays_df, batch.tag)

    return Summary(DAILY_LISTENS, update)


def build_device_usage_summary(
    window_minutes: int = 60, slide_minutes: int = 15
) -> Summary:
    """Build the summary of session count and listening time per device over sliding windows."""

    def update(table: Table, batch: SessionBatch) -> None:
        window = F.window(
            "start_session_time",
            f"{window_minutes} minutes",
            f"{slide_minutes} minutes",
        )
        plays_df = batch.new.withColumn("period", window).selectExpr(
            "period.start AS period_start",
            "device",
            "1L AS usage_count",
            "listen_duration AS total_duration",
        )
        _merge_increments(table, plays_df, batch.tag)

    return Summary(DEVICE_USAGE, update)


def build_genre_time_summary(catalog: Mapping[str, DataFrame]) -> Summary:
    """Build the summary of listening time per day and genre.

    Genres are resolved through the catalog's track-artist and artist-genre tables.
    """

    def update(table: Table, batch: SessionBatch) -> None:
        totals_df = aggregate_genre_time(
            _with_listen_date(batch.new), catalog, "listen_date"
        )
        _merge_increments(table, totals_df, batch.tag)

    return Summary(GENRE_TIME, update)


def build_track_engagement_summary(catalog: Mapping[str, DataFrame]) -> Summary:
    """Build the summary of engagement metrics for catalog tracks that have an album.

    A user increments a group's distinct user count only if they have no earlier session in it.
    """

    def compute_increments(plays_df: DataFrame) -> DataFrame:
        per_user_df = plays_df.groupBy(*GRAIN, "user_id").agg(
            F.count("is_new").alias("total_listens"),
            F.count("listen_duration").alias("timed_listens"),
            F.sum("listen_duration").alias("total_listen_duration"),
            F.expr(
                "int(user_id IS NOT NULL AND count(is_new) = count(*)) AS unique_users"
            ),
        )
        return _sum_by_key(
            per_user_df.filter("total_listens > 0").drop("user_id"), GRAIN
        )

    def update(table: Table, batch: SessionBatch) -> None:
        album_tracks_df = catalog["track_albums"].select("track_id").distinct()
        new_df = filter_complete_sessions(batch.new)
        processed_df = prune_by_incoming_keys(
            filter_complete_sessions(batch.earlier), new_df, ["date_key", "user_id"]
        )
        plays_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            processed_df.drop("listen_duration"), allowMissingColumns=True
        )
        increments_df = join_and_aggregate(
            plays_df, album_tracks_df, "track_id", compute_increments, like=new_df
        )
        avg_duration = rounded_mean(
            F.col("total_listen_duration"), F.col("timed_listens")
        )
        _upsert_totals(
            table, increments_df, batch.tag, avg_listen_duration=avg_duration
        )

    return Summary(TRACK_ENGAGEMENT, update)


def build_sittings_summary() -> Summary:
    """Build the summary that sessionizes each user's plays into sittings.

    A late play may extend a stored sitting or merge two. Only the sittings of users in the batch
    are considered, and only the day partitions that change are rewritten.
    """

    def update(table: Table, batch: SessionBatch) -> None:
        with materialized(
            merge_spans(build_play_spans(batch.new), ["slot"]).drop("slot")
        ) as new_spans_df:
            # A play can affect any sitting that ends no earlier than one inactivity gap before it.
            lookback_start = add_seconds(
                F.min("first_start"), -60 * INACTIVITY_GAP_MINUTES
            ).alias("last_start")
            (first_day,) = table.partitions_of(new_spans_df.agg(lookback_start))
            recent_df = table.read(
                {day for day in table.partitions() if day >= first_day}
            )
            candidates_df = prune_by_incoming_keys(
                recent_df, new_spans_df.select("user_id"), ["user_id"]
            )
            spans_df = candidates_df.withColumn(
                "stored_day", F.expr(SITTINGS.partition_by)
            ).unionByName(new_spans_df, allowMissingColumns=True)
            merged_df = merge_spans(
                assign_sitting_numbers(spans_df),
                ["sitting_no"],
                F.collect_set("stored_day").alias("stored_days"),
                F.max(F.isnull("stored_day")).alias("grown"),
            )
            with materialized(merged_df.filter("grown")) as changed_df:
                _replace_sittings(table, changed_df, batch.tag)

    return Summary(SITTINGS, update)


def _with_listen_date(sessions_df: DataFrame) -> DataFrame:
    started_df = filter_not_null(sessions_df, "start_session_time")
    return started_df.withColumn("listen_date", truncate_to_day("start_session_time"))


def _replace_sittings(table: Table, changed_df: DataFrame, tag: str) -> None:
    """Write new and extended sittings, replacing the stored sittings merged into them."""
    stored_days_df = changed_df.select(F.explode("stored_days")).distinct()
    affected_days = table.partitions_of(changed_df) | {
        row[0] for row in stored_days_df.collect()
    }
    is_superseded = F.expr("""
        old.user_id = new.user_id AND old.day = new.day
        AND old.last_start BETWEEN new.first_start AND new.last_start
    """)
    stored_df = table.read(affected_days).withColumn(
        "day", F.expr(SITTINGS.partition_by)
    )
    changed_by_day_df = changed_df.withColumn("day", F.explode("stored_days"))
    unchanged_df = (
        stored_df.alias("old")
        .join(changed_by_day_df.alias("new"), is_superseded, "left_anti")
        .drop("day")
    )
    table.replace_partitions(
        unchanged_df.unionByName(changed_df.select(*SITTINGS.columns)),
        affected_days,
        tag,
    )


def _sum_by_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*sum_exprs)


def _merge_increments(table: Table, increments_df: DataFrame, tag: str) -> None:
    """Sum the increments by key and add them to the stored totals."""
    _upsert_totals(table, _sum_by_key(increments_df, table.spec.key), tag)


def _upsert_totals(
    table: Table, sums_df: DataFrame, tag: str, **derived_columns: Column
) -> None:
    """Add ``sums_df`` (one row per key) to the stored totals and recompute any derived columns.

    Unaffected stored totals are copied as is, and rows in new partitions skip re-aggregation.
    """
    key = table.spec.key
    with materialized(sums_df) as increments_df:
        partitions = table.partitions_of(increments_df)
        is_late = F.expr(table.spec.partition_by).isin(partitions & table.partitions())
        late_df = increments_df.filter(is_late)
        new_partitions_df = increments_df.filter(~is_late)
        candidates_df, unchanged_df = split_by_candidate_keys(
            table.read(partitions), late_df.select(*key)
        )
        totals_df = _sum_by_key(
            candidates_df.drop(*derived_columns).unionByName(late_df), key
        ).unionByName(new_partitions_df)
        table.replace_partitions(
            totals_df.withColumns(derived_columns), partitions, tag, unchanged_df
        )
