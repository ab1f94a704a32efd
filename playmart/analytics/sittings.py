"""Sessionization of plays into sittings (uninterrupted runs of plays), and track transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import add_seconds, time_bucket
from playmart.operators.joins import skew_aware_join
from playmart.operators.pagerank import page_rank
from playmart.operators.ranking import filter_not_null, top_n_per_group
from playmart.operators.sequences import sessionize, with_previous_event
from playmart.operators.skew import apply_with_skew_handling

# Plays that start at most this far apart belong to the same sitting.
INACTIVITY_GAP_MINUTES = 30
PAGERANK_ITERATIONS = 20


def build_play_spans(sessions: DataFrame) -> DataFrame:
    """Convert each play with a user and start time into a span with a time bucket (``slot``).

    A bucket is no longer than the inactivity gap, so a user's plays in it belong to one sitting.
    """
    return filter_not_null(sessions, "user_id", "start_session_time").select(
        "user_id",
        "track_id",
        time_bucket("start_session_time", INACTIVITY_GAP_MINUTES).alias("slot"),
        F.col("start_session_time").alias("first_start"),
        F.col("start_session_time").alias("last_start"),
        F.lit(1).alias("listens"),
        F.col("listen_duration").alias("total_duration"),
    )


def assign_sitting_numbers(spans: DataFrame) -> DataFrame:
    """Sessionize spans per user, adding a ``sitting_no`` column."""
    return sessionize(spans, "user_id", "sitting_no", INACTIVITY_GAP_MINUTES * 60)


def merge_spans(
    spans: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge spans by user and ``group_cols``, including any extra aggregates."""
    return spans.groupBy("user_id", *group_cols).agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("listens").alias("listens"),
        *extra_aggs,
        F.sum("total_duration").alias("total_duration"),
    )


def sessionize_plays(sessions: DataFrame) -> DataFrame:
    """Return one row per sitting with first and last start, plays, distinct tracks and duration."""

    def aggregate_sittings(sessionized: DataFrame) -> DataFrame:
        return merge_spans(
            sessionized, ["sitting_no"], F.count_distinct("track_id").alias("tracks")
        )

    def sessionize_by_play(spans: DataFrame) -> DataFrame:
        return aggregate_sittings(assign_sitting_numbers(spans))

    def sessionize_by_bucket(spans: DataFrame) -> DataFrame:
        buckets = assign_sitting_numbers(merge_spans(spans, ["slot"])).select(
            "user_id", "slot", "sitting_no"
        )
        return aggregate_sittings(
            skew_aware_join(
                merge_spans(spans, ["slot", "track_id"]), buckets, ["user_id", "slot"]
            )
        )

    return apply_with_skew_handling(
        build_play_spans(sessions), "user_id", sessionize_by_play, sessionize_by_bucket
    )


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions between different tracks a user played in a row within one sitting."""
    plays = filter_not_null(
        sessions, "user_id", "start_session_time", "track_id"
    ).selectExpr(
        "user_id",
        "start_session_time AS start",
        "bigint(session_id) AS session_id",
        "track_id",
    )
    return (
        with_previous_event(plays, "user_id", ["start", "session_id"])
        .filter("previous.track_id != track_id")
        .filter(
            F.col("start")
            <= add_seconds(F.col("previous.start"), INACTIVITY_GAP_MINUTES * 60)
        )
        .selectExpr("previous.track_id", "track_id AS next_track_id")
        .groupBy("track_id", "next_track_id")
        .agg(F.count("*").alias("transitions"))
    )


def get_top_successors(transitions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each track's top N successors, with their share of its outgoing transitions."""
    top_successors = top_n_per_group(
        transitions, ["track_id"], [F.desc("transitions"), "next_track_id"], top_n
    )
    outgoing_totals = transitions.groupBy("track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return top_successors.join(outgoing_totals, "track_id").selectExpr(
        "track_id",
        "position",
        "next_track_id",
        "transitions",
        "transitions / leaving AS share",
    )


def compute_track_pagerank(
    transitions: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each track's PageRank in the transition graph. The scores sum to 1."""
    edges = transitions.selectExpr(
        "track_id AS source", "next_track_id AS target", "transitions AS weight"
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "track_id")
