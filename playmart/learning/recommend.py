"""Recommend tracks using cluster-based collaborative filtering.

Listeners are clustered by the tracks they have in common. A track's score for a listener is the
fraction of their cluster that played it, smoothed by its global popularity. Tracks are therefore
ranked once per cluster, and a listener with n played tracks has their top ten unplayed ones within
the first n + 10 entries of that chart. Cost scales with plays rather than listeners times tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.clustering import co_cluster
from playmart.operators.joins import skew_aware_join
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.ranking import filter_not_null, top_n_per_group
from playmart.sources.scratch import materialize

# ID of the global chart, used as a fallback when a cluster's chart has too few entries.
_GLOBAL_CLUSTER_ID = -1
_CHART_PAGE_SIZE = 1024


def generate_recommendations(
    sessions: DataFrame, top_n: int = 10, num_clusters: int = 64, num_passes: int = 5
) -> DataFrame:
    """Return each listener's top-scoring unplayed tracks among those in ``sessions``."""
    user_tracks = materialize(
        filter_not_null(sessions, "user_id", "track_id")
        .select("user_id", "track_id")
        .distinct()
    )
    user_clusters = co_cluster(
        user_tracks, "user_id", "track_id", num_passes - 1, 1, seeds=num_clusters
    )
    charts = materialize(_build_cluster_charts(user_tracks, user_clusters))

    # Both tables have one row per cluster, so ``num_clusters`` bounds the broadcast size.
    chart_bounds = charts.groupBy("chart").agg(
        F.min("entry").alias("first"), F.count("*").alias("entries")
    )
    cluster_sizes = user_clusters.groupBy("group").agg(F.count("*").alias("members"))

    candidate_entries = _select_candidate_entries(user_clusters, chart_bounds, top_n)
    candidates = skew_aware_join(candidate_entries, charts.drop("chart"), "entry")
    unplayed = candidates.join(user_tracks, ["user_id", "track_id"], "left_anti")
    scored = (
        unplayed.groupBy("user_id", "track_id", "group")
        .agg(F.max("support").alias("support"))
        .join(F.broadcast(cluster_sizes), "group")
        .selectExpr("user_id", "track_id", "support / (members + 1) AS score")
    )
    top_tracks = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "track_id"], top_n
    )
    return top_tracks.select("user_id", "position", "track_id", "score")


def _build_cluster_charts(
    user_tracks: DataFrame, user_clusters: DataFrame
) -> DataFrame:
    """Build the per-cluster and global charts, numbered by a single ``entry`` sequence.

    ``support`` is a track's listener count in the cluster plus its share of all listeners.
    """
    reach = F.col("count") / max(user_clusters.count(), 1)
    global_reach = (
        user_tracks.groupBy("track_id").count().select("track_id", reach.alias("reach"))
    )
    cluster_counts = (
        skew_aware_join(user_tracks, user_clusters.drop("degree"), "user_id")
        .groupBy("group", "track_id")
        .count()
    )
    entries = (
        cluster_counts.join(global_reach, "track_id")
        .selectExpr("group AS chart", "track_id", "count + reach AS support")
        .unionByName(
            global_reach.selectExpr(
                f"{_GLOBAL_CLUSTER_ID} AS chart", "track_id", "reach AS support"
            )
        )
    )
    return assign_ordered_keys(
        entries, "entry", ["chart", F.desc("support"), "track_id"]
    )


def _select_candidate_entries(
    user_clusters: DataFrame, chart_bounds: DataFrame, top_n: int
) -> DataFrame:
    """Return the chart entries guaranteed to contain each listener's top recommendations."""
    depths = user_clusters.select(
        "user_id", "group", (F.col("degree") + top_n).alias("depth")
    )
    with_bounds = depths.withColumn("chart", F.col("group")).join(
        F.broadcast(chart_bounds), "chart"
    )
    charts_expr = f"explode(if(depth > entries, array(chart, {_GLOBAL_CLUSTER_ID}), array(chart))) AS chart"
    ranges = with_bounds.selectExpr(*depths.columns, charts_expr).join(
        F.broadcast(chart_bounds), "chart"
    )
    # Listeners who played most tracks have long ranges, so split them into pages to avoid skew.
    pages = (
        ranges.withColumn("last", F.expr("first + least(depth, entries) - 1"))
        .selectExpr(
            "user_id",
            "group",
            "last",
            f"explode(sequence(first, last, {_CHART_PAGE_SIZE})) AS page",
        )
        .repartition("user_id", "page")
    )
    entries_expr = (
        f"explode(sequence(page, least(page + {_CHART_PAGE_SIZE - 1}, last))) AS entry"
    )
    return pages.selectExpr("user_id", "group", entries_expr)
