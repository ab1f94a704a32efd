"""Approximate metrics computed from small, mergeable sketches instead of raw sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day, month_key_sql, truncate_to_month
from playmart.operators.ranking import filter_not_null
from playmart.schemas.spec import Field, TableSpec

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
DURATION_PERCENTILES = (25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DAILY_REACH = TableSpec(
    "daily_reach",
    (
        Field("track_id", "string"),
        Field("listen_date", "date"),
        Field("listens", "bigint"),
        Field("listeners", "binary"),
    ),
    partition_by=month_key_sql("listen_date"),
)


def build_daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners per track and day.

    Sketches are mergeable, so rows for late-arriving sessions can simply be appended.
    """
    plays = filter_not_null(sessions, "user_id", "track_id", "start_session_time")
    # Hash the IDs because the sketch ignores empty strings.
    return plays.groupBy(
        "track_id", truncate_to_day("start_session_time").alias("listen_date")
    ).agg(
        F.count("*").alias("listens"),
        F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("listeners"),
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up plays and estimated listeners per track, by month and for all time (null month)."""
    with_month = daily_sketches.withColumn("month", truncate_to_month("listen_date"))
    return with_month.groupingSets(
        [("track_id", "month"), ("track_id",)], "track_id", "month"
    ).agg(
        F.sum("listens").alias("listens"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_listeners"),
    )


def estimate_duration_quantiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = DURATION_PERCENTILES
) -> DataFrame:
    """Estimate listening duration percentiles per device. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "listen_duration", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    per_device = (
        filter_not_null(sessions, "listen_duration")
        .groupBy("device")
        .agg(F.count("*").alias("sessions"), estimates.alias("estimates"))
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    exploded = per_device.select(
        "device", "sessions", percentile_entries.alias("percent", "approx_duration")
    )
    return exploded.select("device", "percent", "sessions", "approx_duration")


def find_heavy_hitter_tracks(
    sessions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find tracks that account for at least ``1 / share_denominator`` of all plays.

    Partial aggregation already reduces a hot key to one row per task, so exact counts cost little
    more than a sketch would.
    """
    counts = (
        filter_not_null(sessions, "track_id")
        .groupBy("track_id")
        .agg(F.count("*").alias("approx_listens"))
    )
    total = counts.agg(F.sum("approx_listens")).scalar()
    return counts.filter(F.col("approx_listens") * share_denominator >= total)
