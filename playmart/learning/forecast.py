"""Forecast daily play counts per location."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 56
_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
# Daily totals are capped at this multiple of the rolling median for the same weekday.
SPIKE_FACTOR = 2


def forecast_listens(sessions: DataFrame, cutoff: date, days: int = 14) -> DataFrame:
    """Return actual and forecast daily plays from ``cutoff`` on for each location with history.

    The forecast is the location's share of all plays times the mean total plays for that weekday.
    Both are exponentially weighted toward recent days, and days without plays count as zero.
    """
    plays = filter_not_null(sessions, "location_id", "start_session_time")
    listen_date = truncate_to_day("start_session_time").alias("listen_date")
    daily_counts = materialize(plays.groupBy("location_id", listen_date).count())
    history = (
        _dampen_spikes(daily_counts.filter(F.col("listen_date") < F.lit(cutoff)))
        .withColumn("ago", F.datediff(F.lit(cutoff), "listen_date"))
        .withColumn("weighted", F.col("count") * F.pow(F.lit(_DAILY_DECAY), "ago"))
    )
    weekday_factors = _compute_weekday_factors(history)
    horizon = F.posexplode(
        F.lit([weekday_factors[offset % 7] for offset in range(days)])
    )
    forecasts = (
        history.groupBy("location_id")
        .agg(F.sum("weighted").alias("weighted"))
        .select("*", horizon.alias("ahead", "factor"))
        .withColumn("listen_date", F.date_add(F.lit(cutoff), "ahead"))
    )
    return forecasts.join(
        daily_counts, ["location_id", "listen_date"], "left"
    ).selectExpr(
        "location_id",
        "listen_date",
        "coalesce(count, 0) AS actual_listens",
        "weighted * factor AS forecast_listens",
    )


def _dampen_spikes(daily_counts: DataFrame) -> DataFrame:
    """Scale down days whose total is far above the centered rolling median for that weekday."""
    weekday_window = Window.partitionBy(F.weekday("listen_date")).orderBy("listen_date")
    rolling_median = F.percentile_approx("total", 0.5).over(
        weekday_window.rowsBetween(-4, 4)
    )
    scale = F.least(SPIKE_FACTOR * rolling_median / F.col("total"), F.lit(1.0)).alias(
        "scale"
    )
    totals = daily_counts.groupBy("listen_date").agg(F.sum("count").alias("total"))
    with_scale = daily_counts.join(totals.select("listen_date", scale), "listen_date")
    return with_scale.withColumn("count", F.col("count") * F.col("scale"))


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return multipliers from weighted play sums to daily plays, starting at the cutoff's weekday."""
    weekday_stats = (
        history.groupBy(F.expr("pmod(-ago, 7)"))
        .agg(F.sum("weighted"), F.max("ago"))
        .collect()
    )
    weighted_plays = np.zeros(7)
    for weekday, weighted_sum, _ in weekday_stats:
        weighted_plays[weekday] = weighted_sum
    days_ago = np.arange(
        1, max((max_age for *_, max_age in weekday_stats), default=1) + 1
    )
    weights = np.bincount(-days_ago % 7, _DAILY_DECAY**days_ago, minlength=7)
    if not weights.all() or not weighted_plays.any():
        # Weekly seasonality cannot be estimated from less than a week of history.
        return [float(1 / weights.sum())] * 7
    return (weighted_plays / weights / weighted_plays.sum()).tolist()
