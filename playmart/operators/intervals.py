"""Sweep-line overlap detection for half-open ``[start, end)`` intervals, without a self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day, time_bucket
from playmart.operators.skew import apply_with_skew_handling


def compute_daily_peaks(intervals: DataFrame) -> DataFrame:
    """Compute the ``peak`` concurrency and its first time for each ``day`` with an open interval.

    Concurrency is a running sum of +1 at each start and -1 at each end. It is computed within each
    minute, then across the minutes of each day, so the global window sees only one row per day.
    """
    events = intervals.selectExpr("stack(2, start, 1, end, -1) AS (at, net)")
    net_changes = events.groupBy("at").agg(F.sum("net").alias("net"))
    periods = net_changes.select(
        truncate_to_day("at").alias("day"),
        time_bucket("at", 1).alias("minute"),
        F.col("at").alias("first_at"),
        "net",
        F.col("net").alias("peak"),
        F.col("at").alias("peak_at"),
    )
    daily = _roll_up_periods(_roll_up_periods(periods, "day", "minute"), "day")

    day_window = Window.orderBy("day")
    with_carryover = daily.withColumns(
        {
            "carried": _open_count_before(day_window),
            "next_day": F.lead("day").over(day_window),
        }
    )
    # Forward-fill this day's closing count over the days before the next event.
    fill_end_date = F.expr("if(carried + net > 0, date_sub(next_day, 1), day)")
    filled = with_carryover.withColumn(
        "date", F.explode(F.sequence("day", fill_end_date))
    )
    peaks_at_midnight = (
        "date > day OR (peak <= 0 AND first_at > CAST(day AS timestamp_ntz))"
    )
    return filled.selectExpr(
        "date AS day",
        f"carried + CASE WHEN date > day THEN net WHEN {peaks_at_midnight} THEN 0 ELSE peak END AS peak",
        f"if({peaks_at_midnight}, CAST(date AS timestamp_ntz), peak_at) AS peak_at",
    ).filter("peak > 0")


def _roll_up_periods(periods: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate periods into longer ones. ``net`` and ``peak`` are relative to a period's start."""
    opening_count = _open_count_before(
        Window.partitionBy(*group_cols).orderBy("first_at")
    )
    return (
        periods.withColumn("depth", -(opening_count + F.col("peak")))
        .groupBy(*group_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.sum("net").alias("net"),
            (-F.min("depth")).alias("peak"),
            F.min(F.struct("depth", "peak_at"))["peak_at"].alias("peak_at"),
        )
    )


def _open_count_before(window: WindowSpec) -> Column:
    return F.sum("net").over(window) - F.col("net")


def find_cross_lane_overlaps(intervals: DataFrame) -> DataFrame:
    """Find intervals that start while an interval with the same ``key`` is open in another ``lane``.

    Returns ``key``, ``start`` and ``count``, the number of intervals the row represents. These are
    the start times at which at least two lanes are open, which a single sweep detects by comparing
    each interval with the preceding interval that ends last.
    """
    return apply_with_skew_handling(intervals, "key", _sweep_by_key, _sweep_by_hour)


def _sweep_by_key(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start")
    with_overlap_end = intervals.withColumn(
        "shared", _overlap_end(_latest_prior_end(window))
    )
    return _filter_overlapping_starts(
        with_overlap_end.withColumn("count", F.lit(1).cast("bigint")), window
    )


def _sweep_by_hour(intervals: DataFrame) -> DataFrame:
    """Sweep each hour separately, with carryover from a sweep over one row per hour and lane."""
    hourly = (
        intervals.groupBy("key", "lane", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("count"))
        .withColumn("hour", time_bucket("start", 60))
    )
    hours_window = Window.partitionBy("key").orderBy("hour")
    prior_hours_window = hours_window.rangeBetween(Window.unboundedPreceding, -1)
    carryover = (
        hourly.groupBy("key", "hour", "lane")
        .agg(F.max("end").alias("end"))
        .withColumn("shared", _overlap_end(_latest_prior_end(hours_window)))
        .select(
            "key",
            "hour",
            F.max(F.struct("end", "lane")).over(prior_hours_window).alias("longest"),
            F.max("shared").over(prior_hours_window).alias("shared"),
        )
        .filter(time_bucket("longest.end", 60) >= F.col("hour"))
        .distinct()
    )
    in_hour_window = Window.partitionBy("key", "hour").orderBy("start")
    overlap_end = F.greatest(
        "shared", _overlap_end(F.greatest("longest", _latest_prior_end(in_hour_window)))
    )
    with_overlap_end = hourly.join(carryover, ["key", "hour"], "left").withColumn(
        "shared", overlap_end
    )
    return _filter_overlapping_starts(with_overlap_end, in_hour_window)


def _latest_prior_end(window: WindowSpec) -> Column:
    return F.max(F.struct("end", "lane")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _overlap_end(prior: Column) -> Column:
    """Return the end of this interval's overlap with ``prior``, or null unless their lanes differ."""
    return F.when(prior["lane"] != F.col("lane"), F.least("end", prior["end"]))


def _filter_overlapping_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
    with_running_max = df.withColumn("until", F.max("shared").over(window))
    return with_running_max.filter("until > start").select("key", "start", "count")
