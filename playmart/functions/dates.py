"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(ts_col: str) -> Column:
    return F.col(ts_col).cast("date")


def truncate_to_week(ts_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(truncate_to_day(ts_col), "week")


def truncate_to_month(ts_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(ts_col), "month")


def date_key(ts_col: str) -> Column:
    """Return the timestamp's date as a yyyymmdd integer."""
    day = truncate_to_day(ts_col)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key_sql(ts_col: str) -> str:
    """Return SQL for the timestamp's month as a yyyymm integer, or 0 if it is null."""
    return f"coalesce(year({ts_col}) * 100 + month({ts_col}), 0)"


def day_key_sql(ts_col: str) -> str:
    """Return SQL for the timestamp's date as a yyyymmdd integer, or 0 if it is null."""
    return f"({month_key_sql(ts_col)} * 100 + coalesce(day({ts_col}), 0))"


def second_key_sql(ts_col: str) -> str:
    """Return SQL for the timestamp as a yyyymmddhhmmss integer."""
    time_sql = f"hour({ts_col}) * 10000 + minute({ts_col}) * 100 + second({ts_col})"
    return f"({day_key_sql(ts_col)} * 1000000L + {time_sql})"


def time_bucket(ts_col: str, minutes: int) -> Column:
    """Return the index of the timestamp's ``minutes``-long bucket, counted from the Unix epoch."""
    epoch_days = F.unix_date(truncate_to_day(ts_col)).cast("bigint")
    return F.floor(
        (epoch_days * MINUTES_PER_DAY + F.hour(ts_col) * 60 + F.minute(ts_col))
        / minutes
    )


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return timestamp + F.make_dt_interval(secs=F.lit(seconds))


def age_in_years(birthdate_col: str, as_of_col: str) -> Column:
    """Return age in whole years, or null before birth. 29 February is 1 March in non-leap years."""
    date_key_diff = date_key(as_of_col) - date_key(birthdate_col)
    return F.when(date_key_diff >= 0, F.floor(date_key_diff / 10000).cast("int"))
