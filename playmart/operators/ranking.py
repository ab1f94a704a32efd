"""Top-N selection and deduplication per group.

Spark applies the per-group limit before the shuffle, so even a heavily skewed group sends only a
few rows per input partition to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Columns given by name sort ascending with nulls last.
    """
    sort_columns = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*sort_columns))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order, dropping rows with a null key."""
    return top_n_per_group(filter_not_null(df, *key), key, order_by, 1).drop("position")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
