"""Arithmetic and comparison helpers for cases where the naive Spark expression is subtly wrong."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero, using exact integer arithmetic.

    The result is null when ``count`` is zero. Casting an average would truncate instead of round.
    """
    magnitude = F.call_function("div", 2 * F.abs(total) + count, 2 * count)
    return F.when(count > 0, F.when(total < 0, -magnitude).otherwise(magnitude)).cast(
        "int"
    )


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, including inside structs. The result is never null."""
    return ~left.eqNullSafe(right)


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by the columns from left to right, nulls last."""
    return F.struct(
        *(
            field
            for name in columns
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )


def jaccard_similarity(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    """Return the size of two sets' intersection divided by the size of their union."""
    return intersection_size / (left_size + right_size - intersection_size)
