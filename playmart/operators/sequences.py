"""Operations on time-ordered events per key, including keys too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import add_seconds
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.skew import apply_with_skew_handling

ROWS_PER_BLOCK = 8192


def with_previous_event(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the preceding event as the struct ``previous``, dropping the first event of each key.

    The events of hot keys are split into equal-sized blocks regardless of their value distribution,
    and the last event of each block is duplicated into the next.
    """

    def add_previous(df: DataFrame, *extra_partition_columns: str) -> DataFrame:
        window = Window.partitionBy(key, *extra_partition_columns).orderBy(*order_by)
        previous = F.lag(F.struct(*events.columns)).over(window).alias("previous")
        return df.select(*events.columns, previous).filter("previous IS NOT NULL")

    def add_previous_in_blocks(df: DataFrame) -> DataFrame:
        block_ids = F.expr(
            f"explode(sequence(_row div {block_rows}, (_row + 1) div {block_rows}))"
        )
        numbered_df = assign_ordered_keys(df, "_row", [key, *order_by])
        return add_previous(numbered_df.withColumn("_block", block_ids), "_block")

    return apply_with_skew_handling(events, key, add_previous, add_previous_in_blocks)


def sessionize(
    spans: DataFrame, key: str, output_col: str, gap_seconds: int
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one when a gap exceeds ``gap_seconds``.

    A span runs from ``first_start`` to ``last_start`` and may be nested in another. Pre-aggregate
    the events of hot keys to one span per time bucket, so that the time range bounds their row count.
    """
    window = Window.partitionBy(key).orderBy("first_start")
    max_previous_end = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", F.col("first_start") > add_seconds(max_previous_end, gap_seconds)
        )
        .withColumn(output_col, (F.count_if("_breaks").over(window) + 1).cast("int"))
        .drop("_breaks")
    )


def compute_longest_streaks(days: DataFrame, key: str, date_col: str) -> DataFrame:
    """Compute ``active_days`` and ``longest_streak`` of consecutive days from each key's distinct days."""
    streak_id = F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(key).orderBy(date_col)
    )
    streaks = days.withColumn("anchor", streak_id).groupBy(key, "anchor").count()
    return streaks.groupBy(key).agg(
        F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
    )
