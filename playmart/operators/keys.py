"""Generate consecutive integer keys at any scale without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import fits_broadcast
from playmart.operators.skew import get_shuffle_partitions
from playmart.sources.scratch import materialize

_BLOCKS_PER_PARTITION = 8

# Up to this many rows, numbering in a single task is faster than counting rows per block.
_SINGLE_BLOCK_MAX_ROWS = 2**18


def get_max_key(df: DataFrame, column: str) -> int:
    """Return the highest key in use, or 0 if there is none."""
    return df.agg(F.max(column)).first()[0] or 0


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    after: int = 0,
    size: int | None = None,
    file_backed: bool = False,
) -> DataFrame:
    """Add ``key_col`` with consecutive keys starting at ``after + 1``, in no meaningful order.

    ``natural_key`` must uniquely identify each row. Its hash distributes rows evenly into blocks
    that are numbered separately, so the keys depend on neither input partitioning nor task retries.
    ``df`` is read twice unless its ``size`` is given and fits in one block; materialize it first
    if it is expensive to compute.

    Set ``file_backed`` if ``df`` reads Parquet files, each in full or as a prefix of its rows. Large
    inputs are then numbered by file row index, without a shuffle. This is also stable under retries.
    """
    if file_backed and not fits_broadcast(df):
        return _number_by_block_offset(df, key_col, after)
    if size is not None and size <= _SINGLE_BLOCK_MAX_ROWS:
        single_block = df.repartition(1).sortWithinPartitions(*natural_key)
        return single_block.withColumn(
            key_col, F.monotonically_increasing_id() + (after + 1)
        )
    num_blocks = F.lit(get_shuffle_partitions(df) * _BLOCKS_PER_PARTITION)
    bucketed = df.withColumn("_block", F.pmod(F.xxhash64(*natural_key), num_blocks))
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(*natural_key)
    )
    return (
        bucketed.withColumn("_place", block_row_number)
        .join(_compute_block_offsets(bucketed.groupBy("_block").count()), "_block")
        .withColumn(key_col, F.col("_offset") + F.col("_place") + after)
        .drop("_block", "_offset", "_place")
    )


def assign_ordered_keys(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add ``key_col`` with consecutive keys starting at ``after + 1``, in ``order_by`` order.

    Rows are sorted globally and materialized once with their position within each partition,
    which a task retry could otherwise change.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    block_sizes = indexed.groupBy("_block").agg(
        F.count("*").alias("count"), F.min("_place").alias("_first")
    )
    return (
        indexed.join(_compute_block_offsets(block_sizes), "_block")
        .withColumn(
            key_col,
            F.col("_offset") + (F.col("_place") - F.col("_first")) + (after + 1),
        )
        .drop("_block", "_offset", "_place", "_first")
    )


def _number_by_block_offset(df: DataFrame, key_col: str, after: int) -> DataFrame:
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _block", "_metadata.row_index AS _place"
    )
    size = F.when(F.count("*") == F.max("_place") + 1, F.count("*"))
    validated_size = size.otherwise(
        F.raise_error("rows to be numbered must come first in their files")
    )
    return (
        indexed.join(
            _compute_block_offsets(
                indexed.groupBy("_block").agg(validated_size.alias("count"))
            ),
            "_block",
        )
        .withColumn(key_col, F.col("_offset") + F.col("_place") + (after + 1))
        .drop("_block", "_offset", "_place")
    )


def _compute_block_offsets(block_sizes: DataFrame) -> DataFrame:
    """Compute the number of rows before each block.

    There are at most a few blocks per task, so the global window and the broadcast are cheap.
    """
    offset = F.sum("count").over(Window.orderBy("_block")) - F.col("count")
    return F.broadcast(block_sizes.withColumn("_offset", offset).drop("count"))
