"""Hot key detection and salting for handling data skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with no more rows than this is never worth splitting.
HOT_ROWS = 10_000

_BUCKETS_PER_PARTITION = 16

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(df: DataFrame, num_salts: int | Column) -> Column:
    """Return a per-row salt in ``[0, num_salts)`` for spreading a key's rows across tasks.

    The salt is a hash of the row, so it is deterministic across task retries. Floating-point and
    binary columns are excluded because sums and sketches may depend on aggregation order.
    """
    stable_columns = (
        name for name, dtype in df.dtypes if dtype not in ("float", "double", "binary")
    )
    return F.pmod(F.xxhash64(*stable_columns), F.lit(num_salts)).cast("int")


def find_hot_key_hashes(
    df: DataFrame, key_hash: Column, row_threshold: int | None = None
) -> dict[int, float]:
    """Map each hot ``key_hash`` value to its row count divided by the average partition size.

    A key is hot if its row count exceeds both the average partition size and ``row_threshold``
    (default ``HOT_ROWS``), so there are fewer hot keys than shuffle partitions. Rows are counted by
    bucket first. A hot key makes its bucket hot, so keys in other buckets need not be counted and
    shuffled individually.
    """
    num_partitions = get_shuffle_partitions(df)
    keys = df.select(key_hash.alias("key"))
    bucket = F.pmod("key", F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_sizes = dict(keys.groupBy(bucket).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / num_partitions
    threshold = max(
        avg_partition_size, HOT_ROWS if row_threshold is None else row_threshold
    )
    if not (
        hot_buckets := [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
    ):
        return {}
    key_counts = keys.filter(bucket.isin(hot_buckets)).groupBy("key").count()
    return {
        key: count / avg_partition_size
        for key, count in key_counts.filter(F.col("count") > threshold).collect()
    }


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    default_transform: Transform,
    hot_transform: Transform,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot_transform`` to the rows of hot keys and ``default_transform`` to all others.

    Hot keys are capped at the number of shuffle partitions. A key beyond the cap has no more rows
    than an average partition, so ``default_transform`` can process each key in one task. Keys must
    not be null. They are counted in a separate pass over ``df``, or over ``like`` if given, which
    should have the same keys and be cheaper to compute.
    """
    key_counts = (df if like is None else like).groupBy(key).count()
    frequent_keys = key_counts.filter(F.col("count") > HOT_ROWS).orderBy(
        F.desc("count")
    )
    hot_keys = [row[key] for row in frequent_keys.take(get_shuffle_partitions(df))]
    if not hot_keys:
        return default_transform(df)
    is_hot = F.col(key).isin(hot_keys)
    return default_transform(df.filter(~is_hot)).unionByName(
        hot_transform(df.filter(is_hot))
    )
