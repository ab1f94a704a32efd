from pyspark.sql import functions as F

from playmart.operators.skew import find_hot_key_hashes, get_shuffle_partitions
from tests.volume.plays import SCALE_FACTOR


def test_detects_hot_key_without_shuffling_rare_keys(spark, shuffled):
    keys_df = spark.range(20 * SCALE_FACTOR, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    key_hash = F.xxhash64("key")
    expected = {
        keys_df.select(key_hash).first()[0]: get_shuffle_partitions(keys_df) / 2
    }

    def check_hot_keys():
        assert find_hot_key_hashes(keys_df, key_hash) == expected

    assert shuffled(check_hot_keys) < 10 * SCALE_FACTOR
