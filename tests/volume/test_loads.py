from playmart.normalized.entities import store
from playmart.schemas.normalized import SESSIONS
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_stores_non_duplicate_sessions_without_shuffling(spark, tables, shuffled):
    feed_df = plays(spark).union(
        plays(spark, SCALE_FACTOR - 50, SCALE_FACTOR + 50, FEBRUARY, duration=5)
    )
    assert shuffled(store, tables[SESSIONS], feed_df) < ONE_PASS_LIMIT / 4
    assert store(tables[SESSIONS], feed_df) == 0
    assert rows(tables[SESSIONS].read().groupBy("listen_duration").count()) == [
        (5, 50),
        (10, SCALE_FACTOR),
    ]


def test_writes_one_file_per_partition_with_sparse_ids(spark, tables):
    feed_df = plays(spark)
    sparse_session_id = feed_df.session_id % 40 * 2**30 + feed_df.session_id
    assert (
        store(tables[SESSIONS], feed_df.withColumn("session_id", sparse_session_id))
        == SCALE_FACTOR
    )
    assert len(tables[SESSIONS].read().inputFiles()) == 40
