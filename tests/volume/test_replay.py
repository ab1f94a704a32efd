from playmart.sources.archive import Archive
from playmart.warehouse.replay import iter_source_snapshots_at
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_replay_shuffles_only_resent_sessions(spark, tmp_path, shuffled):
    feed_df = plays(spark).union(
        plays(spark, SCALE_FACTOR - 50, SCALE_FACTOR + 50, FEBRUARY, duration=5)
    )
    feed_df.write.parquet(f"{tmp_path}/session_feed.parquet")

    def check_replay():
        for _, snapshot in iter_source_snapshots_at(
            Archive(spark, str(tmp_path)), [FEBRUARY]
        ):
            duration_counts_df = (
                snapshot["listening_sessions"].groupBy("listen_duration").count()
            )
            assert rows(duration_counts_df) == [(5, 50), (10, SCALE_FACTOR)]

    assert shuffled(check_replay) < ONE_PASS_LIMIT / 4


def test_replay_copies_only_resent_sessions(spark, tmp_path):
    feed_df = plays(spark).union(
        plays(spark, SCALE_FACTOR - 50, SCALE_FACTOR + 50, FEBRUARY, duration=5)
    )
    feed_df.write.parquet(f"{tmp_path}/session_feed.parquet")
    for _, snapshot in iter_source_snapshots_at(
        Archive(spark, str(tmp_path)), [FEBRUARY]
    ):
        sessions_df = snapshot["listening_sessions"]
        copied_files = [
            path for path in sessions_df.inputFiles() if "session_feed" not in path
        ]
        assert sessions_df.count() == SCALE_FACTOR + 50
        assert spark.read.parquet(*copied_files).count() < 100
