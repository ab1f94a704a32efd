from playmart.streaming import summaries
from playmart.streaming.sessions import apply_sessions
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_incremental_batch_copies_unchanged_aggregates_without_shuffling(
    spark, tables, shuffled
):
    live_summaries = [
        summaries.build_track_engagement_summary({"track_albums": plays(spark)})
    ]
    apply_sessions(tables, live_summaries, plays(spark), "first")
    second_batch_df = plays(spark, 0, 5, FEBRUARY)
    second_batch_df = second_batch_df.withColumn(
        "session_id", second_batch_df.session_id + SCALE_FACTOR
    )
    # The limit allows for one shuffle pass over the track catalog.
    assert (
        shuffled(apply_sessions, tables, live_summaries, second_batch_df, "second")
        < 2 * ONE_PASS_LIMIT
    )
    engagement_df = tables[summaries.TRACK_ENGAGEMENT].read()
    track_counts_df = engagement_df.groupBy("total_listens", "unique_users").count()
    assert rows(track_counts_df) == [(1, 1, SCALE_FACTOR - 5), (2, 1, 5)]
