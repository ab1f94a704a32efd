from playmart.analytics.affinity import detect_audience_communities
from playmart.sources.scratch import materialized
from tests.helpers import rows
from tests.volume.plays import SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_community_detection_does_not_shuffle_string_ids_every_iteration(
    spark, shuffled
):
    listeners = plays(spark).selectExpr("user_id AS artist_id", "track_id AS user_id")

    def check_communities(edges):
        communities = detect_audience_communities(edges, passes=2, refinements=2)
        assert (
            rows(communities, "community_size", "listeners")
            == [(1, SCALE_FACTOR // 100)] * 100
        )

    with materialized(listeners) as edges:
        assert shuffled(check_communities, edges) < 8 * ONE_PASS_LIMIT
