from playmart.operators import clustering
from playmart.sources.scratch import materialized
from tests.helpers import rows
from tests.volume.plays import ONE_PASS_LIMIT, plays


def test_additional_iterations_do_not_shuffle_string_ids(spark, shuffled):
    with materialized(plays(spark).select("user_id", "track_id")) as edges:
        assert (
            shuffled(clustering.co_cluster, edges, "user_id", "track_id", 2, 2, 4)
            < 8 * ONE_PASS_LIMIT
        )


def test_sharding_high_degree_nodes_does_not_change_clusters(spark, monkeypatch):
    edges = spark.range(600).selectExpr(
        "id % 60 AS user", "if(id < 60, 0, id % 14) AS track"
    )
    with materialized(edges.distinct()) as edges:
        unsharded_clusters = rows(
            clustering.co_cluster(edges, "user", "track", 1, 1, seeds=3)
        )
        monkeypatch.setattr(clustering, "SHARD_LINKS", 20)
        assert (
            rows(clustering.co_cluster(edges, "user", "track", 1, 1, seeds=3))
            == unsharded_clusters
        )
