from playmart.operators.neighbours import find_nearest_sets
from tests.helpers import rows


def test_prunes_pairs_that_cannot_reach_top_k_before_shuffling(spark, shuffled):
    # Random overlaps among 2,000 sets produce 400,000 candidate pairs. Each set also has one
    # nearest neighbour with which it shares 20 additional elements.
    random_overlap_df = spark.range(4000).selectExpr(
        "pmod(xxhash64(id), 2000)", "-1 - id div 100"
    )
    neighbour_overlap_df = spark.range(40_000).selectExpr(
        "id div 20", "id div 40 * 20 + id % 20"
    )
    common_element_df = spark.range(2000).selectExpr("id", "-1000L")
    memberships_df = (
        random_overlap_df.union(neighbour_overlap_df)
        .union(common_element_df)
        .toDF("owner", "element")
        .distinct()
    )

    def check_nearest_neighbours():
        actual = rows(find_nearest_sets(memberships_df, 1, 2), "owner", "neighbour")
        assert actual == [(set_id, set_id ^ 1) for set_id in range(2000)]

    assert shuffled(check_nearest_neighbours) < 400_000 * 15
