from playmart.operators.joins import skew_aware_join
from tests.volume.plays import SCALE_FACTOR


def test_skew_aware_join_adds_little_shuffle_overhead_over_plain_join(spark, shuffled):
    facts_df = spark.range(SCALE_FACTOR)
    lookup_df = spark.range(1, SCALE_FACTOR)
    baseline_shuffle_size = shuffled(facts_df.join(lookup_df, "id").collect)
    assert (
        shuffled(skew_aware_join(facts_df, lookup_df, "id").collect)
        < 1.5 * baseline_shuffle_size
    )
