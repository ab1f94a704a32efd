import pytest

from playmart.operators import skew
from playmart.operators.joins import join_and_aggregate
from tests.helpers import rows
from tests.volume.plays import SCALE_FACTOR


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_and_aggregate_matches_plain_join_with_hot_and_null_keys(
    spark, monkeypatch, how
):
    def count_by_key_and_value(joined_df):
        return joined_df.groupBy("key", "value").count()

    monkeypatch.setattr(skew, "HOT_ROWS", 0)
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 100 END AS key"
    facts_df = spark.range(SCALE_FACTOR).selectExpr("id", key_expr)
    lookup_df = spark.range(50).selectExpr("int(id) AS key", "-id AS value")
    expected_df = count_by_key_and_value(facts_df.join(lookup_df, "key", how))
    assert rows(
        join_and_aggregate(facts_df, lookup_df, "key", count_by_key_and_value, how)
    ) == rows(expected_df)
