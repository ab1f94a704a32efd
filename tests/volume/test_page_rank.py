import pytest

from playmart.operators.pagerank import page_rank
from tests.helpers import settings


def test_shuffle_size_does_not_scale_with_partition_count(spark, shuffled):
    edges_df = spark.range(40_000).selectExpr(
        "id div 200 AS source", "id % 200 AS target", "1 weight"
    )

    def check_page_rank(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            scores = page_rank(edges_df, 5, shard_edges=250).collect()
        assert [row.score for row in scores] == pytest.approx([1 / 200] * 200)

    num_cores = spark.sparkContext.defaultParallelism
    assert shuffled(check_page_rank, 8 * num_cores) < 2 * shuffled(
        check_page_rank, num_cores
    )
