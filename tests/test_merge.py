from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playmart.operators import merge
from playmart.operators.history import (
    OPEN_VALID_TO,
    join_as_of,
    merge_scd2_history,
    build_scd2_versions,
)
from playmart.operators.keys import assign_surrogate_keys, assign_ordered_keys
from playmart.operators.ranking import deduplicate_by_key
from tests.helpers import NO_PARTITION_COALESCING, rows, settings

DAY = [datetime(2024, 1, day) for day in range(1, 6)]


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(values, "id int, value string")


@pytest.fixture
def snapshots(spark):
    return lambda *values: spark.createDataFrame(
        values, "id int, value string, valid_from timestamp_ntz"
    )


def test_deduplicate_by_key_sorts_nulls_last(pairs):
    input_df = pairs((1, None), (1, "b"), (1, "a"), (2, None), (None, "a"))
    assert rows(deduplicate_by_key(input_df, ["id"], ["value"])) == [
        (1, "a"),
        (2, None),
    ]


def test_existing_keys_are_skipped_on_insert_and_overwritten_on_upsert(pairs):
    stored = pairs((1, "old"), (2, "old"))
    incoming = pairs((2, None), (3, "new"))
    assert rows(merge.filter_new_keys(stored, incoming, ["id"])) == [(3, "new")]
    assert rows(merge.upsert(stored, incoming, ["id"])) == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]


def test_upsert_fails_on_duplicate_key(pairs):
    with pytest.raises(Exception, match='repeated key in upsert: {"id":2}'):
        merge.upsert(pairs((1, "a")), pairs((2, "a"), (2, "b")), ["id"]).collect()


def test_upsert_with_change_tracking_counts_only_changed_rows(pairs):
    def upsert(stored, incoming, day):
        return merge.upsert_with_change_tracking(
            stored, incoming, ["id"], ["value"], DAY[day]
        )

    empty_df = pairs().selectExpr(
        "*", "0L AS updates", "localtimestamp() AS updated_at"
    )
    initial_df = upsert(empty_df, pairs((1, "a"), (2, "a"), (3, None), (4, "a")), 0)
    assert rows(
        upsert(initial_df, pairs((1, "a"), (2, None), (3, None), (5, None)), 1)
    ) == [
        (1, "a", 0, DAY[0]),
        (2, None, 1, DAY[1]),
        (3, None, 0, DAY[0]),
        (4, "a", 0, DAY[0]),
        (5, None, 0, DAY[1]),
    ]


def test_updates_skip_rows_whose_condition_is_false_or_null(pairs):
    stored = pairs((1, "a"), (2, "b"), (3, None), (4, "d"))
    swapped = merge.update_where(
        stored, F.expr("value < 'b'"), {"id": F.lit(9), "value": F.expr("string(id)")}
    )
    assert rows(swapped) == [(2, "b"), (3, None), (4, "d"), (9, "1")]
    source = pairs((1, None), (2, "x"), (3, "x"), (7, "x"))
    updated = merge.update_from(
        stored, source, ["id"], {"value": F.col("source.value")}, F.expr("value != 'b'")
    )
    assert rows(updated) == [(1, None), (2, "b"), (3, None), (4, "d")]


def test_scd2_merge_is_idempotent_and_independent_of_batching(snapshots):
    loads = [
        [(1, None, DAY[0]), (2, "a", DAY[0])],
        [(1, None, DAY[1]), (2, "b", DAY[1])],
        [(2, "a", DAY[2]), (3, "a", DAY[2])],
    ]
    expected = [
        (1, None, DAY[0], OPEN_VALID_TO, True),
        (2, "a", DAY[0], DAY[1], False),
        (2, "a", DAY[2], OPEN_VALID_TO, True),
        (2, "b", DAY[1], DAY[2], False),
        (3, "a", DAY[2], OPEN_VALID_TO, True),
    ]
    for batches in (
        [loads[1], loads[2]],
        [loads[1] + loads[2]],
        [loads[1] + loads[2], loads[1], loads[2]],
    ):
        history = build_scd2_versions(snapshots(*loads[0]), "id", ["value"])
        for batch in batches:
            history = merge_scd2_history(history, snapshots(*batch), "id", ["value"])
        assert rows(history) == expected


def test_as_of_join_matches_version_valid_at_event_time(spark, snapshots):
    history = build_scd2_versions(
        snapshots((1, "a", DAY[1]), (1, "b", DAY[3])), "id", ["value"]
    )
    event_rows = [
        (1, DAY[0]),
        (1, DAY[1]),
        (1, DAY[3]),
        (1, datetime(2040, 1, 1)),
        (1, None),
        (2, DAY[2]),
    ]
    events = spark.createDataFrame(event_rows, "id int, at timestamp_ntz")
    assert rows(
        join_as_of(events, history, "id", "at"), "at", "value", "backdated"
    ) == [
        (DAY[0], "a", True),
        (DAY[1], "a", False),
        (DAY[3], "b", False),
        (datetime(2040, 1, 1), "b", False),
    ]


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(spark):
    offset = 2**40
    single_partition, multi_partition = (
        rows(
            assign_surrogate_keys(
                spark.range(5000, numPartitions=n), "key", ["id"], offset
            )
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert sorted(key for _, key in single_partition) == list(
        range(offset + 1, offset + 5001)
    )


@pytest.mark.parametrize("size", [1000, 10**9])
def test_size_hint_keeps_keys_contiguous_and_independent_of_partitioning(spark, size):
    def assign_keys(num_partitions: int) -> list[tuple]:
        ids = spark.range(1000).repartition(num_partitions)
        return rows(
            assign_surrogate_keys(ids, "key", ["id"], after=7, size=size), "key", "id"
        )

    with settings(spark, NO_PARTITION_COALESCING):
        keyed_rows = assign_keys(5)
        assert [key for key, _ in keyed_rows] == list(range(8, 1008))
        assert keyed_rows == assign_keys(2)


def test_ordered_keys_are_contiguous_across_partitions(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        keyed_df = assign_ordered_keys(
            spark.range(1000), "place", [F.desc("id")], after=10
        )
        assert rows(keyed_df) == [(value, 1010 - value) for value in range(1000)]
