"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re
from dataclasses import replace

import pytest

from playmart.operators.joins import skew_aware_join
from playmart.operators.merge import filter_new_keys
from playmart.queries import QUERIES
from playmart.schemas import feeds
from playmart.schemas.normalized import SESSIONS
from playmart.sources.archive import Archive
from tests.archives import LOAD_TIMES
from tests.helpers import NO_BROADCASTS, rows, settings

LAZY_PACKAGES = ("playmart.reports.queries", "playmart.quality.queries")
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def many_ids(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ids") / "ids")
    spark.range(100_000).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if QUERIES[n].__module__ in LAZY_PACKAGES]
)
def test_reports_and_checks_avoid_python_udfs_and_cross_joins(
    spark, archives, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, archives["sample"]))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_sessions_are_pruned_and_partially_deduplicated_before_shuffle(
    spark, archives, plan_of
):
    plan = plan_of(QUERIES["cohort_retention"](spark, archives["sample"]))
    assert re.search(r"WindowGroupLimit \[session_id.*Partial", plan)
    assert "PushedFilters: [IsNotNull(session_id)]" in plan
    assert "track_id" not in plan


@pytest.mark.parametrize("name", ["daily_listens_warehouse", "device_usage_warehouse"])
def test_daily_and_device_reports_scan_session_feed_once(
    spark, archives, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, archives["sample"]))
    assert plan.count("session_feed.parquet") == 1


def test_load_filter_is_pushed_down_to_scan(spark, archives, plan_of):
    load_df = Archive(spark, archives["odd"]).load(feeds.SESSIONS, LOAD_TIMES[0])
    assert "EqualTo(loaded_at," in plan_of(load_df)


def test_skew_aware_join_broadcasts_small_lookups_and_salts_large_ones(
    spark, many_ids, plan_of
):
    with settings(spark, SMALL_BROADCASTS):
        assert "BroadcastHashJoin" in plan_of(
            skew_aware_join(many_ids, spark.range(10), "id")
        )
        salted_plan = plan_of(
            skew_aware_join(spark.range(10**5), many_ids.distinct(), "id")
        )
    assert "Broadcast" not in salted_plan
    assert (
        len(re.findall(r"Exchange hashpartitioning\(id#\w+, _salt", salted_plan)) == 2
    )


def test_small_load_does_not_shuffle_stored_keys(spark, many_ids, plan_of):
    with settings(spark, SMALL_BROADCASTS):
        new_keys_df = filter_new_keys(many_ids, spark.range(99_998, 100_002), ["id"])
        assert re.search("BroadcastHashJoin .* LeftSemi", plan_of(new_keys_df))
        assert rows(new_keys_df) == [(100_000,), (100_001,)]


def test_large_load_scans_only_overlapping_key_range(spark, many_ids, plan_of):
    with settings(spark, SMALL_BROADCASTS):
        new_keys_df = filter_new_keys(many_ids, spark.range(90_000, 100_002), ["id"])
        assert re.search(r"FileScan .*DataFilters: .*>= Subquery", plan_of(new_keys_df))
        assert rows(new_keys_df) == [(100_000,), (100_001,)]


def test_candidate_rows_for_load_do_not_grow_with_table_size(spark, tables):
    def count_candidates(name: str, num_stored: int) -> int:
        table = tables[replace(SESSIONS, name=name)]
        table.append(spark.range(num_stored).selectExpr("id * 100000 AS session_id"))
        resent_df = spark.range(0, num_stored, num_stored // 500)
        new_df = spark.range(num_stored, num_stored + 5000)
        load_df = resent_df.union(new_df).selectExpr(
            "string(id * 100000) AS session_id"
        )
        with settings(spark, NO_BROADCASTS):
            return table.read_near(load_df).count()

    assert (
        500
        <= count_candidates("short", 10_000)
        <= count_candidates("long", 100_000)
        < 550
    )
