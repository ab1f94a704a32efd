"""Compare the distributed operators with brute force on inputs that trigger hot-key handling."""

from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.analytics.affinity import detect_audience_communities
from playmart.learning.segments import build_genre_share_vectors
from playmart.operators import neighbours, skew
from playmart.operators.clustering import co_cluster
from playmart.operators.components import connected_components
from playmart.operators.intervals import compute_daily_peaks, find_cross_lane_overlaps
from playmart.operators.joins import skew_aware_join
from playmart.operators.neighbours import find_nearest_sets
from playmart.operators.pagerank import page_rank
from playmart.operators.sequences import with_previous_event
from playmart.operators.similarity import find_similar_sets
from playmart.sources.scratch import materialize
from tests.helpers import (
    NO_PARTITION_COALESCING,
    NO_BROADCASTS,
    sort_rows,
    rows,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, how, any_frequency):
    facts_df = spark.range(300).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 10), 9) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (77, "e")], "key int, v string"
    )
    with settings(spark, NO_BROADCASTS):
        assert rows(skew_aware_join(facts_df, lookup_df, "key", how)) == rows(
            facts_df.join(lookup_df, "key", how)
        )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skew_aware_join_salts_hot_key_in_proportion_to_row_count(spark):
    facts_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with settings(
        spark,
        {
            **NO_BROADCASTS,
            **NO_PARTITION_COALESCING,
            "spark.sql.shuffle.partitions": "200",
        },
    ):
        assert list(skew.find_hot_key_hashes(facts_df, F.col("key")).items()) == [
            (-1, pytest.approx(200 / 3))
        ]
        joined_df = skew_aware_join(
            facts_df, spark.range(-1, 90_000).toDF("key"), "key"
        )
        assert max_partition_size(joined_df) < 4 * 90_000 / 200


def test_skew_aware_join_lets_aqe_split_hot_key_in_derived_input(spark):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(
        spark, {**NO_BROADCASTS, **NO_PARTITION_COALESCING, **small_partition_conf}
    ):
        ids_df = spark.range(90_000).selectExpr("xxhash64(id) AS id").distinct()
        facts_df = ids_df.selectExpr("id", "if(id % 2 = 0, 0, pmod(id, 1000)) AS key")
        joined_df = skew_aware_join(facts_df, facts_df.groupBy("key").count(), "key")
        assignments = joined_df.select(F.spark_partition_id(), "id").collect()
    assert (
        max(Counter(partition_id for partition_id, _ in assignments).values())
        < 90_000 / 10
    )


@pytest.fixture(params=[0, 10**6], ids=["hot", "usual"])
def any_frequency(request, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", request.param)


def test_only_most_frequent_keys_are_routed_to_hot_key_path(spark):
    events_df = spark.range(40_000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key")
    routed_df = skew.apply_with_skew_handling(
        events_df, "key", lambda regular_df: regular_df.limit(0), lambda hot_df: hot_df
    )
    assert rows(routed_df.groupBy("key").count()) == [(-1, 13_334)]


def test_with_previous_event_crosses_block_and_partition_boundaries(
    spark, any_frequency
):
    events = [(value % 3, value) for value in Random(1).sample(range(1000), 200)]
    expected = [(a, b) for a, b in pairwise(sorted(events)) if a[0] == b[0]]
    with settings(spark, NO_PARTITION_COALESCING):
        paired_df = with_previous_event(
            spark.createDataFrame(events, "k int, v int"), "k", ["v"], 7
        )
        assert rows(paired_df.selectExpr("previous", "struct(k, v)")) == expected


def random_intervals(seed, count):
    rng = Random(seed)
    base_time = datetime(2024, 3, 8)
    for interval_id in range(count):
        start = base_time + timedelta(
            minutes=20 * rng.randrange(400), days=rng.choice([0, 0, 0, 30])
        )
        duration = timedelta(
            minutes=rng.choices([1, 20, 40, 200, 1440, 9000], [9, 9, 9, 5, 1, 0.4])[0]
        )
        yield interval_id, rng.randrange(6), rng.choice(
            "aaabc"
        ), start, start + duration


INTERVAL_DDL = "id int, key int, lane string, start timestamp_ntz, end timestamp_ntz"


@pytest.mark.parametrize("count", [12, 400])
def test_daily_peaks_match_brute_force(spark, count):
    multi_day_interval = (0, 0, "a", datetime(2024, 1, 1), datetime(2024, 1, 5))
    intervals = [multi_day_interval, *random_intervals(count, count)]
    midnights = {datetime(2024, 1, 1) + timedelta(day) for day in range(130)}
    peaks = {}
    for timestamp in sorted(midnights | {interval[3] for interval in intervals}):
        concurrency = sum(start <= timestamp < end for *_, start, end in intervals)
        if concurrency > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = (concurrency, timestamp)
    result_df = compute_daily_peaks(spark.createDataFrame(intervals, INTERVAL_DDL))
    assert rows(result_df) == [(day, *peak) for day, peak in peaks.items()]


@pytest.mark.parametrize("count", [200, 900])
def test_cross_lane_overlaps_match_brute_force(spark, any_frequency, count):
    intervals = list(random_intervals(count, count))
    expected = Counter(
        (key, start)
        for _, key, lane, start, _ in intervals
        if any(
            k == key and other_lane != lane and s <= start < e
            for _, k, other_lane, s, e in intervals
        )
    )
    assert 0 < expected.total() < count
    overlaps_df = find_cross_lane_overlaps(
        spark.createDataFrame(intervals, INTERVAL_DDL)
    )
    counts_df = overlaps_df.groupBy("key", "start").sum("count")
    assert {
        (key, start): n_overlaps for key, start, n_overlaps in rows(counts_df)
    } == expected


def test_connected_components_on_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(300)),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 400),
        (1, 0),
    ]
    components_df = connected_components(
        spark.range(402).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    chain = [(node, 0, 300) for node in range(300)]
    star = [(node, 300, 100) for node in range(300, 400)]
    assert rows(components_df) == [*chain, *star, (400, 400, 1), (401, 401, 1)]


def test_page_rank_with_sharded_hub_sources_and_sinks(spark):
    rng, n_nodes = Random(3), 30
    weights = {(0, node): 1 for node in range(2, n_nodes)} | {(1, 0): 5}
    weights |= {
        (rng.randrange(20), rng.randrange(2, n_nodes)): rng.randint(1, 9)
        for _ in range(60)
    }
    matrix = np.zeros((n_nodes, n_nodes))
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    expected = np.full(n_nodes, 1 / n_nodes)
    for _ in range(7):
        expected = 0.15 / n_nodes + 0.85 * expected @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    edges_df = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()],
        "source int, target int, weight long",
    )
    assert [
        score for _, score in rows(page_rank(edges_df, 7, shard_edges=4))
    ] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("seeds", [64, None])
def test_co_cluster_recovers_ground_truth_clusters_despite_hub(spark, seeds):
    rng = Random(5)
    edges = {
        (user, (user % 3) * 100 + rng.randrange(15))
        for user in range(240)
        for _ in range(12)
    }
    edges |= {(user, 999) for user in range(240)}
    clusters_df = co_cluster(
        spark.createDataFrame(sorted(edges), "user int, item int"),
        "user",
        "item",
        6,
        1,
        seeds,
    )
    label_pairs = {
        (user % 3, group) for user, group in rows(clusters_df, "user", "group")
    }
    assert len(label_pairs) == len({group for _, group in label_pairs}) == 3


def test_disconnected_audiences_form_separate_communities(spark):
    listeners_df = spark.range(200 * 12).selectExpr(
        "format_string('%03d-%d', id div 12, id % 3) AS artist_id",
        "string(id div 3) AS user_id",
    )
    actual = rows(
        detect_audience_communities(listeners_df),
        "artist_id",
        "community_id",
        "community_size",
    )
    assert actual == [
        (f"{n:03d}-{m}", f"{n:03d}-0", 3) for n in range(200) for m in range(3)
    ]


def test_genre_share_vector_has_one_dimension_per_genre(spark):
    ids_df = spark.range(5000).selectExpr("string(id) AS id")
    sessions_df = ids_df.selectExpr(
        "id AS session_id", "'u1' AS user_id", "id AS track_id"
    )
    catalog = SimpleNamespace(
        lineups=ids_df.selectExpr("id AS track_id", "id AS lineup"),
        genres=ids_df.selectExpr("id AS lineup", "id AS genre_name"),
    )
    [(_, n_genres, vector)] = build_genre_share_vectors(sessions_df, catalog).collect()
    assert n_genres == vector.size == vector.numNonzeros() == 5000


def random_sets(seed):
    """Generate sets with skewed sizes and element frequencies, including near-duplicates."""
    rng, sets = Random(seed), {}
    for index in range(90):
        sampled = rng.choices(
            range(60),
            [1 / (rank + 1) for rank in range(60)],
            k=rng.choice([1, 3, 6, 30]),
        )
        base_set = sets[f"s{index - 1}"] if index % 4 == 3 else set()
        sets[f"s{index}"] = base_set | set(sampled[: 2 if base_set else None])
    return sets | {"everything": set(range(60))}


def create_memberships_df(spark, sets):
    return spark.createDataFrame(
        [(name, e) for name in sets for e in sets[name]], "owner string, element int"
    )


@pytest.mark.parametrize(
    ("rare_limit", "few"), [(0, 256), (6, 20), (25, 256), (1000, 256)]
)
def test_nearest_sets_are_independent_of_rare_element_threshold(
    spark, monkeypatch, rare_limit, few
):
    monkeypatch.setattr(neighbours, "FEW_SEEKERS", few)
    sets = random_sets(rare_limit)
    candidates_by_set = {}
    for a, b in permutations(sets, 2):
        if (overlap := len(sets[a] & sets[b])) >= 2:
            candidates_by_set.setdefault(a, []).append(
                (-overlap / len(sets[a] | sets[b]), b, overlap)
            )
    expected = [
        (a, rank, b, overlap, -neg_jaccard)
        for a, candidates in candidates_by_set.items()
        for rank, (neg_jaccard, b, overlap) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert rows(
        find_nearest_sets(create_memberships_df(spark, sets), 3, 2, rare_limit)
    ) == sort_rows(expected)


def test_nearest_sets_bounds_candidate_count_with_frequent_elements(spark, monkeypatch):
    candidate_counts = []
    generate_candidates = neighbours._meetings

    def spy_on_candidates(*args):
        candidates_df = materialize(generate_candidates(*args))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(neighbours, "_meetings", spy_on_candidates)
    ids_df = spark.range(2000 * 20).filter("xxhash64(id) % 2 = 0")
    memberships_df = ids_df.selectExpr("id div 20 AS owner", "id % 20 AS element")
    n_eligible_sets = (
        memberships_df.groupBy("owner").count().filter("count >= 2").count()
    )
    assert find_nearest_sets(memberships_df, 10, 2).count() == n_eligible_sets * 10
    assert sum(candidate_counts) < 2000 * 60


@pytest.mark.parametrize(
    ("threshold", "min_size"), [("1/2", 1), ("1/2", 10), ("1/5", 2), ("9/10", 1)]
)
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, min_size):
    monkeypatch.setattr(skew, "HOT_ROWS", 15)
    sets = random_sets(min_size)
    eligible = sorted(name for name in sets if len(sets[name]) >= min_size)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible, 2)
    )
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= Fraction(threshold) * union_size
    ]
    assert expected
    assert (
        rows(
            find_similar_sets(
                create_memberships_df(spark, sets), Fraction(threshold), min_size
            )
        )
        == expected
    )
