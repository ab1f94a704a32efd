"""Community detection in a bipartite graph, such as listeners and tracks, without self-joins.

Label propagation alternates between the two sides. Each node takes the label whose count among its
neighbours most exceeds the expected count (bipartite modularity: Barber, 2007), so a hub cannot
collapse the graph into one group. Propagation alone leaves groups fragmented, so an intermediate
phase merges groups that share more edges than expected by chance.

Nodes are encoded as integer ids, and the edges are partitioned once per side, with a hub's edges
split across several shards. That partitioning is reused, so each iteration shuffles only the labels
and one small vote per edge.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join, join_and_aggregate, remap_values
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import get_shuffle_partitions
from playmart.sources.scratch import cached, materialize, materialized

# Target number of edges per shard. A node whose edges span several shards is a hub.
SHARD_LINKS = 10_000


def co_cluster(
    links: DataFrame,
    members: str,
    via: str,
    passes: int,
    refinements: int,
    seeds: int | None = None,
) -> DataFrame:
    """Cluster ``members`` into groups that link to the same ``via`` nodes.

    ``links`` must contain distinct, non-null pairs of the two columns. Label propagation runs for
    ``passes`` iterations before the merge phase and ``refinements`` iterations after it; both must
    be at least 1. Each node on one side starts in its own group, unless ``seeds`` sets a number of
    random initial groups. Returns each member with its ``group`` and its edge count, ``degree``.
    """
    start_side = members if (passes + refinements) % 2 == 0 else via
    num_edges = links.count()
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        nodes = {side: checkpoint(_build_nodes(links, side)) for side in (members, via)}
        encoded_edges = checkpoint(_encode_edges(links, nodes))
        partitions = min(get_shuffle_partitions(links), num_edges // SHARD_LINKS + 1)
        edges_by_side = {
            side: stack.enter_context(
                cached(_partition_edges(encoded_edges, side, other_side, partitions))
            )
            for side, other_side in ((members, via), (via, members))
        }
        labels = checkpoint(_initialize_labels(nodes[start_side], start_side, seeds))
        for _ in range(passes):
            prev_labels, labels = labels, checkpoint(
                _propagate_labels(edges_by_side, labels, num_edges)
            )
        group_edges = checkpoint(
            _count_edges_between_groups(edges_by_side, prev_labels, labels)
        )
        while not (
            merges := checkpoint(
                _merges(
                    group_edges,
                    checkpoint(_compute_group_degrees(group_edges)),
                    num_edges,
                )
            )
        ).isEmpty():
            labels = remap_values(labels, "group", merges)
            merged_edges = remap_values(
                remap_values(group_edges, "a", merges), "b", merges
            )
            group_edges = checkpoint(
                merged_edges.groupBy("a", "b").agg(F.sum("count").alias("count"))
            )
        for _ in range(refinements):
            labels = _propagate_labels(edges_by_side, checkpoint(labels), num_edges)
        decoded = labels.withColumnRenamed(members, "id").join(
            nodes[members].drop("degree"), "id"
        )
        return materialize(decoded.select(members, "degree", "group"))


def _build_nodes(links: DataFrame, side: str) -> DataFrame:
    """Return one side's nodes with ``degree`` and a compact ``id``, stable once materialized."""
    degrees = links.groupBy(side).agg(F.count("*").alias("degree"))
    return degrees.withColumn("id", F.monotonically_increasing_id())


def _initialize_labels(nodes: DataFrame, side: str, seeds: int | None) -> DataFrame:
    """Assign small integer labels, which are cheap to shuffle, by hash to avoid ordering bias."""
    if seeds is None:
        seeded = assign_ordered_keys(nodes, "group", [F.xxhash64(side), side])
    else:
        seeded = nodes.withColumn("group", F.pmod(F.xxhash64(side), F.lit(seeds)))
    return seeded.select("id", "degree", "group").withColumnRenamed("id", side)


def _encode_edges(links: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    """Replace each edge's endpoints with their ids and add the shard count of each endpoint."""
    for side, side_nodes in nodes.items():
        ids = side_nodes.selectExpr(
            side, "id", f"degree div {SHARD_LINKS} + 1 AS {side}_shards"
        )
        links = (
            skew_aware_join(links, ids, side).drop(side).withColumnRenamed("id", side)
        )
    return links


def _partition_edges(
    encoded_edges: DataFrame, side: str, other_side: str, partitions: int
) -> DataFrame:
    shard = f"pmod(xxhash64({other_side}), {side}_shards) AS shard"
    sharded_edges = encoded_edges.selectExpr(
        side, shard, other_side, f"{other_side}_shards > 1 AS to_hub"
    )
    return sharded_edges.repartition(partitions, side, "shard").sortWithinPartitions(
        side, "shard"
    )


def _join_labels(
    edges_by_side: dict[str, DataFrame], labels: DataFrame, side: str
) -> DataFrame:
    """Join each edge to the label of its endpoint on ``side``."""
    shard = F.expr(f"explode(sequence(0L, degree div {SHARD_LINKS}))")
    return edges_by_side[side].join(
        labels.withColumn("shard", shard).drop("degree"), [side, "shard"]
    )


def _propagate_labels(
    edges_by_side: dict[str, DataFrame], labels: DataFrame, num_edges: int
) -> DataFrame:
    """Run one label propagation step and return the labels of the opposite side."""
    src_side = labels.columns[0]
    (dst_side,) = set(edges_by_side) - {src_side}
    group_degrees = labels.groupBy("group").agg(F.sum("degree").alias("mass"))
    votes = _join_labels(
        edges_by_side, skew_aware_join(labels, group_degrees, "group"), src_side
    )
    label_cols = ("group", "mass")
    # All votes for a node go to one task, so pre-aggregate the votes for hubs to avoid skew.
    hub_votes = votes.filter("to_hub").groupBy(dst_side, *label_cols).count()
    non_hub_votes = votes.filter("NOT to_hub").selectExpr(
        dst_side, *label_cols, "1L AS count"
    )
    all_votes = hub_votes.union(non_hub_votes).repartition(dst_side)
    vote_counts = all_votes.groupBy(dst_side, *label_cols).agg(
        F.sum("count").alias("count")
    )
    degree = F.sum("count").over(Window.partitionBy(dst_side))
    candidates = vote_counts.withColumns(
        {"degree": degree, "share": F.col("mass") / num_edges}
    )
    best_labels = top_n_per_group(
        candidates, [dst_side], [F.expr("count - degree * share").desc(), "group"], 1
    )
    return best_labels.select(dst_side, "degree", "group")


def _count_edges_between_groups(
    edges_by_side: dict[str, DataFrame], src_labels: DataFrame, dst_labels: DataFrame
) -> DataFrame:
    src_side = src_labels.columns[0]
    dst_side = dst_labels.columns[0]
    labeled_edges = _join_labels(edges_by_side, src_labels, src_side).selectExpr(
        dst_side, "group AS a"
    )
    return (
        skew_aware_join(
            labeled_edges, dst_labels.selectExpr(dst_side, "group AS b"), dst_side
        )
        .groupBy("a", "b")
        .count()
    )


def _compute_group_degrees(group_edges: DataFrame) -> DataFrame:
    """Compute each group's total degree on each side of the graph."""
    endpoints = group_edges.selectExpr(
        "stack(2, a, count, 0L, b, 0L, count) AS (id, sent, received)"
    )
    totals = (
        F.sum(direction).cast("double").alias(direction)
        for direction in ("sent", "received")
    )
    return endpoints.groupBy("id").agg(*totals)


def _merges(
    group_edges: DataFrame, group_degrees: DataFrame, num_edges: int
) -> DataFrame:
    """Map each group to its most significantly linked neighbour, if that neighbour is larger.

    The two groups in the most significant pair select each other, so at least one merge is returned
    as long as any merge would improve modularity.
    """

    def select_best_neighbours(edges: DataFrame) -> DataFrame:
        pairs = edges.groupBy(*edges.drop("count").columns).agg(
            F.sum("count").alias("count")
        )
        expected = F.expr("sent_a * received_b + sent_b * received_a") / num_edges
        scored = pairs.withColumn(
            "surprise", (F.col("count") - expected) / F.sqrt(expected)
        )
        return top_n_per_group(
            scored.filter("surprise > 0"), ["a"], [F.desc("surprise"), "b"], 1
        )

    degrees_a, degrees_b = (
        group_degrees.toDF(side, f"sent_{side}", f"received_{side}") for side in "ab"
    )
    symmetric_edges = group_edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "count"
    )
    best_pairs = join_and_aggregate(
        skew_aware_join(symmetric_edges, degrees_b, "b"),
        degrees_a,
        "a",
        select_best_neighbours,
        like=symmetric_edges,
    )
    sort_key_a, sort_key_b = (
        F.expr(f"(sent_{side} + received_{side} AS size, {side} AS id)")
        for side in "ab"
    )
    return best_pairs.filter(sort_key_a < sort_key_b).select("a", "b")
