"""PageRank on a weighted graph.

A node's score is the sum of its incoming contributions and a base score that is the same for all
nodes. The base score is stored as the value of a virtual node, so each iteration is one join and
one aggregation, with no separate global sum. Edges are partitioned once, with high-degree nodes
split across several shards, and only the values are shuffled in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.skew import get_shuffle_partitions
from playmart.sources.scratch import cached, materialize, materialized

# A node's outgoing edges are split into shards of about this size.
EDGES_PER_SHARD = 10_000

# Tasks pre-aggregate contributions per node, so fewer, larger partitions shuffle less data.
_EDGES_PER_PARTITION = 2_000_000
_CHECKPOINT_INTERVAL = 5
_BASE_NODE_ID = -1


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    shard_edges: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` and its ``score`` after a fixed number of iterations from uniform scores.

    ``edges`` are directed from ``source`` to ``target`` and have a positive ``weight``. A dangling
    node (one with no outgoing edges) distributes its score evenly across all nodes.
    """
    nodes = _index_nodes(edges, shard_edges)
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("edges")).first()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    base_shards = node_count // shard_edges + 1
    num_partitions = _choose_num_partitions(edges, edge_count, shard_edges)

    damped_sum = damping * F.sum(F.col("value") * F.col("share"))
    next_value = F.when(
        F.col("id") == _BASE_NODE_ID, (1 - damped_sum) / node_count
    ).otherwise(damped_sum)
    base_node = edges.sparkSession.range(_BASE_NODE_ID, _BASE_NODE_ID + 1)
    values = base_node.withColumns(
        {"shards": F.lit(base_shards), "value": F.lit(1 / node_count)}
    )
    with (
        materialized(
            _build_direct_transitions(edges, nodes, base_shards)
        ) as direct_transitions,
        cached(
            _build_all_transitions(direct_transitions, base_shards, num_partitions)
        ) as transitions,
    ):
        for remaining in reversed(range(iterations)):
            shard = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1))
            messages = values.select(
                F.col("id").alias("sender"), shard.alias("shard"), "value"
            )
            contributions = transitions.join(messages, ["sender", "shard"]).groupBy(
                "id", "shards"
            )
            values = contributions.agg(next_value.alias("value"))
            if remaining % _CHECKPOINT_INTERVAL == 0:
                values = materialize(values)
    base_score = values.filter(F.col("id") == _BASE_NODE_ID).select("value").scalar()
    score = base_score + F.coalesce("value", F.lit(0.0))
    return nodes.join(values, "id", "left").select("node", score.alias("score"))


def _choose_num_partitions(edges: DataFrame, edge_count: int, shard_edges: int) -> int:
    """Choose the fewest partitions that keep the cores busy and bound the edges per partition."""
    parallelism = min(
        get_shuffle_partitions(edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    return max(
        min(parallelism, edge_count // shard_edges + 1),
        edge_count // _EDGES_PER_PARTITION + 1,
    )


def _index_nodes(edges: DataFrame, shard_edges: int) -> DataFrame:
    """Return each node's outgoing edge statistics and a compact ``id``, materialized to be stable."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.count("weight").alias("edges")
    )
    num_shards = F.floor(F.col("edges") / shard_edges) + 1
    return materialize(
        nodes.withColumns({"shards": num_shards, "id": F.monotonically_increasing_id()})
    )


def _build_direct_transitions(
    edges: DataFrame, nodes: DataFrame, base_shards: int
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``sender`` to each target ``id``.

    The base node receives the full value of every non-dangling node, which determines how much
    score remains to be distributed evenly.
    """
    sender_exprs = ["id AS sender", "shards AS sender_shards"]
    edges_with_source = skew_aware_join(
        edges, nodes.selectExpr("node AS source", *sender_exprs, "outflow"), "source"
    )
    indexed_edges = skew_aware_join(
        edges_with_source, nodes.selectExpr("node AS target", "id", "shards"), "target"
    )
    edge_transitions = indexed_edges.selectExpr(
        "sender", "sender_shards", "id", "shards", "weight / outflow AS share"
    )
    transitions_to_base = nodes.filter("edges > 0").selectExpr(
        *sender_exprs,
        f"{_BASE_NODE_ID} AS id",
        f"{base_shards} AS shards",
        "1D AS share",
    )
    return edge_transitions.unionByName(transitions_to_base)


def _build_all_transitions(
    direct_transitions: DataFrame, base_shards: int, num_partitions: int
) -> DataFrame:
    """Add the transitions from the base node, then partition by sender and shard.

    Every sender's score includes the base score, so the base node's share for a target is the sum
    of that target's incoming shares.
    """
    transitions_from_base = (
        direct_transitions.groupBy("id", "shards")
        .agg(F.sum("share").alias("share"))
        .withColumns(
            {"sender": F.lit(_BASE_NODE_ID), "sender_shards": F.lit(base_shards)}
        )
    )
    return (
        direct_transitions.unionByName(transitions_from_base)
        .withColumn("shard", F.pmod(F.xxhash64("id"), "sender_shards"))
        .drop("sender_shards")
        .repartition(num_partitions, "sender", "shard")
        .sortWithinPartitions("sender", "shard")
    )
