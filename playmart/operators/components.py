"""Connected components. Each iteration is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join, remap_values
from playmart.sources.scratch import materialize, materialized

_PLAIN_STEPS = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    ``edges`` connect ``a`` and ``b``. In each iteration, every node points to the node with the
    lowest hash among itself and its neighbours, and is contracted into the node two pointers away.
    This shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020), so even a long
    chain converges in a logarithmic number of iterations. The first iterations compare node values
    instead of hashes, which immediately resolves the common case of edges to a component's
    smallest node.
    """
    node_roots = nodes.select("node", F.col("node").alias("root"))
    with ExitStack() as stack:
        for iteration in count():
            canonical_edges = edges.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges = stack.enter_context(materialized(canonical_edges.distinct()))
            if edges.isEmpty():
                break
            neighbours = edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            min_by_hash = F.min(
                F.struct(F.xxhash64(F.lit(iteration), "other"), "other")
            )["other"]
            representative = F.min("other") if iteration < _PLAIN_STEPS else min_by_hash
            pointers = neighbours.groupBy("node").agg(representative.alias("merged"))
            merges = stack.enter_context(
                materialized(remap_values(pointers, "merged", pointers))
            )
            node_roots = remap_values(node_roots, "root", merges)
            edges = remap_values(remap_values(edges, "a", merges), "b", merges)
        node_roots = materialize(node_roots)
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(node_roots, components, "root").drop("root")
