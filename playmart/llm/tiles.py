"""Tiled candidate verification, using a matrix product for all intersections between two slices."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import flatten_list_array, sorted_unique

# A set can be assigned to the left side of a tile, the right side, or both.
LEFT, RIGHT, BOTH = 1, 2, 3

# Target tokens per slice. Each set adds a fixed overhead, which also bounds the sets per slice.
SLICE_TOKENS = 2**18
_TOKENS_PER_SET = 2**9
_COLUMN_BATCH_SIZE = 2**12


def required_slice_count(size: Column) -> Column:
    """Return an aggregate of the number of slices needed for these set sizes, ignoring nulls."""
    return F.least(F.ceil(F.sum(size + _TOKENS_PER_SET) / SLICE_TOKENS), F.count(size))


def verify_tiles(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the edges ``a``, ``b`` between each tile's sides that meet the Jaccard ``threshold``.

    With ``spanning``, return only enough edges to preserve the connected components.

    ``assignments`` maps each ``node`` to a ``tile`` and a ``side``. ``sets`` has each node's
    ``size`` and the ``tokens`` it shares with at least one other set.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.not_equal(tile["side"], other_side))
            for other_side in (RIGHT, LEFT)
        )
        intersection = _compute_intersection_sizes(left["tokens"], right["tokens"])
        union = (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection
        )
        rows, columns = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        a = left["node"].to_numpy()[rows]
        b = right["node"].to_numpy()[columns]
        if spanning:
            a, b = _to_star_edges(a, b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    tile_sets = assignments.join(sets.select("node", "size", "tokens"), "node")
    return tile_sets.groupBy("tile").applyInArrow(verify_tile, "a bigint, b bigint")


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    sides = [flatten_list_array(left), flatten_list_array(right)]
    common_tokens = np.intersect1d(
        *(sorted_unique(tokens) for tokens, _ in sides), assume_unique=True
    )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_tokens), _COLUMN_BATCH_SIZE):
        columns = common_tokens[start : start + _COLUMN_BATCH_SIZE]
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, columns) for side in sides
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes


def _build_incidence_matrix(
    tokens: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix with a row per set and a column per token in the sorted ``columns``."""
    token_indices = np.flatnonzero((tokens >= columns[0]) & (tokens <= columns[-1]))
    column_indices = np.searchsorted(columns, tokens[token_indices])
    is_match = columns[column_indices] == tokens[token_indices]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[
        np.searchsorted(offsets, token_indices[is_match], "right") - 1,
        column_indices[is_match],
    ] = 1
    return matrix


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots]
