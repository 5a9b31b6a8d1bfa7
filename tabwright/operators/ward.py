"""Scalable Ward hierarchical clustering (Ward, 1963), truncated to the top of the dendrogram.

The lowest merges combine near-identical rows and have little effect on the top of the tree. A few
k-means iterations therefore group all rows into microclusters, which are then merged exactly using
their counts and centroids. If the variance within the microclusters is too large, their number is increased.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabwright.functions.draws import SEED
from tabwright.functions.vectors import squared_distances, steps, to_matrix
from tabwright.operators.blocks import PointBlock, PointBlocks
from tabwright.runtime import create_local_df

logger = logging.getLogger(__name__)

DEFAULT_MICROCLUSTERS = 2_500
MAX_MICROCLUSTERS = 40_000
REFINEMENT_ITERATIONS = 2
NODE_SCHEMA = "node int, left_node int, right_node int, height double, n_rows long, centre array<double>"


class WardTree(NamedTuple):
    """A truncated Ward dendrogram.

    ``nodes`` lists the leaves, then the merges by increasing height. ``labels`` maps each ``id`` to its
    ``leaf``. ``loss`` is the fraction of the leaves' sum of squared errors (SSE) that lies within
    microclusters. The tree is exact when it is 0.
    """

    nodes: DataFrame
    labels: DataFrame
    loss: float


def build_ward_tree(
    points: DataFrame,
    n_leaves: int = 12,
    n_microclusters: int = DEFAULT_MICROCLUSTERS,
    max_loss: float = 0.2,
    seed: int = SEED,
) -> WardTree:
    """Cluster the points into ``n_leaves`` leaf clusters and build the merge tree above them.

    ``n_microclusters`` is doubled until ``loss`` is at most ``max_loss``. Merging is quadratic in that
    count, so doubling stops at ``MAX_MICROCLUSTERS`` and a warning is logged if the loss is still too high.
    """
    spark = points.sparkSession
    with PointBlocks(points) as blocks:
        if not blocks.n_rows:
            return WardTree(
                create_local_df(spark, [], NODE_SCHEMA),
                points.select("id", lit(0).alias("leaf")),
                0.0,
            )
        while True:
            sites, non_empty, sizes, centres, micro_sse = _build_microclusters(
                blocks, n_microclusters, seed
            )
            assignments, merges, leaf_sse = (
                np.arange(len(sizes)),
                _iter_ward_merges(sizes, centres),
                micro_sse,
            )
            for _ in range(len(sizes) - n_leaves):
                target, source, height = next(merges)
                assignments[assignments == source], leaf_sse = (
                    target,
                    leaf_sse + height**2 / 2,
                )
            loss, n_microclusters = micro_sse / (leaf_sse or 1), 2 * n_microclusters
            if loss <= max_loss or n_microclusters > MAX_MICROCLUSTERS:
                break
    if loss > max_loss:
        logger.warning(
            "%d summaries hide %.0f%% of the spread within the leaves",
            len(sizes),
            100 * loss,
        )

    cluster_indices = np.unique(assignments)
    site_to_leaf = np.zeros(len(sites), dtype=np.int32)
    site_to_leaf[non_empty] = np.searchsorted(cluster_indices, assignments)
    node_ids = {index: node for node, index in enumerate(cluster_indices)}
    nodes = [
        (node, None, None, None, int(sizes[index]), centres[index].tolist())
        for index, node in node_ids.items()
    ]
    for target, source, height in merges:
        children = sorted([node_ids[target], node_ids[source]])
        node_ids[target] = len(nodes)
        nodes.append(
            (
                len(nodes),
                *children,
                height,
                int(sizes[target]),
                centres[target].tolist(),
            )
        )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = site_to_leaf[
                _find_nearest_centroid(to_matrix(batch["vector"]), sites)
            ]
            yield pa.record_batch({"id": batch["id"], "leaf": leaf})

    labels = points.selectExpr("bigint(id) AS id", "vector").mapInArrow(
        assign_leaves, "id long, leaf int"
    )
    return WardTree(create_local_df(spark, nodes, NODE_SCHEMA), labels, loss)


def _build_microclusters(blocks: PointBlocks, n_microclusters: int, seed: int) -> tuple:
    """Build microclusters with k-means.

    Returns the centroids used for the last assignment (``sites``), a mask of the non-empty clusters,
    those clusters' row counts and means, and the total SSE about the means.
    """
    centres = blocks.coreset(n_microclusters, seed).vector
    for _ in range(REFINEMENT_ITERATIONS + 1):
        sites = centres
        totals = blocks.reduce(partial(_compute_centroid_stats, sites))
        non_empty = totals[0] > 0
        sizes = totals[0, non_empty]
        shifts = (totals[2:, non_empty] / totals[0, non_empty]).T
        centres = sites[non_empty] + shifts
        sse = float(totals[1].sum() - sizes @ (shifts**2).sum(axis=1))
        if not shifts.any():
            break
    return sites, non_empty, sizes, centres, sse


def _compute_centroid_stats(sites: np.ndarray, block: PointBlock) -> np.ndarray:
    """Return one column per centroid: its row count, sum of squared distances and sum of offsets per axis."""
    nearest = _find_nearest_centroid(block.vector, sites)
    offsets = block.vector - sites[nearest]
    summands = (1, (offsets**2).sum(axis=1), *offsets.T)
    return np.array(
        [np.bincount(nearest, terms * block.weight, len(sites)) for terms in summands]
    )


def _find_nearest_centroid(vectors: np.ndarray, sites: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            squared_distances(vectors[rows], sites).argmin(axis=1)
            for rows in steps(len(vectors))
        ]
    )


def _iter_ward_merges(
    sizes: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Repeatedly merge the lowest-cost pair in place, yielding the target index, source index and merge height.

    A merge never brings a cluster closer to a third one, so nearest neighbours are recomputed only
    for clusters whose nearest neighbour was part of the merge.
    """
    active = np.ones(len(sizes), dtype=bool)
    nearest = np.zeros(len(sizes), dtype=int)
    costs = np.zeros(len(sizes))

    def update_nearest(index: int) -> None:
        offsets = centres - centres[index]
        merge_costs = (
            2
            * sizes
            * sizes[index]
            / (sizes + sizes[index])
            * np.einsum("ij,ij->i", offsets, offsets)
        )
        merge_costs[~active] = merge_costs[index] = np.inf
        nearest[index], costs[index] = merge_costs.argmin(), merge_costs.min()

    for index in range(len(sizes)):
        update_nearest(index)
    for _ in range(len(sizes) - 1):
        target = int(costs.argmin())
        source = int(nearest[target])
        height = float(np.sqrt(costs[target]))
        centres[target] = np.average(
            centres[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        active[source], costs[source] = False, np.inf
        for index in np.flatnonzero(
            active & ((nearest == target) | (nearest == source))
        ):
            update_nearest(index)
        yield target, source, height
