"""k-means with multiple restarts or user-supplied initial centres, neither of which MLlib supports.

All restarts for all values of k share the same table scans, so a full sweep needs no more scans
than its slowest run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from tabwright.functions.draws import SEED
from tabwright.functions.vectors import (
    DISTANCE_DECIMALS,
    minkowski_distance,
    nearest_centre,
    squared_distances,
)
from tabwright.operators.blocks import PointBlock, PointBlocks
from tabwright.runtime import create_local_df

CORESET_ROWS = 16_384
POLISH = 0.1


class Clustering(NamedTuple):
    """Cluster centres, with each cluster's row count and inertia (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray


def assign(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre index and squared distance. Ties after rounding go to the lowest index."""
    sq_distances = squared_distances(vectors, centres)
    nearest = np.rint(sq_distances * 10.0**DISTANCE_DECIMALS).argmin(axis=1)
    return nearest, sq_distances[np.arange(len(vectors)), nearest]


def run_kmeans(
    blocks: PointBlocks,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialisation until the sum of squared centre shifts is at most ``tolerance``.

    An empty cluster keeps its previous centre.
    """
    return _run_lloyd(blocks.reduce, initial_centres, tolerance, max_iterations)


def fit_best_kmeans(
    blocks: PointBlocks,
    k_values: Sequence[int],
    restarts: int = 10,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
    seed: int = SEED,
    coreset_rows: int = CORESET_ROWS,
) -> dict[int, Clustering]:
    """Return the lowest-inertia restart for each k. It has fewer than k clusters only if there are too few points.

    Each restart is initialised with k-means++ and fitted on a weighted sample of ``coreset_rows`` points,
    so few full-table iterations are needed. The best runs are then refined with a tighter tolerance.
    """
    if not blocks.n_rows:
        return {}
    coreset = blocks.coreset(coreset_rows, seed)
    k_per_run = [k for k in k_values for _ in range(restarts)]

    def fit_on_coreset(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["id"].to_pylist()):
            initial_centres = coreset.vector[
                kmeans_plus_plus_init(
                    coreset, k_per_run[run], 2, np.random.default_rng([seed, run])
                )
            ]
            [fitted] = _run_lloyd(
                lambda map_block: map_block(coreset),
                [initial_centres],
                tolerance,
                max_iterations,
            )
            yield pa.record_batch({"run": [run], "centres": [fitted.centres.tolist()]})

    coreset_fits = blocks.spark.range(len(k_per_run)).mapInArrow(
        fit_on_coreset, "run long, centres array<array<double>>"
    )
    runs = run_kmeans(
        blocks,
        [np.array(row.centres) for row in sorted(coreset_fits.collect())],
        tolerance,
        max_iterations,
    )
    best_runs = [
        min(
            runs[start : start + restarts],
            key=lambda run: (not run.sizes.all(), run.inertias.sum()),
        )
        for start in range(0, len(runs), restarts)
    ]
    # Scale the tolerance to the within-cluster variance, so distant outliers don't make it too loose for tight clusters.
    scale = min(1, *[best_run.inertias.sum() / blocks.n_rows for best_run in best_runs])
    refined = run_kmeans(
        blocks,
        [best_run.centres for best_run in best_runs],
        tolerance * POLISH * scale,
        max_iterations,
    )
    return dict(zip(k_values, refined))


def fit_centres(
    blocks: PointBlocks, k: int, coreset_rows: int = CORESET_ROWS, seed: int = SEED
) -> np.ndarray:
    """Return the centres from ``fit_best_kmeans`` for a single k, or an empty array if the table is empty."""
    clusterings = fit_best_kmeans(blocks, [k], seed=seed, coreset_rows=coreset_rows)
    return clusterings[k].centres if clusterings else np.empty((0, 0))


def kmeans_plus_plus_init(
    block: PointBlock, k: int, power: int, rng: np.random.Generator
) -> list[int]:
    """Return indices of up to k distinct points chosen by greedy k-means++, weighted by distance to the ``power``."""
    centre_idx = [rng.choice(len(block.id), p=block.weight / block.weight.sum())]
    costs = squared_distances(block.vector[centre_idx], block.vector)[0] ** (power / 2)
    while len(centre_idx) < k and costs.any():
        weighted_costs = block.weight * costs
        candidates = rng.choice(
            len(costs),
            size=2 + int(math.log(k)),
            p=weighted_costs / weighted_costs.sum(),
        )
        candidate_costs = np.minimum(
            costs,
            squared_distances(block.vector[candidates], block.vector) ** (power / 2),
        )
        best = (candidate_costs @ block.weight).argmin()
        centre_idx.append(candidates[best])
        costs = candidate_costs[best]
    return centre_idx


def label_clusters(
    points: DataFrame, centres: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Assign rows to their nearest centre and number the non-empty clusters by their smallest ``id``.

    Returns the rows with ``cluster``, ``cluster_size`` and their ``distance`` to the cluster's mean,
    and a DataFrame with one row per ``cluster`` and that mean as its ``vector``.
    """
    assigned = points.withColumn("_centre", nearest_centre(centres)["cluster"])
    mean_expr = f"array({', '.join(f'avg(vector[{axis}])' for axis in range(centres.shape[1]))})"
    cluster_stats = (
        assigned.groupBy("_centre")
        .agg(count("*"), expr(mean_expr), F.min("id").alias("first"))
        .collect()
    )
    clusters = create_local_df(
        points.sparkSession,
        [
            (cluster, *row[:3])
            for cluster, row in enumerate(
                sorted(cluster_stats, key=lambda row: row.first)
            )
        ],
        "cluster int, _centre int, cluster_size long, _mean array<double>",
    )
    labelled = assigned.join(broadcast(clusters), "_centre", "left")
    labelled = labelled.withColumn(
        "distance", minkowski_distance("vector", "_mean")
    ).drop("_centre", "_mean")
    return labelled, clusters.select("cluster", col("_mean").alias("vector"))


def _run_lloyd(
    scan: Callable,
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
) -> list[Clustering]:
    """Iterate all runs using shared scans. A converged run takes one more scan to compute its final statistics."""
    centres = dict(enumerate(initial_centres))
    converged = set()
    results = {}
    for iteration in range(max_iterations + 1):
        active_centres = list(centres.values())
        for run, totals in zip(
            list(centres), scan(lambda block: _cluster_totals(block, active_centres))
        ):
            sums = totals[:-2].T
            sizes = totals[-2]
            inertias = totals[-1]
            if run in converged or iteration == max_iterations:
                results[run] = Clustering(
                    centres.pop(run), sizes.astype(np.int64), inertias
                )
                continue
            new_centres = np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres[run]
            )
            if ((new_centres - centres[run]) ** 2).sum() <= tolerance:
                converged.add(run)
            centres[run] = new_centres
        if not centres:
            break
    return [results[run] for run in range(len(initial_centres))]


def _cluster_totals(
    block: PointBlock, centres_per_run: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return one array per run, with a column per cluster holding its coordinate sums, size and inertia."""
    weighted = [*np.ascontiguousarray(block.vector.T) * block.weight, block.weight]
    totals = []
    for centres in centres_per_run:
        nearest, sq_distances = assign(block.vector, centres)
        summands = (*weighted, block.weight * sq_distances)
        totals.append(
            np.array([np.bincount(nearest, terms, len(centres)) for terms in summands])
        )
    return totals
