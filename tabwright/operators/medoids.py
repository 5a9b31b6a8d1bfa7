"""Exact alternating k-medoids using linear-time passes.

A row's cost (its total distance to a cluster) is a convex function of its position. One pass computes
the value, gradient and a curvature lower bound of that function at an anchor point, which gives a
lower bound on every row's cost. Only rows that the bound cannot prune are evaluated exactly, in small
batches per pass, until none remain. No other pairwise distances are computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import broadcast

from tabwright.functions.draws import SEED
from tabwright.functions.vectors import euclidean_distances
from tabwright.operators.blocks import (
    PointBlock,
    PointBlocks,
    add,
    lowest,
    merge_lowest,
)
from tabwright.operators.kmeans import assign
from tabwright.operators.ordering import top_k
from tabwright.runtime import create_local_df

GUIDE_SAMPLE_ROWS = 2_048
INITIAL_BATCH_SIZE = 16
MAX_BATCH_SIZE = 1_024
# The curvature lower bound is tightest for rows at about these distances from the anchor.
CURVATURE_RADII = np.array([0.125, 0.5, 2.0, 8.0])
# Costs within this relative tolerance differ only because of floating-point summation order.
COST_TOLERANCE = 1e-12


class Medoids(NamedTuple):
    """Each cluster's medoid, row count and cost (sum of distances to the medoid)."""

    ids: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


class _MedoidCandidate(NamedTuple):
    cost: float
    id: int
    vector: np.ndarray


def fit_alternating_medoids(
    blocks: PointBlocks, k_values: Sequence[int], max_iterations: int = 300
) -> dict[int, Medoids]:
    """Fit k-medoids for each k that does not exceed the row count, sharing table scans across runs.

    Each run starts from the k most central rows, then alternates between assigning rows to the nearest
    medoid and moving each medoid to its cluster's most central row. Ties go to the smaller id.
    """
    k_values = [k for k in k_values if k <= blocks.n_rows]
    if not k_values:
        return {}
    raw_sample, inclusion_prob = blocks.sample(GUIDE_SAMPLE_ROWS, lambda block: 1, SEED)
    sample = raw_sample._replace(weight=raw_sample.weight / inclusion_prob)
    initial_medoids = _find_most_central_rows(blocks, sample, max(k_values))
    medoids, active = {k: initial_medoids[:k] for k in k_values}, k_values
    for _ in range(max_iterations):
        candidates = _search_clusters(
            blocks, sample, {k: _stack_vectors(medoids[k]) for k in active}
        )
        updates = {
            key: best[0]
            for key, best in candidates.items()
            if best and best[0].id != medoids[key[0]][key[1]].id
        }
        for (k, cluster), row in updates.items():
            medoids[k][cluster] = row
        if not (active := sorted({k for k, _ in updates})):
            break
    centres = [_stack_vectors(medoids[k]) for k in k_values]
    totals = blocks.reduce(
        lambda block: [cluster_costs(block, run_centres) for run_centres in centres]
    )
    return {
        k: Medoids(
            np.array([row.id for row in medoids[k]]),
            run_centres,
            sizes.astype(np.int64),
            costs,
        )
        for k, run_centres, (sizes, costs) in zip(k_values, centres, totals)
    }


def cluster_costs(block: PointBlock, centres: np.ndarray) -> np.ndarray:
    """Return a (2, k) array of cluster sizes and summed Euclidean distances to each centre."""
    nearest = assign(block.vector, centres)[0]
    distances = np.linalg.norm(block.vector - centres[nearest], axis=1)
    return np.array(
        [
            np.bincount(nearest, terms, len(centres))
            for terms in (block.weight, block.weight * distances)
        ]
    )


def _stack_vectors(rows: Sequence[_MedoidCandidate]) -> np.ndarray:
    return np.array([row.vector for row in rows])


def _sort_by_cost(rows: Sequence[_MedoidCandidate]) -> list[_MedoidCandidate]:
    """Sort candidates by cost, breaking ties within ``COST_TOLERANCE`` by id."""
    tie_cost, keyed = -np.inf, []
    for row in sorted(rows, key=lambda row: row.cost):
        tie_cost = row.cost if row.cost > tie_cost * (1 + COST_TOLERANCE) else tie_cost
        keyed.append((tie_cost, row.id, row))
    return [row for _, _, row in sorted(keyed)]


def _find_most_central_rows(
    blocks: PointBlocks, sample: PointBlock, count: int
) -> list[_MedoidCandidate]:
    """Return the rows with the lowest total distance to all rows. Duplicate points count as separate rows."""
    [points] = _search_clusters(blocks, sample, {1: sample.vector[:1]}, count).values()
    central_rows = [(slot, point.vector.tolist()) for slot, point in enumerate(points)]
    central_df = broadcast(
        create_local_df(blocks.spark, central_rows, "slot int, vector array<double>")
    )
    matched_df = blocks.points.join(central_df, "vector")
    return _sort_by_cost(
        [
            points[row.slot]._replace(id=row.id)
            for row in top_k(matched_df, count, ["id"], ["slot"]).collect()
        ]
    )


def _search_clusters(
    blocks: PointBlocks,
    sample: PointBlock,
    centres: dict[int, np.ndarray],
    count: int = 1,
) -> dict:
    """Return the ``count`` most central points of each cluster, keyed by ``(k, cluster)``."""
    searches = {}
    for k, run_centres in centres.items():
        nearest = assign(sample.vector, run_centres)[0]
        for cluster, centre in enumerate(run_centres):
            searches[k, cluster] = _MedoidSearch(
                _approx_geometric_median(sample.take(nearest == cluster), centre), count
            )

    active = searches
    while active:

        def compute_partials(block: PointBlock) -> list:
            nearest = {
                k: assign(block.vector, centres[k])[0] for k in {k for k, _ in active}
            }
            return [
                search.measure(block.take(nearest[k] == cluster))
                for (k, cluster), search in active.items()
            ]

        def merge_partials(left: list, right: list) -> list:
            pairs = zip(active.values(), left, right)
            return [
                (add(a[0], b[0]), merge_lowest(search.batch, a[1], b[1]))
                for search, a, b in pairs
            ]

        results = zip(active.items(), blocks.reduce(compute_partials, merge_partials))
        active = {
            key: search for (key, search), result in results if search.advance(*result)
        }
    return {key: search.costed[:count] for key, search in searches.items()}


def _approx_geometric_median(members: PointBlock, fallback: np.ndarray) -> np.ndarray:
    """Run a few Weiszfeld iterations on sampled members. A poor estimate adds passes but does not affect correctness."""
    if not len(members.id):
        return fallback
    median = np.average(members.vector, axis=0, weights=members.weight)
    for _ in range(8):
        distances = np.maximum(np.linalg.norm(members.vector - median, axis=1), 1e-9)
        median = np.average(members.vector, axis=0, weights=members.weight / distances)
    return median


class _CostBound(NamedTuple):
    """Lower bound on a cluster's cost around an anchor. Fields are sums over members, so they add across blocks.

    Moving from the anchor by ``d`` changes the distance ``r`` to a member by at least the dot product of
    its gradient with ``d``, plus the squared perpendicular component of ``d`` divided by ``2 * (r + |d|)``.
    """

    cost: float
    slope: np.ndarray
    curvature: np.ndarray
    weight_at_anchor: float
    pull: float

    @classmethod
    def of(cls, offsets: np.ndarray, weights: np.ndarray) -> _CostBound:
        distances = _lengths(offsets)
        nonzero = distances > 0
        weight_at_anchor = weights[distances == 0].sum()
        weights, distances, directions = (
            weights[nonzero],
            distances[nonzero],
            offsets[nonzero] / distances[nonzero, None],
        )
        curvature_weights = weights / (distances + CURVATURE_RADII[:, None])
        identity = np.eye(offsets.shape[1])
        curvature = np.array(
            [
                w.sum() * identity - (directions.T * w) @ directions
                for w in curvature_weights
            ]
        )
        return cls(
            weights @ distances,
            -weights @ directions,
            curvature,
            weight_at_anchor,
            (weights / distances).sum(),
        )

    def floors(self, offsets: np.ndarray) -> np.ndarray:
        """Return a lower bound on the total distance at each offset from the anchor."""
        distances = _lengths(offsets)
        damping = CURVATURE_RADII[:, None] / np.maximum(
            distances, CURVATURE_RADII[:, None]
        )
        curvature_term = (
            np.einsum("rni,ni->rn", offsets @ self.curvature, offsets) * damping
        ).max(axis=0)
        return (
            self.cost
            + offsets @ self.slope
            + self.weight_at_anchor * distances
            + curvature_term / 2
        )


@dataclass
class _MedoidSearch:
    """Medoid search state for one cluster. ``measure`` runs in tasks; ``advance`` runs on the driver between passes."""

    anchor: np.ndarray
    count: int
    bounds: list[tuple[np.ndarray, _CostBound]] = field(default_factory=list)
    costed: list[_MedoidCandidate] = field(default_factory=list)
    seen: list[int] = field(default_factory=list)
    waiting: list[tuple[int, np.ndarray]] = field(default_factory=list)

    @property
    def batch(self) -> int:
        """Maximum size of the next shortlist. Grows exponentially, up to a cap, while unpruned candidates remain."""
        return self.count + min(INITIAL_BATCH_SIZE << len(self.bounds), MAX_BATCH_SIZE)

    def measure(self, members: PointBlock) -> tuple[list, list]:
        """Return partial sums for the anchor's bound and the pending candidates' costs, and a shortlist of unseen rows."""
        offsets = members.vector - self.anchor
        pending = np.reshape(
            [vector - self.anchor for _, vector in self.waiting], (-1, len(self.anchor))
        )
        sums = [
            list(_CostBound.of(offsets, members.weight)),
            euclidean_distances(pending, offsets) @ members.weight,
        ]
        unseen = members.take(~np.isin(members.id, self.seen))
        if self.bounds:
            scores = np.max(
                [bound.floors(unseen.vector - anchor) for anchor, bound in self.bounds],
                axis=0,
            )
        else:
            scores = _lengths(offsets)
        return sums, lowest(self.batch, scores, unseen.id, unseen.vector)

    def advance(self, sums: list, shortlist: list) -> bool:
        """Update the state with one pass's results and return whether any candidates still need evaluating."""
        bound, costs, (lower_bounds, ids, vectors) = (
            _CostBound(*sums[0]),
            sums[1],
            shortlist,
        )
        self.costed = _sort_by_cost(
            [
                *self.costed,
                *[
                    _MedoidCandidate(cost, *row)
                    for cost, row in zip(costs, self.waiting)
                ],
            ]
        )
        del self.costed[self.count :]
        cutoff = (
            self.costed[-1].cost * (1 + 100 * COST_TOLERANCE)
            if len(self.costed) == self.count
            else np.inf
        )
        self.waiting = list(
            zip(ids[lower_bounds <= cutoff].tolist(), vectors[lower_bounds <= cutoff])
        )
        self.seen += [row_id for row_id, _ in self.waiting]

        self.bounds.append((self.anchor, bound))
        if self.costed and self.costed[0].cost < bound.cost * (1 - COST_TOLERANCE):
            self.anchor = self.costed[0].vector
        elif bound.pull:
            self.anchor = self.anchor - bound.slope / bound.pull
        return bool(self.waiting)


def _lengths(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
