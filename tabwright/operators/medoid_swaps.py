"""Swap-based k-medoids (PAM; Kaufman and Rousseeuw, 1990) using linear-time passes.

Every row is a swap candidate. Candidates are first scored against a bounded weighted sample, and the
best are then evaluated exactly against the full table. A swap is only applied after exact evaluation.
When the shortlist has no improving swap left, all rows are rescored. Every score has an error bound,
and the sample and shortlist grow until those bounds rule out every excluded row.
"""

from __future__ import annotations

import functools
from itertools import product

import numpy as np

from tabwright.functions.draws import SEED
from tabwright.functions.vectors import euclidean_distances, steps
from tabwright.operators.blocks import PointBlock, PointBlocks, lowest, merge_lowest
from tabwright.operators.kmeans import assign, kmeans_plus_plus_init
from tabwright.operators.medoids import Medoids, cluster_costs

START_ROWS = 4_096
SCREEN_ROWS = 8_192
SHORTLIST_PER_MEDOID = 16
STANDARD_ERRORS = 4


def fit_swap_medoids(
    blocks: PointBlocks,
    k: int,
    tolerance: float = 0.001,
    max_gain: float = 0.01,
    max_iterations: int = 300,
    seed: int = SEED,
) -> Medoids:
    """Fit up to k distinct medoids, sorted by id, such that no swap cuts total distance by the fraction ``max_gain``.

    The search stops when no shortlisted swap improves the cost by the fraction ``tolerance`` and every
    other swap is at least ``STANDARD_ERRORS`` standard errors short of ``max_gain``. The required sample
    size depends on the spread of the data, not on the row count.
    """
    if not blocks.n_rows:
        return Medoids(
            np.empty(0, dtype=np.int64),
            np.empty((0, 0)),
            np.empty(0, dtype=np.int64),
            np.empty(0),
        )
    ids, centres = _init_medoids(
        blocks.coreset(START_ROWS, seed), k, np.random.default_rng(seed)
    )
    sizes, costs = blocks.reduce(functools.partial(cluster_costs, centres=centres))
    n_swaps, shortlist, size_factor = 0, None, 1
    for iteration in range(max_iterations):
        if not costs.any():
            break
        if shortlist is None:
            n_swaps = 0
            shortlist = _select_swap_candidates(
                blocks, centres, sizes, costs, size_factor, seed + 1 + iteration
            )
        excluded_bound, candidate_ids, candidates = shortlist
        deltas = blocks.reduce(
            functools.partial(
                _compute_swap_deltas, candidates=candidates, centres=centres
            )
        )
        swap_in, swap_out = np.unravel_index(deltas.argmin(), deltas.shape)
        if deltas[swap_in, swap_out] < -tolerance * costs.sum():
            ids[swap_out], centres[swap_out], n_swaps = (
                candidate_ids[swap_in],
                candidates[swap_in],
                n_swaps + 1,
            )
            sizes, costs = blocks.reduce(
                functools.partial(cluster_costs, centres=centres)
            )
        elif n_swaps:
            shortlist = None
        elif excluded_bound < -max_gain * costs.sum():
            shortlist, size_factor = None, 2 * size_factor
        else:
            break
    sort_idx = np.argsort(ids)
    return Medoids(
        ids[sort_idx],
        centres[sort_idx],
        sizes[sort_idx].astype(np.int64),
        costs[sort_idx],
    )


def _init_medoids(
    sample: PointBlock, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Choose initial medoids by distance-weighted sampling, then swap within the sample until the cost converges."""
    medoid_idx = kmeans_plus_plus_init(sample, k, 1, rng)
    improved = True
    while improved:
        improved = False
        for batch in np.array_split(np.arange(len(sample.id)), min(8, len(sample.id))):
            deltas = _compute_swap_deltas(
                sample, sample.vector[batch], sample.vector[medoid_idx]
            )
            swap_in, swap_out = np.unravel_index(deltas.argmin(), deltas.shape)
            if (
                deltas[swap_in, swap_out]
                < -1e-6 * cluster_costs(sample, sample.vector[medoid_idx])[1].sum()
                < 0
            ):
                medoid_idx[swap_out], improved = batch[swap_in], True
    return sample.id[medoid_idx], sample.vector[medoid_idx]


def _select_swap_candidates(
    blocks: PointBlocks,
    centres: np.ndarray,
    sizes: np.ndarray,
    costs: np.ndarray,
    size_factor: int,
    seed: int,
) -> tuple:
    """Return a lower bound on the cost delta of any excluded row, and the ids and vectors of the swap candidates.

    Each medoid's candidates are the rows with the best estimated deltas and those with the lowest bounds.
    Sampling favours distant rows and small clusters, where a swap can have the most effect.
    """

    def compute_importance(block: PointBlock) -> np.ndarray:
        nearest, sq_distances = assign(block.vector, centres)
        return np.sqrt(sq_distances) / costs.sum() + 1 / (len(centres) * sizes[nearest])

    raw_sample, inclusion_prob = blocks.sample(
        size_factor * SCREEN_ROWS, compute_importance, seed
    )
    sample = raw_sample._replace(weight=raw_sample.weight / inclusion_prob)
    top_n = size_factor * SHORTLIST_PER_MEDOID
    # An estimate's variance is the sum of its squared terms under these weights. Rows sampled with probability 1 add none.
    variance_sample = sample._replace(
        weight=(1 - inclusion_prob) * sample.weight**2
    ).take(inclusion_prob < 1)

    def score_candidates(block: PointBlock) -> list:
        candidates = block.vector.astype(np.float32)
        deltas = _compute_swap_deltas(sample, candidates, centres)
        bounds = deltas - STANDARD_ERRORS * np.sqrt(
            _compute_swap_deltas(variance_sample, candidates, centres, squared=True)
        )
        return [
            lowest(top_n, scores, block.id, block.vector)
            for scores in (*bounds.T, *deltas.T)
        ]

    shortlists = blocks.reduce(
        score_candidates,
        lambda *partials: [merge_lowest(top_n, *pair) for pair in zip(*partials)],
    )
    excluded_bound = min(
        (
            bounds[-1]
            for bounds, _, _ in shortlists[: len(centres)]
            if len(bounds) == top_n
        ),
        default=0.0,
    )
    _, ids, vectors = map(np.concatenate, zip(*shortlists))
    ids, unique_idx = np.unique(ids, return_index=True)
    return excluded_bound, ids, vectors[unique_idx]


def _compute_swap_deltas(
    block: PointBlock,
    candidates: np.ndarray,
    centres: np.ndarray,
    squared: bool = False,
) -> np.ndarray:
    """Return the change in the block's total distance when each candidate (row) replaces each medoid (column).

    All k deltas are computed at once from each point's two nearest medoids (Schubert and Rousseeuw, 2019).
    The arithmetic uses the dtype of ``candidates``. With ``squared``, each point's delta is squared before summing.
    """
    centre_distances = np.column_stack(
        [euclidean_distances(block.vector, centres), np.full(len(block.id), np.inf)]
    )
    nearest_dist, second_dist = np.partition(centre_distances, 1, axis=1)[:, :2].T
    membership = (
        np.eye(len(centres))[centre_distances.argmin(axis=1)] * block.weight[:, None]
    )
    vectors, weights, nearest_dist, max_losses, membership = (
        values.astype(candidates.dtype)
        for values in (
            block.vector,
            block.weight,
            nearest_dist,
            second_dist - nearest_dist,
            membership,
        )
    )
    deltas = np.zeros((len(candidates), len(centres)))
    for batch, rows in product(steps(len(candidates)), steps(len(vectors))):
        diffs = euclidean_distances(candidates[batch], vectors[rows])
        diffs -= nearest_dist[rows]
        gains = np.minimum(diffs, 0)
        diffs -= gains
        losses = np.minimum(diffs, max_losses[rows], out=diffs)
        if squared:
            gains *= gains
            losses *= losses
        deltas[batch] += (gains @ weights[rows])[:, None] + losses @ membership[rows]
    return deltas
