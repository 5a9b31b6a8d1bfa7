"""Hill climbing, simulated annealing and genetic search over integer angles.

Scoring requires a full table scan, so every search scores settings in batches. The genetic search
scores one generation per scan. Hill climbing and annealing are inherently sequential, so they
speculatively score the most likely upcoming proposals and then read the scores from the cache. This
produces exactly the same steps as scoring one proposal at a time, in only a few dozen scans.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tabwright.functions.draws import SEED
from tabwright.operators.objective import PERIOD, ScoreCache, Setting

LOOKAHEAD = 1_024
RECENT_STEPS = 40


class SearchStep(NamedTuple):
    """One proposal in a local search. Step 0 is the initial setting."""

    setting: Setting
    score: float
    accepted: bool
    best_score: float
    temperature: float | None = None
    draw: float | None = None


class Individual(NamedTuple):
    """One member of a generation. ``mutated`` is a 1-based gene position. The first generation has no parents."""

    setting: Setting
    score: float
    parent_a: int | None = None
    parent_b: int | None = None
    cut: int | None = None
    mutated: int | None = None


def hill_climb(
    cache: ScoreCache,
    start: Setting,
    steps: int = 2_000,
    patience: int = 500,
    step_size: int = 10,
    seed: int = SEED,
) -> list[SearchStep]:
    """Perturb each angle by up to ``step_size`` and accept only strict improvements.

    Stops early after ``patience`` consecutive rejections.
    """
    moves = (
        np.random.default_rng(seed)
        .integers(-step_size, step_size + 1, (steps, len(start)))
        .tolist()
    )
    history, rejections = [], 0
    for step in _walk(cache, start, moves, np.zeros(steps), lambda _, delta: delta > 0):
        history.append(step)
        rejections = 0 if step.accepted else rejections + 1
        if rejections == patience:
            break
    return history


def anneal(
    cache: ScoreCache,
    start: Setting,
    steps: int = 2_000,
    temperature: float = 100.0,
    cooling_rate: float = 0.99,
    step_size: int = 10,
    seed: int = SEED,
) -> list[SearchStep]:
    """Propose moves like ``hill_climb``, but accept worse scores with a probability that decays with temperature."""
    rng = np.random.default_rng(seed)
    moves = rng.integers(-step_size, step_size + 1, (steps, len(start))).tolist()
    temps = [temperature * cooling_rate**step for step in range(steps)]
    draws = rng.random(steps).tolist()

    def should_accept(step: int, delta: float) -> bool:
        return delta >= 0 or draws[step] < math.exp(delta / temps[step])

    first, *rest = _walk(
        cache, start, moves, np.multiply(temps, np.log(draws)), should_accept
    )
    return [
        first,
        *[
            step._replace(temperature=temp, draw=draw)
            for step, temp, draw in zip(rest, temps, draws)
        ],
    ]


def genetic_search(
    cache: ScoreCache,
    pop_size: int = 500,
    generations: int = 100,
    tournament_size: int = 5,
    mutation_rate: float = 0.1,
    seed: int = SEED,
) -> list[list[Individual]]:
    """Run a genetic algorithm with tournament selection, one-point crossover and random-reset mutation."""
    rng = np.random.default_rng(seed)
    n_genes = len(cache.objective.angles)

    def score_population(genes: np.ndarray, *lineage: list) -> list[Individual]:
        settings = list(map(tuple, genes.tolist()))
        cache.fetch(settings)
        return [
            Individual(setting, cache.known[setting], *origin)
            for setting, *origin in zip(settings, *lineage)
        ]

    genes = rng.integers(PERIOD, size=(pop_size, n_genes))
    history = [score_population(genes)]
    for _ in range(generations):
        scores = np.array([individual.score for individual in history[-1]])
        candidates = np.array(
            [
                rng.choice(pop_size, tournament_size, replace=False)
                for _ in range(2 * pop_size)
            ]
        )
        parent_a, parent_b = candidates[
            np.arange(2 * pop_size), scores[candidates].argmax(axis=1)
        ].reshape(2, pop_size)
        cut_points = rng.integers(1, n_genes, pop_size)
        genes = np.where(
            np.arange(n_genes) < cut_points[:, None], genes[parent_a], genes[parent_b]
        )
        mutation_mask = rng.random(pop_size) < mutation_rate
        positions = rng.integers(n_genes, size=pop_size)
        genes[mutation_mask, positions[mutation_mask]] = rng.integers(
            PERIOD, size=np.count_nonzero(mutation_mask)
        )
        mutated = np.where(mutation_mask, positions + 1, None)
        history.append(
            score_population(
                genes,
                parent_a.tolist(),
                parent_b.tolist(),
                cut_points.tolist(),
                mutated.tolist(),
            )
        )
    return history


def _walk(
    cache: ScoreCache,
    start: Setting,
    moves: list,
    thresholds: np.ndarray,
    should_accept: Callable[[int, float], bool],
) -> Iterator[SearchStep]:
    """Run a local search over pre-sampled moves.

    ``thresholds`` holds the score delta needed to accept each step and is used only for prefetching.
    """
    current, deltas = tuple(start), []
    cache.fetch([current])
    best_score = cache.known[current]
    yield SearchStep(current, best_score, True, best_score)
    for step, move in enumerate(moves):
        proposal = _apply_move(current, move)
        if proposal not in cache.known:
            cache.fetch(
                _predict_proposals(
                    current, moves[step:], thresholds[step:], deltas[-RECENT_STEPS:]
                )
            )
        score = cache.known[proposal]
        deltas.append(score - cache.known[current])
        accepted = should_accept(step, deltas[-1])
        best_score = max(best_score, score)
        yield SearchStep(proposal, score, accepted, best_score)
        current = proposal if accepted else current


def _predict_proposals(
    current: Setting, moves: list, thresholds: np.ndarray, deltas: Sequence[float]
) -> list[Setting]:
    """Return the most likely upcoming proposals, estimating acceptance probabilities from recent score deltas."""
    n_above_threshold = len(deltas) - np.searchsorted(
        np.sort(deltas), thresholds, side="right"
    )
    accept_probs = ((n_above_threshold + 0.1) / (len(deltas) + 0.2)).tolist()
    frontier, proposals = [(-1.0, 0, current)], []
    while frontier and len(proposals) < LOOKAHEAD:
        neg_prob, step, state = heapq.heappop(frontier)
        proposals.append(_apply_move(state, moves[step]))
        if step + 1 < len(moves):
            heapq.heappush(
                frontier, (neg_prob * accept_probs[step], step + 1, proposals[-1])
            )
            heapq.heappush(
                frontier, (neg_prob * (1 - accept_probs[step]), step + 1, state)
            )
    return proposals


def _apply_move(setting: Setting, move: Sequence[int]) -> Setting:
    return tuple((angle + shift) % PERIOD for angle, shift in zip(setting, move))
