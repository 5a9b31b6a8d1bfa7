"""NumPy routines for neighbour join tasks: KD-tree partitioning and k-nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabwright.functions.vectors import DISTANCE_DECIMALS, squared_distances

TILE_ROWS = 1_024
QUERIES_PER_STEP = 8_192
# Memory per batch grows with the number of (query, tile) pairs, so larger blocks use smaller batches.
TILE_PAIRS_PER_STEP = 500_000
# Each query searches its nearest tile, then the next few, then the rest, tightening its bound after each stage.
WAVE_ENDS = (1, 4)
# Rows within this margin of the k-th nearest distance can still tie with it after rounding.
TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS


class KDTree(NamedTuple):
    """Array-backed KD-tree. Node ``i`` has children ``left[i]`` and ``left[i] + 1``; ``left`` is -1 for leaves."""

    axes: np.ndarray
    cuts: np.ndarray
    left: np.ndarray

    def locate(self, roots: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point, descending from that point's root."""
        nodes = roots.copy()
        while (active_rows := np.flatnonzero(self.left[nodes] >= 0)).size:
            parents = nodes[active_rows]
            nodes[active_rows] = self.left[parents] + (
                points[active_rows, self.axes[parents]] > self.cuts[parents]
            )
        return nodes

    def enclose(self, lower: np.ndarray, upper: np.ndarray) -> None:
        """Propagate the leaf bounding boxes up to the internal nodes, in place."""
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            lower[node], upper[node] = lower[children].min(axis=0), upper[children].max(
                axis=0
            )

    def regions(
        self, root_lower: np.ndarray, root_upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each node's region, given the bounding box of a single root."""
        lower, upper = (
            np.tile(corner, (len(self.left), 1)) for corner in (root_lower, root_upper)
        )
        for node in np.flatnonzero(self.left >= 0):
            children = [self.left[node], self.left[node] + 1]
            axis = self.axes[node]
            lower[children], upper[children] = lower[node], upper[node]
            upper[children[0], axis] = lower[children[1], axis] = self.cuts[node]
        return lower, upper

    def within(
        self,
        lower: np.ndarray,
        upper: np.ndarray,
        roots: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        order: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs where the leaf's box is within the point's radius, sorted by point index."""
        stack = [(np.arange(len(points)), roots)]
        matches = [np.empty((2, 0), dtype=np.int64)]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > QUERIES_PER_STEP:
                stack.append((rows[QUERIES_PER_STEP:], nodes[QUERIES_PER_STEP:]))
                rows = rows[:QUERIES_PER_STEP]
                nodes = nodes[:QUERIES_PER_STEP]
            elif not rows.size:
                continue
            box_powers = _box_distance_powers(
                lower[nodes].T, upper[nodes].T, points[rows].T, order
            )
            in_range = (
                box_powers <= (radii[rows] + TIE_MARGIN) ** order
            ) & np.isfinite(lower[nodes, 0])
            rows, nodes = rows[in_range], nodes[in_range]
            is_leaf = self.left[nodes] < 0
            matches.append(np.stack([rows[is_leaf], nodes[is_leaf]]))
            stack.append(
                (
                    np.repeat(rows[~is_leaf], 2),
                    (self.left[nodes[~is_leaf], None] + [0, 1]).ravel(),
                )
            )
        rows, leaves = np.concatenate(matches, axis=1)
        sort_idx = np.lexsort((leaves, rows))
        return rows[sort_idx], leaves[sort_idx]


def build_kd_tree(
    points: np.ndarray,
    roots: Sequence[np.ndarray],
    leaf_size: int,
    sample_size: int | None = None,
) -> tuple[KDTree, list[np.ndarray]]:
    """Split each root's points on their widest axis until every leaf fits ``leaf_size`` or holds only duplicates.

    Returns the tree and each leaf's point indices in ascending order. If ``sample_size`` is set, each
    split is chosen from about that many points, which is faster but less balanced.
    """
    node_rows, splits, leaves = list(roots), [], []
    for node, rows in enumerate(node_rows):
        node_rows[node] = None
        split = (
            _split_rows(points, rows, sample_size) if len(rows) > leaf_size else None
        )
        if split is None:
            splits.append((0, 0.0, -1))
            leaves.append(rows)
        else:
            axis, threshold, is_above = split
            splits.append((axis, threshold, len(node_rows)))
            node_rows += [rows[~is_above], rows[is_above]]
    return KDTree(*map(np.array, zip(*splits))), leaves


def _split_rows(
    points: np.ndarray, rows: np.ndarray, sample_size: int | None
) -> tuple[int, float, np.ndarray] | None:
    if (
        sample_size
        and len(rows) > sample_size
        and (
            split := _split_widest_axis(
                points.take(rows[:: len(rows) // sample_size], axis=0)
            )
        )
    ):
        axis, threshold, _ = split
        return axis, threshold, points[:, axis][rows] > threshold
    return _split_widest_axis(points[rows])


def _split_widest_axis(points: np.ndarray) -> tuple[int, float, np.ndarray] | None:
    offsets = points - points[0]
    spreads = np.einsum("ij,ij->j", offsets, offsets) - offsets.sum(axis=0) ** 2 / len(
        points
    )
    axis = int(
        spreads.argmax() if spreads.max() > 0 else np.abs(offsets).max(axis=0).argmax()
    )
    values = points[:, axis]
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    n_below = np.count_nonzero(values < median)
    n_above = np.count_nonzero(values > median)
    if not n_below and not n_above:
        return None
    threshold = median if n_above > n_below else np.nextafter(median, -np.inf)
    return axis, threshold, values > threshold


class TileSearch:
    """Exact k-nearest-neighbour search within one block. Ties in rounded distance are broken by row index."""

    def __init__(
        self,
        references: np.ndarray,
        k: int,
        tile_rows: int = TILE_ROWS,
        tiles: list[np.ndarray] | None = None,
    ):
        self.known, self.k = references, k
        # A tile that could not be split contains only duplicates, so only its first k rows are needed.
        tiles = (
            tiles
            or build_kd_tree(references, [np.arange(len(references))], tile_rows)[1]
        )
        self.tiles = [rows if len(rows) <= tile_rows else rows[:k] for rows in tiles]
        tile_points = [references[rows] for rows in self.tiles]
        self.lower, self.upper, self.centres = (
            np.array([agg(points, axis=0) for points in tile_points])
            for agg in (np.min, np.max, np.median)
        )
        self.offsets = [
            np.ascontiguousarray((points - centre).T)
            for points, centre in zip(tile_points, self.centres)
        ]

    def search(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        order: float,
        bound_scale: float = 1.0,
    ) -> list[np.ndarray]:
        """Return query indices, reference indices and distances of each query's ``k`` nearest rows within its radius.

        A ``bound_scale`` below 1 makes the search approximate, skipping tiles beyond that fraction of the k-th distance.
        """
        results = []
        batch_size = max(
            min(QUERIES_PER_STEP, TILE_PAIRS_PER_STEP // len(self.tiles)), 1
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            candidates = self._candidates(
                queries[batch], radii[batch].astype(float), order, bound_scale
            )
            query_idx, ref_idx, distance = select_k_nearest(*candidates, self.k)
            results.append((query_idx + start, ref_idx, distance))
        return [np.concatenate(part) for part in zip(*results)]

    def _candidates(
        self, queries: np.ndarray, bounds: np.ndarray, order: float, bound_scale: float
    ) -> list[np.ndarray]:
        """Return candidate pairs with exact distances: a small superset of each query's nearest neighbours."""
        coords = np.ascontiguousarray(queries.T)
        box_powers = np.array(
            [
                _box_distance_powers(*box, coords, order)
                for box in zip(self.lower[..., None], self.upper[..., None])
            ]
        )
        sq_distances = squared_distances(
            queries - self.centres[0], self.centres - self.centres[0]
        )
        cutoffs = np.sort(sq_distances)[:, np.minimum(WAVE_ENDS, len(self.tiles)) - 1]
        stages = np.ascontiguousarray(
            sum(
                (sq_distances > cutoff[:, None]).view(np.int8) for cutoff in cutoffs.T
            ).T
        )
        candidates = [np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)]
        for stage in range(len(WAVE_ENDS) + 1):
            search_mask = (stages == stage) & (
                box_powers <= (bound_scale * bounds + TIE_MARGIN) ** order
            )
            parts = [candidates]
            for tile in np.flatnonzero(search_mask.any(axis=1)):
                tile_queries = np.flatnonzero(search_mask[tile])
                query_idx, ref_idx = self._screen(
                    coords.take(tile_queries, axis=1), bounds[tile_queries], tile, order
                )
                terms = _power_in_place(
                    np.abs(
                        queries.take(tile_queries[query_idx], axis=0)
                        - self.known.take(ref_idx, axis=0)
                    ),
                    order,
                )
                distance = np.round(
                    np.einsum("ij->i", terms) ** (1 / order), DISTANCE_DECIMALS
                )
                parts.append([tile_queries[query_idx], ref_idx, distance])
            query_idx, ref_idx, distance = map(np.concatenate, zip(*parts))
            bounds = np.minimum(
                bounds,
                _kth_smallest_upper_bound(query_idx, distance, len(queries), self.k),
            )
            in_range = np.flatnonzero(distance <= bounds[query_idx])
            candidates = [query_idx[in_range], ref_idx[in_range], distance[in_range]]
        return candidates

    def _screen(
        self, coords: np.ndarray, bounds: np.ndarray, tile: int, order: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter a tile's pairs against the distance bounds in single precision, allowing for rounding error."""
        offsets = coords - self.centres[tile, :, None]
        distance_powers = _pairwise_distance_powers(offsets, self.offsets[tile], order)
        rel_error = 8 * (len(coords) + 2) * float(np.finfo(np.float32).eps)
        abs_error = 2 * rel_error * (offsets**2).sum(axis=0) if order == 2 else 0
        margin = rel_error * np.abs(offsets).sum(axis=0) + TIE_MARGIN
        # If the bounds are not selective for this tile, tighten them with the k-th distance within the tile.
        if (
            distance_powers.shape[1] > self.k
            and (bounds**order > distance_powers[:, 0]).mean() > 0.25
        ):
            kth = np.partition(distance_powers, self.k - 1, axis=1)[:, self.k - 1]
            bounds = np.minimum(bounds, kth.astype(float) ** (1 / order))
        with np.errstate(over="ignore"):
            limits = (
                (bounds * (1 + rel_error) + margin) ** order + abs_error + 1e-36
            ).astype(np.float32)
        query_idx, columns = np.divmod(
            np.flatnonzero(distance_powers <= limits[:, None]), distance_powers.shape[1]
        )
        return query_idx, self.tiles[tile][columns]


def select_k_nearest(
    query_idx: np.ndarray, ref_idx: np.ndarray, distance: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` nearest pairs per query, sorted by query, distance and reference index.

    The query index, the leading bits of the distance and the pair's position are packed into one
    integer sort key. Only pairs that tie on the query and those leading bits need a multi-key sort.
    """
    counts = np.bincount(query_idx)
    positions = np.arange(len(query_idx))
    query_bits = len(counts).bit_length()
    position_bits = len(query_idx).bit_length()
    keys = np.sort(
        query_idx << (63 - query_bits)
        | distance.view(np.int64) >> (query_bits + position_bits) << position_bits
        | positions
    )
    ranked = keys & ((1 << position_bits) - 1)
    is_tie = np.diff(keys >> position_bits) == 0
    tied = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
    pairs = ranked[tied]
    ranked[tied] = pairs[
        np.lexsort((ref_idx[pairs], distance[pairs], query_idx[pairs]))
    ]
    ranked = ranked[positions - np.repeat(np.cumsum(counts) - counts, counts) < k]
    return [query_idx[ranked], ref_idx[ranked], distance[ranked]]


def _kth_smallest_upper_bound(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int, k: int
) -> np.ndarray:
    """Return a tight upper bound on each group's k-th smallest value, or infinity if it has fewer than k values.

    Non-negative floats sort in the same order as their bit patterns, so a group id and a value pack into one integer key.
    """
    with np.errstate(over="ignore"):
        bits = np.nextafter(values.astype(np.float32), np.float32(np.inf)).view(
            np.uint32
        )
    keys = np.sort(group_ids << 32 | bits)
    counts = np.bincount(group_ids, minlength=n_groups)
    bounds = np.full(n_groups, np.inf)
    bounds[counts >= k] = (
        keys[(np.cumsum(counts) - counts + k - 1)[counts >= k]]
        .astype(np.uint32)
        .view(np.float32)
    )
    return bounds


def _power_in_place(values: np.ndarray, order: float) -> np.ndarray:
    """Raise non-negative values to a power in place, with fast paths for common exponents."""
    if order == 1.5:
        values *= np.sqrt(values)
    elif order == 3:
        values *= values * values
    elif order != 1:
        values **= order
    return values


def _box_distance_powers(
    lower: np.ndarray, upper: np.ndarray, points: np.ndarray, order: float
) -> np.ndarray:
    """Return point-to-box distances raised to ``order``. All three input arrays have one row per axis."""
    return _power_in_place(
        np.abs(np.minimum(np.maximum(points, lower), upper) - points), order
    ).sum(axis=0)


def _pairwise_distance_powers(
    left: np.ndarray, right: np.ndarray, order: float
) -> np.ndarray:
    """Return approximate pairwise distances between the columns of two matrices, raised to ``order``."""
    fits_float32 = max(
        np.abs(left).max(initial=0), np.abs(right).max(initial=0)
    ) < 1e30 ** (1 / order)
    if fits_float32:
        left = left.astype(np.float32)
        right = right.astype(np.float32)
    if order == 2:
        return squared_distances(left.T, right.T)
    sums = np.zeros((left.shape[1], right.shape[1]), dtype=left.dtype)
    diffs = np.empty_like(sums)
    for axis in np.flatnonzero(left.any(axis=1) | right.any(axis=1)):
        np.subtract(left[axis, :, None], right[axis], out=diffs)
        sums += _power_in_place(np.abs(diffs, out=diffs), order)
    return sums
