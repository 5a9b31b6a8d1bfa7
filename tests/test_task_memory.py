"""Test that task memory usage does not grow with partition size."""

import tracemalloc

import numpy as np
from tabwright.operators.geometry import TileSearch, build_kd_tree


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_searching_full_block_uses_bounded_memory():
    points = np.random.default_rng(1).random((200_000, 3))
    index = TileSearch(points, 6)
    assert (
        measure_peak_memory_mb(
            lambda: index.search(points[:8_192], np.full(8_192, np.inf), 2)
        )
        < 20
    )


def test_routing_full_slice_uses_bounded_memory_and_finds_all_cells_in_radius():
    points = np.random.default_rng(2).random((100_000, 7))
    tree, _ = build_kd_tree(points, [np.arange(len(points))], 10_000)
    lower, upper = tree.regions(np.zeros(7), np.ones(7))
    roots = np.zeros(len(points), dtype=int)
    radii = np.full(len(points), 0.05)
    matches = []
    assert (
        measure_peak_memory_mb(
            lambda: matches.extend(tree.within(lower, upper, roots, points, radii, 2))
        )
        < 20
    )
    for cell in np.flatnonzero(tree.left < 0):
        in_radius = (
            np.linalg.norm(points.clip(lower[cell], upper[cell]) - points, axis=1)
            <= 0.05
        )
        assert np.array_equal(matches[0][matches[1] == cell], np.flatnonzero(in_radius))
