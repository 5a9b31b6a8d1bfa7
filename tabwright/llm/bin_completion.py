"""Bin packing for one bounded group using bin completion (Korf, 2003), initialized with best-fit decreasing.

Sets of sizes are represented as integer bitsets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Generator, Iterator, Sequence

import numpy as np

BOUND_STEPS = 10


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bitset = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bitset := residual_bitset >> size:
            residual = size + _lowest_set_bit(feasible_bitset)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bitset |= 1 << (residual - size)
    return bins


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[list[int]]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``steps`` search steps.

    Each search node completes the bin containing the largest remaining item. A branch is pruned when its
    waste, plus a lower bound on the remaining waste, rules out improving on the best packing. The result
    is optimal if the search finishes within the step budget, and never worse than best-fit decreasing.
    """
    best_bins = best_fit_decreasing(sizes, capacity)
    remaining = _RemainingItems(sizes, capacity, steps)
    lower_bound = -(-(remaining.total + remaining.unavoidable_waste()) // capacity)
    path = []
    stack = [remaining.fillings((len(best_bins) - 1) * capacity - remaining.total)]
    while stack and len(best_bins) > lower_bound and remaining.steps > 0:
        del path[len(stack) - 1 :]
        path.append(next(stack[-1], None))
        max_waste = (len(best_bins) - 1 - len(path)) * capacity - remaining.total
        if path[-1] is None or max_waste < 0:
            stack.pop().close()
        elif not remaining.total:
            best_bins = list(path)
        elif remaining.unavoidable_waste() <= max_waste:
            stack.append(remaining.fillings(max_waste))
    return best_bins


class _RemainingItems:
    """Multiset of unpacked item sizes. A yielded bin's items stay removed while its generator is suspended."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self._histogram = np.bincount(
            np.asarray(sizes, np.int64), minlength=capacity + 1
        )
        self._counts = memoryview(self._histogram)
        self._present = sum(1 << size for size in set(sizes))
        self._rooms = np.arange((capacity + 1) // 2)

    def unavoidable_waste(self) -> int:
        """Return a lower bound on waste: the space left by items over half a bin that smaller items cannot fill."""
        self.steps -= BOUND_STEPS
        half = len(self._rooms)
        return int(
            ((self._histogram[::-1][:half] - self._histogram[:half]) * self._rooms)
            .cumsum()
            .max()
        )

    def fillings(self, max_waste: int) -> Generator[list[int]]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        largest = self._present.bit_length() - 1
        residual = self.capacity - largest
        self._add(largest, -1)
        try:
            for waste in range(
                max(residual - self.total, 0), min(max_waste, residual) + 1
            ):
                self.steps -= 1
                yield from self._complete(
                    [largest], residual - waste, residual, waste, 1, 0
                )
        finally:
            self._add(largest, 1)

    def _complete(
        self,
        items: list[int],
        gap: int,
        limit: int,
        waste: int,
        sums: int,
        multi_sums: int,
    ) -> Iterator[list]:
        """Yield bin completions that fill ``gap`` exactly with items no larger than ``limit``.

        ``sums`` is the subset-sum bitset of the items added so far. ``multi_sums`` covers subsets of two or more.
        """
        if not gap:
            # A bin is dominated if an unpacked item could replace several of its items, or a subset with a smaller sum.
            if not (multi_sums | _dilate_bitset(sums, waste)) & self._present:
                yield items
            return
        if not self._present or (multi_sums & self._present) >> (limit + 1):
            return
        smallest = _lowest_set_bit(self._present)
        candidates = (
            self._present
            & ((2 << limit) - 1)
            & ((2 << max(gap - smallest, 0)) - 1 | 1 << gap)
        )
        while (
            self.steps > 0
            and candidates
            and (size := candidates.bit_length() - 1) * (gap // smallest) >= gap
        ):
            candidates ^= 1 << size
            sums_by_count = [(sums, multi_sums)]
            for _ in range(min(self._counts[size], gap // size)):
                prev_sums, prev_multi_sums = sums_by_count[-1]
                sums_by_count.append(
                    (
                        prev_sums | prev_sums << size,
                        prev_multi_sums | (prev_sums - 1) << size,
                    )
                )
            for count in range(len(sums_by_count) - 1, 0, -1):
                self.steps -= 1
                self._add(size, -count)
                try:
                    next_gap = gap - size * count
                    yield from self._complete(
                        items + [size] * count,
                        next_gap,
                        size - 1,
                        waste,
                        *sums_by_count[count],
                    )
                finally:
                    self._add(size, count)

    def _add(self, size: int, count: int) -> None:
        if not self._counts[size] or self._counts[size] == -count:
            self._present ^= 1 << size
        self._counts[size] += count
        self.total += size * count


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _dilate_bitset(bits: int, width: int) -> int:
    """Return the union of ``bits`` shifted left by each amount from 1 to ``width``."""
    dilated, covered = bits << 1, 1
    while covered < width:
        shift = min(covered, width - covered)
        dilated = dilated | dilated << shift
        covered = covered + shift
    return dilated if width else 0
